"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles, each tagged with its offset in the window. A document span of
the same length matches the window if it shares enough of them. If up to ``k`` may be missing, a match must contain
one of any ``k + 1``, so only the ``k + 1`` rarest in the corpus (the window's prefix) are joined with the documents.
See Chaudhuri et al., "A primitive operator for similarity joins in data cleaning", ICDE 2006, and Xiao et al.,
"Efficient similarity joins for near duplicate detection", WWW 2008.

Documents are never shuffled. A fixed-size bitmap prefilters the shingles that may occur in the benchmark, and only
those candidates and their surrounding words are joined. There is no limit on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    text_bytes,
    anti_join_by_document_key,
)
from tillhouse.llm.presence import collect_bitmap, may_contain
from tillhouse.llm.scratch import ScratchDirectory, persist_to_scratch
from tillhouse.llm.spans import merge_spans, total_span_length
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.llm.words import split_normalized_words, window_hashes, word_hashes
from tillhouse.operators.skew import forget_partitioning, lookup_join

# Given a list of words, yields the positions and tokens of candidate matches for each shingle length.
_TokenMatcher = Callable[[list[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Return each document's key, ``n_words``, matched word ``spans``, matched word count ``n_hit`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if shorter.
    A document span of the same length matches if at least a fraction ``containment`` of the window's shingles occur
    at the same offsets; 1 requires an exact match. ``item_ids`` lists the distinct matched items as sorted strings.

    Null and blank texts in either table have no words; long texts aren't truncated. Duplicate documents each get an
    output row, and duplicate items count once. Items with a null id still match but aren't listed, and documents
    with a null id are searched as usual. An empty benchmark matches nothing. Other columns are ignored.
    """
    if window_words < 1 or shingle_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Windows and shingles need at least one word, and containment must lie in (0, 1]."
        )
    texts_df = select_keyed_texts(documents)
    with ScratchDirectory(documents.sparkSession, "contamination") as scratch:
        windows_df = scratch.step(
            _build_benchmark_windows(benchmark, window_words, shingle_words)
        )
        shingle_lengths = [
            row[0] for row in windows_df.select("shingle_words").distinct().collect()
        ]
        prefixes_df = scratch.step(
            _select_prefix_tokens(windows_df, texts_df, shingle_lengths, containment)
        )
        scanned_df = _scan_for_prefix_tokens(
            texts_df, _build_token_matcher(prefixes_df, shingle_lengths), window_words
        )
        scanned_df = scratch.step(
            scanned_df.withColumn("row", F.monotonically_increasing_id())
        )

        window_items_df = windows_df.select("window", "item_id").distinct()
        matches = lookup_join(
            _find_window_matches(scanned_df, prefixes_df), window_items_df, "window"
        ).groupBy("row")
        matches = matches.agg(
            merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        report_df = scanned_df.join(matches, "row", "left")
        report_df = report_df.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        n_hit = total_span_length(F.col("spans")).alias("n_hit")
        return persist_to_scratch(
            report_df.select(*KEY_COLUMNS, "n_words", "spans", n_hit, "item_ids"),
            "hits",
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop documents for which ``find_contamination`` reports a match, preserving all input columns."""
    return anti_join_by_document_key(
        documents,
        find_contamination(documents, benchmark, **match_options).filter(
            F.col("n_hit") > 0
        ),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per sliding ``window`` of each item, with its ordered shingle hashes in ``tokens``."""

    def generate_windows(rows: Rows) -> Rows:
        for item_id, text in rows:
            if words := split_normalized_words(text):
                window_length = min(window_words, len(words))
                shingle_length = min(shingle_words, window_length)
                tokens = window_hashes(word_hashes(words), shingle_length).view(
                    np.int64
                )
                for start in range(len(words) - window_length + 1):
                    window = b" ".join(words[start : start + window_length])
                    yield item_id, window, shingle_length, tokens[
                        start : start + window_length - shingle_length + 1
                    ]

    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    return map_rows(
        items_df,
        generate_windows,
        "item_id string, window binary, shingle_words int, tokens array<long>",
    )


def _build_token_matcher(
    tokens_df: DataFrame, shingle_lengths: list[int]
) -> _TokenMatcher:
    bitmap = tokens_df.sparkSession.sparkContext.broadcast(
        collect_bitmap(tokens_df, "token")
    )

    def match_tokens(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = word_hashes(words)
        for length in shingle_lengths:
            shingles = window_hashes(hashes, length).view(np.int64)
            positions = np.flatnonzero(may_contain(bitmap.value, shingles))
            if len(positions):
                yield positions, shingles[positions]

    return match_tokens


def _select_prefix_tokens(
    windows_df: DataFrame,
    texts_df: DataFrame,
    shingle_lengths: list[int],
    containment: float,
) -> DataFrame:
    """Select each distinct window's ``k + 1`` rarest shingles (``token``, ``place``), where a match may miss ``k``."""
    shingles_df = (
        windows_df.drop("item_id")
        .distinct()
        .select("*", F.posexplode("tokens").alias("place", "token"))
    )
    match_tokens = _build_token_matcher(
        windows_df.select(F.explode("tokens").alias("token")), shingle_lengths
    )

    def extract_candidate_tokens(rows: Rows) -> Rows:
        return (
            (tokens,)
            for (text,) in rows
            for _, tokens in match_tokens(split_normalized_words(text))
        )

    corpus_tokens_df = map_rows(
        texts_df.select("text"), extract_candidate_tokens, "tokens array<long>"
    ).select(F.explode("tokens").alias("token"))
    frequencies_df = lookup_join(
        shingles_df, corpus_tokens_df.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    ranked_df = frequencies_df.groupBy("window", "shingle_words").agg(
        F.sort_array(F.collect_list(F.struct("count", "token", "place"))).alias(
            "by_rarity"
        ),
        F.count("*").cast("int").alias("shingles"),
        F.ceil(F.count("*") * F.lit(Decimal(str(containment))))
        .cast("int")
        .alias("required"),
    )
    prefix = F.slice("by_rarity", 1, F.col("shingles") - F.col("required") + 1)
    return (
        ranked_df.select("*", F.inline(prefix))
        .filter(F.col("count") > 0)
        .drop("by_rarity", "count")
    )


def _scan_for_prefix_tokens(
    texts_df: DataFrame, match_tokens: _TokenMatcher, window_words: int
) -> DataFrame:
    """Collect each document's candidate prefix tokens in ``sightings``, with context for any overlapping window."""

    def scan_documents(rows: Rows) -> Rows:
        for doc_id, text_hash, text in rows:
            words = split_normalized_words(text)
            occurrences = []
            for positions, tokens in match_tokens(words):
                for position, token in zip(positions.tolist(), tokens.tolist()):
                    start = max(position - window_words + 1, 0)
                    occurrences.append(
                        (
                            token,
                            position,
                            start,
                            b" ".join(words[start : position + window_words]),
                        )
                    )
            yield doc_id, text_hash, len(words), occurrences

    occurrence_schema = (
        "struct<token: long, position: long, context_start: long, context: binary>"
    )
    return map_rows(
        texts_df,
        scan_documents,
        f"{KEY_SCHEMA}, n_words long, sightings array<{occurrence_schema}>",
    )


def _find_window_matches(scanned_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return each span ``[start, end)`` of a document ``row`` that matches a benchmark ``window``."""
    window_length = F.col("shingles") + F.col("shingle_words") - 1
    start = F.col("position") - F.col("place")
    is_long_enough = F.col("n_words") >= window_length
    is_in_bounds = start.between(0, F.col("n_words") - window_length)
    candidates_df = scanned_df.select("row", "n_words", F.inline("sightings")).join(
        prefixes_df, "token"
    )
    candidates_df = forget_partitioning(
        candidates_df.filter(is_long_enough & is_in_bounds)
    )

    def split_words(column_name: str) -> Column:
        return F.split(F.col(column_name).cast("string"), " ")

    def count_shared_shingles(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc["run"] + 1).otherwise(0)
        shared_count = acc["shared"] + (run_length >= F.col("shingle_words")).cast(
            "int"
        )
        return F.struct(run_length.alias("run"), shared_count.alias("shared"))

    span_words = F.slice(
        split_words("context"),
        (start - F.col("context_start") + 1).cast("int"),
        window_length,
    )
    word_matches = F.zip_with(
        span_words, split_words("window"), lambda word, expected: word == expected
    )
    overlap = F.aggregate(
        word_matches,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("shared")),
        count_shared_shingles,
    )
    verified_df = candidates_df.filter(overlap["shared"] >= F.col("required"))
    return verified_df.select(
        "row", "window", start.alias("start"), (start + window_length).alias("end")
    )
