"""Exact substring deduplication across documents, using suffix automata built from reference shards.

Matching every document against every shard would be quadratic, so passages are routed to shards by hash:

1. Every window of ``min_words`` words has an anchor: the n-gram of half that length with the smallest hash
   (Schleimer et al., "Winnowing", SIGMOD 2003). Identical windows have identical anchors.
2. For each anchor shared by multiple documents, the text around its first occurrence is the reference. Reference
   text is split into shards of bounded length, and a suffix automaton is built for each shard.
3. Every other occurrence is matched against its anchor's automaton. Matching statistics of at least ``min_words``
   give the maximal repeated spans. The most requested automata are broadcast, so a passage shared by a third of
   the corpus is matched without a shuffle; the remaining shards are joined to the passages that need them.
4. A window can share an anchor with the reference without occurring in it. The same is then true of all its
   duplicates, so they are matched in another pass that uses the whole window as the anchor.

In text that repeats a short phrase, adjacent windows alternate between a few anchors. Overlapping windows routed to
the same shard are therefore merged into one passage, even when interleaved with windows routed to other shards.

Hashes are used only for routing. Every removed span is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_by_document_key,
    select_keyed_texts,
)
from tillhouse.llm.presence import bitmap_filtered_join
from tillhouse.llm.scratch import ScratchDirectory, persist_to_scratch
from tillhouse.llm.spans import merge_spans, total_span_length
from tillhouse.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.llm.words import (
    reduce_windows,
    find_true_runs,
    window_hashes,
    word_hashes,
)
from tillhouse.operators.skew import lookup_join

# A passage is a slice of a document's text starting at word index ``offset``.
_PASSAGE_KEY = [*KEY_COLUMNS, "offset"]
_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, offset long"
_MAX_BROADCAST_SHARD_BYTES = 32 << 10


@dataclass(frozen=True)
class _DedupSettings:
    min_words: int
    shard_words: int
    broadcast_shards: int


def find_repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 1000,
    broadcast_shards: int = 128,
) -> DataFrame:
    """Return the key and ``spans`` (maximal ``[start, end)`` ranges of repeated words) of each document with repeats.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur in a document with a smaller
    id. Matching is case-sensitive and ignores whitespace between words. ``shard_words`` is the reference shard
    length, and at most ``broadcast_shards`` shards of up to 32 kB are broadcast. Neither affects the result.

    Null, blank and short texts have no repeats, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are ignored.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive.")
    settings = _DedupSettings(min_words, shard_words, broadcast_shards)
    passages = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    passages = passages.select(
        *KEY_COLUMNS, F.lit(0).cast("long").alias("offset"), "text"
    )

    with ScratchDirectory(documents.sparkSession, "substrings") as scratch:
        span_dfs = []
        for pass_index in count():
            anchors = _extract_anchors(passages, settings, pass_index)
            routed_df = scratch.step(
                _route_to_shards(passages, scratch.step(anchors), settings, scratch)
            )
            match_results = _match_shards(routed_df, settings, pass_index, scratch)
            span_dfs.append(match_results.filter(F.col("end").isNotNull()))
            passages = match_results.filter(F.col("end").isNull()).select(
                *_PASSAGE_KEY, "text"
            )
            if passages.isEmpty():
                break
        spans = F.collect_list(F.struct(F.col("offset").alias("start"), "end"))
        return persist_to_scratch(
            union_all(span_dfs)
            .groupBy(KEY_COLUMNS)
            .agg(merge_spans(spans).alias("spans")),
            "repeats",
        )


def remove_repeated_spans(
    documents: DataFrame, min_words: int = 50, **shard_options: int
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text`` and count the removed words in ``n_removed``.

    All rows and columns are kept, and the remaining text retains its whitespace. Null text and text without repeats
    are unchanged; fully repeated text becomes empty. An existing ``n_removed`` column is overwritten. Empty input
    returns no rows.
    """
    joined_df = join_by_document_key(
        documents, find_repeated_spans(documents, min_words, **shard_options)
    )
    text = F.col("document.text").cast("string")
    remove_spans_udf = F.udf(_remove_spans, "binary", useArrow=True)
    deduped_text = remove_spans_udf(
        F.when(F.col("spans").isNotNull(), text.cast("binary")),
        "spans.start",
        "spans.end",
    )
    n_removed = F.coalesce(total_span_length(F.col("spans")), F.lit(0))
    document = F.col("document").withField(
        "text", F.coalesce(F.col("shortened").cast("string"), text)
    )
    joined_df = joined_df.withColumn("shortened", deduped_text)
    return joined_df.select(
        document.withField("n_removed", n_removed).alias("document")
    ).select("document.*")


def _window_anchors(
    words: list[bytes], min_words: int, pass_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and position. After the first pass, the anchor is the whole window."""
    anchor_words = min_words if pass_index else (min_words + 1) // 2
    hashes = window_hashes(word_hashes(words) + pass_index, anchor_words).view(np.int64)
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes))
    positions = (
        reduce_windows(sort_keys, min_words - anchor_words + 1, np.minimum) & 0xFFFFFFFF
    )
    return hashes[positions], positions


def _anchor_window_ranges(
    anchors: np.ndarray, positions: np.ndarray, settings: _DedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``[first, stop)`` ranges of overlapping windows with the same anchor, split at shard boundaries."""
    boundaries = np.concatenate(
        ([0], np.flatnonzero(positions[1:] != positions[:-1]) + 1, [len(positions)])
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    if len(set(anchors[starts].tolist())) == len(starts):
        return starts, stops
    anchor_order = np.argsort(anchors[starts], kind="stable")
    starts = starts[anchor_order]
    stops = stops[anchor_order]
    has_gap = starts[1:] - stops[:-1] >= settings.min_words
    breaks = (
        has_gap
        | (np.diff(anchors[starts]) != 0)
        | (np.diff(positions[starts] // settings.shard_words) != 0)
    )
    return starts[np.append(True, breaks)], stops[np.append(breaks, True)]


def _extract_anchors(
    passages: DataFrame, settings: _DedupSettings, pass_index: int
) -> DataFrame:
    """Return each ``anchor``, its ``position`` in the passage, and the ``[first, stop)`` range of windows using it."""

    def winnow_partition(rows: Rows) -> Rows:
        for *passage_key, text in rows:
            words = text.split()
            if len(words) < settings.min_words:
                continue
            hashes, positions = _window_anchors(words, settings.min_words, pass_index)
            starts, stops = _anchor_window_ranges(hashes, positions, settings)
            yield *passage_key, hashes[starts], positions[starts], starts, stops

    fields = ["anchor", "position", "first", "stop"]
    anchors = map_rows(
        passages,
        winnow_partition,
        ", ".join([_PASSAGE_SCHEMA, *(f"{name} array<long>" for name in fields)]),
    )
    return anchors.select(*_PASSAGE_KEY, F.inline(F.arrays_zip(*fields)))


def _route_to_shards(
    passages: DataFrame,
    anchors: DataFrame,
    settings: _DedupSettings,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each shard's reference passage (``demand`` > 0) and the probe passages routed to it by ``anchors``."""
    occurrence = F.struct(*_PASSAGE_KEY, "position", "first", "stop")
    origins = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("origin"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("demand"),
    )
    origin_key_cols = [F.col("origin")[name].alias(name) for name in _PASSAGE_KEY]
    shard = F.xxhash64(
        *origin_key_cols, F.floor(F.col("origin.position") / settings.shard_words)
    )
    origins = scratch.step(
        origins.filter(F.col("origin.doc_id") < F.col("last_id")).withColumn(
            "shard", shard
        )
    )

    references = origins.groupBy(*origin_key_cols, "shard").agg(
        F.sum("demand").alias("demand"),
        F.min("origin.first").alias("first"),
        F.max("origin.stop").alias("stop"),
    )
    probes = bitmap_filtered_join(anchors, origins.drop("demand"), ["anchor"]).filter(
        occurrence != F.col("origin")
    )
    probes = probes.select(
        *_PASSAGE_KEY, "shard", F.lit(0).alias("demand"), "first", "stop", "anchor"
    )
    requests = references.unionByName(probes, allowMissingColumns=True)
    fields = ["demand", "shard", "first", "stop", "anchor"]
    requests = requests.groupBy(_PASSAGE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("requests")
    )

    def slice_passages(rows: Rows) -> Rows:
        for doc_id, text_hash, offset, text, *request_arrays in rows:
            words = text.split()
            for demand, shard_id, first, stop, hashes in _coalesce_requests(
                zip(*request_arrays), settings.min_words
            ):
                # Passages with the same key share requests. Skip out-of-range ones; the longer passage covers them.
                if (end := stop + settings.min_words - 1) <= len(words):
                    excerpt = b" ".join(words[first:end])
                    yield shard_id, demand, doc_id, text_hash, offset + first, excerpt, (
                        [] if demand else sorted(hashes)
                    )

    requested_df = bitmap_filtered_join(passages, scratch.step(requests), _PASSAGE_KEY)
    requested_df = requested_df.select(
        *_PASSAGE_KEY, "text", *(f"requests.{name}" for name in fields)
    )
    return map_rows(
        requested_df,
        slice_passages,
        f"shard long, demand long, {_PASSAGE_SCHEMA}, text binary, anchors array<long>",
    )


def _coalesce_requests(requests: Iterable[tuple], min_words: int) -> list[list]:
    """Merge overlapping window ranges routed to the same shard, collecting their anchors into a set."""
    merged: list[list] = []
    for demand, shard, first, stop, anchor in requests:
        if (
            merged
            and merged[-1][:2] == [demand, shard]
            and first - merged[-1][3] < min_words
        ):
            merged[-1][3] = max(merged[-1][3], stop)
            merged[-1][4].add(anchor)
        else:
            merged.append([demand, shard, first, stop, {anchor}])
    return merged


def _match_shards(
    routed_df: DataFrame,
    settings: _DedupSettings,
    pass_index: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return repeated spans as ``[offset, end)``, and unresolved passages as ``text`` with a null ``end``."""
    references = routed_df.filter(F.col("demand") > 0).select(
        "shard",
        F.col("doc_id").alias("reference_id"),
        F.col("text").alias("reference"),
        "demand",
    )
    broadcastable_df = references.filter(
        F.octet_length("reference") <= _MAX_BROADCAST_SHARD_BYTES
    )
    hot_shards = (
        broadcastable_df.orderBy(F.desc("demand"), "shard")
        .limit(settings.broadcast_shards)
        .collect()
    )
    automata_bc = routed_df.sparkSession.sparkContext.broadcast(
        {
            row.shard: (row.reference_id, build_automaton(bytes(row.reference).split()))
            for row in hot_shards
        }
    )

    def match_partition(rows: Rows) -> Rows:
        for (shard, joined_id, joined_text), shard_probes in groupby(
            rows, key=lambda row: row[:3]
        ):
            reference_id, automaton = (
                (joined_id, build_automaton(joined_text.split()))
                if joined_text
                else automata_bc.value[shard]
            )
            for probe in shard_probes:
                yield from _match_passage(
                    automaton, reference_id, probe[3:], settings.min_words, pass_index
                )

    probes = routed_df.filter(F.col("demand") == 0).drop("demand")
    is_broadcast = F.col("shard").isin([row.shard for row in hot_shards])
    joined_df = lookup_join(probes.filter(~is_broadcast), references, "shard")
    joined_df = joined_df.unionByName(
        probes.filter(is_broadcast), allowMissingColumns=True
    )
    joined_df = joined_df.select(
        "shard", "reference_id", "reference", *_PASSAGE_KEY, "text", "anchors"
    )
    match_results = scratch.step(
        map_rows(
            joined_df, match_partition, f"{_PASSAGE_SCHEMA}, end long, text binary"
        )
    )
    automata_bc.destroy()
    return match_results


def _match_passage(
    automaton: Automaton,
    reference_id: int,
    passage: tuple,
    min_words: int,
    pass_index: int,
) -> Rows:
    doc_id, text_hash, offset, text, anchors = passage
    words = text.split()
    is_matched = (
        np.array(matching_statistics(automaton, words)[min_words - 1 :]) >= min_words
    )
    if reference_id < doc_id:
        for start, end in _covered_word_spans(is_matched, min_words):
            yield doc_id, text_hash, offset + start, offset + end, None
    if not is_matched.all():
        # Merged passages can include windows with other anchors. Those are resolved by their own shard, if any.
        is_routed_here = np.isin(
            _window_anchors(words, min_words, pass_index)[0], anchors
        )
        for start, end in _covered_word_spans(is_routed_here & ~is_matched, min_words):
            yield doc_id, text_hash, offset + start, None, b" ".join(words[start:end])


def _covered_word_spans(window_mask: np.ndarray, min_words: int) -> list[list[int]]:
    """Return the maximal ``[start, end)`` word spans covered by the windows selected in ``window_mask``."""
    spans: list[list[int]] = []
    for first, stop in find_true_runs(window_mask):
        start = spans.pop()[0] if spans and first <= spans[-1][1] else first
        spans.append([start, stop + min_words - 1])
    return spans


def _remove_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    """Remove the words in each span, and their trailing whitespace, from ``text``."""
    if text is None:
        return None
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(text)])
    deduped_text = b"".join(text[start:end] for start, end in retained_ranges)
    return deduped_text.rstrip() if word_starts[ends[-1]] == len(text) else deduped_text
