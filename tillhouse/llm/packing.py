"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit decreasing.

Chunks are placed longest first, each into the open sequence with the tightest fit. If none has room, a new sequence
is opened at the length with the lowest cost per expected token. Finally, each sequence is resized to the cheapest
length that fits its contents. See Ding et al., "Fewer truncations improve language modeling", ICML 2024,
and Crainic et al., "Efficient lower bounds and heuristics for the variable cost and size bin packing problem", 2011.

Chunks are hash-partitioned into groups of a few thousand, each packed independently. A group is a random sample of
the corpus, so it packs almost as tightly as the full corpus, and the result doesn't depend on input partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_keyed_texts
from tillhouse.llm.scratch import persist_to_scratch
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.llm.tokens import Tokenizer, read_tokenizer_file
from tillhouse.operators.skew import lookup_join

DEFAULT_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
_COPIES_PER_TASK = 10_000


def compute_step_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: int = 128,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is a fixed ``overhead``, plus the token count, plus a quadratic attention term that equals the token
    count at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack ``sizes`` into bins and return ``(capacity, indices)`` per bin. Equal sizes are placed in input order."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_size = sum(sizes)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        size = sizes[index]
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            feasible_capacities = sorted(
                capacity for capacity in costs if capacity >= size
            )
            free_space = min(
                feasible_capacities,
                key=lambda capacity: costs[capacity] / min(capacity, remaining_size),
            )
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(index)
        remaining_size -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))

    def find_cheapest_capacity(indices: list[int]) -> int:
        load = sum(sizes[index] for index in indices)
        return min(
            (cost, capacity) for capacity, cost in costs.items() if capacity >= load
        )[1]

    return [(find_cheapest_capacity(indices), indices) for indices in bins]


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    tokenizer_path: str | None = None,
    group_pieces: int = 2048,
) -> DataFrame:
    """Assign each document chunk to a position in a training sequence.

    ``costs`` maps the allowed sequence lengths to their costs and defaults to ``compute_step_costs()``.

    Each output row places ``n_tokens`` tokens of a document, starting at ``token_start``, at ``offset`` in sequence
    ``sequence_id`` of length ``capacity``. Only documents that exceed the maximum sequence length are split, and no
    tokens are dropped.

    Every document ends with one end-of-text token; null or empty text yields only that token. Duplicate rows are
    packed once per occurrence and distinguished by ``copy``. Null ids are kept, ties are broken by id, empty input
    returns no rows, and other columns are ignored.
    """
    costs = compute_step_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    ranks = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    )

    def count_tokens(rows: Rows) -> Rows:
        tokenizer = Tokenizer(ranks.value)
        return (
            (*key, tokenizer.count(text.decode(errors="replace")))
            for *key, text in rows
        )

    def pack_partition(rows: Rows) -> Rows:
        for group_id, group_rows in groupby(rows, key=lambda row: row[-1]):
            group_rows = list(group_rows)
            for bin_id, (capacity, indices) in enumerate(
                pack_best_fit([row[-2] for row in group_rows], costs)
            ):
                offset = 0
                for *chunk_key, n_tokens, _ in (group_rows[index] for index in indices):
                    yield *chunk_key, n_tokens, group_id << 32 | bin_id, offset, capacity
                    offset += n_tokens

    doc_lengths = map_rows(
        select_keyed_texts(documents), count_tokens, f"{KEY_SCHEMA}, length long"
    )
    chunks = persist_to_scratch(_split_into_pieces(doc_lengths, max(costs)), "pieces")
    n_groups = max(-(-chunks.count() // group_pieces), 1)
    partitioned = chunks.withColumn(
        "group", F.pmod(F.xxhash64(*chunks.columns), F.lit(n_groups))
    )
    partitioned = partitioned.repartition("group").sortWithinPartitions(
        "group", *chunks.columns
    )
    placement_schema = "copy long, token_start long, n_tokens long, sequence_id long, offset long, capacity long"
    return map_rows(partitioned, pack_partition, f"{KEY_SCHEMA}, {placement_schema}")


def assemble_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Build unpadded token sequences from the ``placements`` returned by ``pack_documents``.

    Each row has a ``sequence_id``, ``capacity`` and ``token_ids``, plus the ``doc_ids`` and ``offsets`` of its chunks.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    )
    max_tokens = placements.agg(F.max("n_tokens")).first()[0] or 1

    def tokenize_partition(rows: Rows) -> Rows:
        tokenizer = Tokenizer(ranks.value)
        for *key, text in rows:
            ids = np.array(tokenizer.encode(text.decode(errors="replace")), np.int32)
            yield from (
                ((*key, start), ids[start : start + max_tokens])
                for start in range(0, len(ids), max_tokens)
            )

    schema = (
        "piece struct<doc_id: long, text_hash: long, token_start: long>, ids array<int>"
    )
    tokens = map_rows(
        select_keyed_texts(documents), tokenize_partition, schema
    ).dropDuplicates(["piece"])
    joined = lookup_join(
        placements.withColumn("piece", F.struct(*KEY_COLUMNS, "token_start")),
        tokens,
        "piece",
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        joined.groupBy("sequence_id", "capacity")
        .agg(parts)
        .select(
            "sequence_id",
            "capacity",
            F.flatten("parts.ids").alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(doc_lengths: DataFrame, max_tokens: int) -> DataFrame:
    """Split each ``copy`` of each document into chunks of at most ``max_tokens`` tokens.

    Copies are numbered in batches so that a heavily duplicated row is spread across tasks.
    """
    batches = doc_lengths.groupBy(*KEY_COLUMNS, "length").agg(
        (F.count("*") - 1).alias("last")
    )
    batches = batches.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_COPIES_PER_TASK)))
    )
    copy_ids = F.sequence(
        "first", F.least("last", F.col("first") + _COPIES_PER_TASK - 1)
    )
    copies = batches.repartition(*KEY_COLUMNS, "first").withColumn(
        "copy", F.explode(copy_ids)
    )
    chunks = copies.withColumn(
        "token_start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_tokens))),
    )
    n_tokens = F.least(F.col("length") - F.col("token_start"), F.lit(max_tokens))
    return chunks.select(
        *KEY_COLUMNS, "copy", "token_start", n_tokens.alias("n_tokens")
    )
