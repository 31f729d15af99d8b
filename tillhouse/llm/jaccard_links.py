"""Verify the candidate sets in each bucket exactly, without enumerating all pairs.

Each bucket uses its most central set as the pivot. Buckets with the same pivot form one group, so a cluster of
near-duplicates is verified once rather than once per signature. Every member is compared with its pivot, and those
that match (insiders) are transitively connected. Only the remaining members (outsiders) are probed against the rest
of the group. That search runs in tiles of bounded size, using an index that also covers one-deletion neighbourhoods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import ScratchDirectory
from tillhouse.llm.segment_index import SegmentIndex
from tillhouse.llm.segments import SegmentScheme
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.operators.skew import lookup_join

# Shingle capacity of each side of a tile, and the fixed per-member overhead measured in shingles.
TILE_SHINGLES, _MEMBER_SHINGLES = 150_000, 32
_TILE_KEY_COLUMNS = ["pivot", "probe_block", "target_block"]


class _Member(NamedTuple):
    row: int
    is_insider: bool
    shingles: np.ndarray
    copies: int = 1


_TileSearch = Callable[[int, Sequence[_Member], Sequence[_Member], SegmentScheme], Rows]


def find_verified_links(
    postings: DataFrame,
    texts: DataFrame,
    scheme: SegmentScheme,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return row pairs that produce the same connected components as all links within the buckets of ``postings``."""
    members = scratch.step(
        _compare_with_pivots(_build_pivot_groups(postings), texts, scheme)
    )
    pivot_links = members.filter("is_insider").select(
        "row", F.col("pivot").alias("other")
    )
    return pivot_links.union(
        _search_tiles(
            _tiles(members, texts), _find_tile_links, scheme, "row long, other long"
        )
    )


def compute_link_counts(
    distinct_sets: DataFrame,
    texts: DataFrame,
    scheme: SegmentScheme,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each set's ``row`` and ``n_links``, the number of other documents linked to each of its ``copies``.

    All sets in a component share one ``pivot``. Here, insiders are the sets within half the maximum distance of it,
    so they all link to each other and are simply summed. Tiles count the other links and return totals, not pairs.
    """
    comparisons = _compare_with_pivots(
        distinct_sets.select("pivot", "row"), texts, scheme.halfway()
    )
    members = scratch.step(
        comparisons.join(distinct_sets.select("row", "copies"), "row")
    )
    insiders = members.filter("is_insider")
    insider_counts = lookup_join(
        insiders,
        insiders.groupBy("pivot").agg(F.sum("copies").alias("reached")),
        "pivot",
    )
    tile_counts = _search_tiles(
        _tiles(members, texts, "copies"),
        _count_tile_links,
        scheme,
        "row long, reached long",
    )
    return (
        insider_counts.select(tile_counts.columns)
        .union(tile_counts)
        .groupBy("row")
        .agg((F.sum("reached") - 1).alias("n_links"))
    )


def _build_pivot_groups(postings: DataFrame) -> DataFrame:
    pivots = postings.groupBy("signature").agg(
        F.max(F.struct("centrality", "row"))["row"].alias("pivot")
    )
    members = lookup_join(postings, pivots, "signature").filter(
        F.col("row") != F.col("pivot")
    )
    return members.select("pivot", "row").distinct()


def _compare_with_pivots(
    pivot_groups: DataFrame, texts: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    def compare_partition(rows: Rows) -> Rows:
        for (pivot, pivot_text), members in groupby(rows, key=lambda row: row[:2]):
            pivot_shingles = scheme.shingles(pivot_text)
            for _, _, row_id, text in members:
                shingles = scheme.shingles(text)
                n_differences = len(
                    np.setxor1d(shingles, pivot_shingles, assume_unique=True)
                )
                yield pivot, row_id, len(
                    shingles
                ), n_differences <= scheme.most_differences(
                    len(shingles), len(pivot_shingles)
                )

    pairs = lookup_join(
        lookup_join(pivot_groups, texts, "row"),
        texts.toDF("pivot", "pivot_text"),
        "pivot",
    )
    schema = "pivot long, row long, size long, is_insider boolean"
    return map_rows(
        pairs.select("pivot", "pivot_text", "row", "text"), compare_partition, schema
    )


def _tiles(members: DataFrame, texts: DataFrame, *extra_columns: str) -> DataFrame:
    """Partition each pivot group into a grid of tiles, with outsiders as probes and all members as targets."""
    weight = F.col("size") + _MEMBER_SHINGLES
    is_outsider = ~F.col("is_insider")
    grid_sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(is_outsider, weight)) / TILE_SHINGLES).alias(
            "probe_blocks"
        ),
        F.ceil(F.sum(weight) / TILE_SHINGLES).alias("target_blocks"),
        F.count("*").alias("members"),
    )
    unresolved = lookup_join(
        members,
        grid_sizes.filter((F.col("probe_blocks") > 0) & (F.col("members") > 1)),
        "pivot",
    )
    probe_flags = F.when(is_outsider, F.lit([False, True])).otherwise(F.lit([False]))
    tiles = lookup_join(unresolved, texts, "row").withColumn(
        "is_probe", F.explode(probe_flags)
    )
    for block_column, is_hashed_side in (
        ("probe_block", F.col("is_probe")),
        ("target_block", ~F.col("is_probe")),
    ):
        hashed_block = F.array(F.pmod(F.xxhash64("row"), f"{block_column}s"))
        all_blocks = F.sequence(F.lit(0), F.col(f"{block_column}s") - 1)
        tiles = tiles.withColumn(
            block_column,
            F.explode(F.when(is_hashed_side, hashed_block).otherwise(all_blocks)),
        )
    return tiles.select(
        *_TILE_KEY_COLUMNS, "is_probe", "row", "is_insider", "text", *extra_columns
    )


def _search_tiles(
    tiles: DataFrame, search_fn: _TileSearch, scheme: SegmentScheme, schema: str
) -> DataFrame:
    """Apply ``search_fn`` to each tile that has both probes and targets."""

    def search_partition(rows: Rows) -> Rows:
        for (pivot, _, _), tile in groupby(rows, key=lambda row: row[:3]):
            members_by_side = {True: [], False: []}
            for _, _, _, is_probe, row_id, is_insider, text, *extra_values in tile:
                members_by_side[is_probe].append(
                    _Member(row_id, is_insider, scheme.shingles(text), *extra_values)
                )
            if all(members_by_side.values()):
                yield from search_fn(
                    pivot, members_by_side[True], members_by_side[False], scheme
                )

    return map_rows(
        tiles.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(*_TILE_KEY_COLUMNS),
        search_partition,
        schema,
    )


def _find_tile_links(
    pivot: int,
    probes: Sequence[_Member],
    targets: Sequence[_Member],
    scheme: SegmentScheme,
) -> Rows:
    """Link each probe to its matching targets, emitting one pair per component of already connected targets."""
    index = SegmentIndex(scheme, [target.shingles for target in targets])
    component_ids = np.array(
        [pivot if target.is_insider else target.row for target in targets]
    )
    for probe in probes:
        matched_ids = np.unique(component_ids[index.partners(probe.shingles)])
        yield from (
            (probe.row, component_id)
            for component_id in matched_ids.tolist()
            if component_id != probe.row
        )
        if len(matched_ids) > 1:
            component_ids[np.isin(component_ids, matched_ids)] = (
                pivot if pivot in matched_ids else matched_ids[0]
            )


def _count_tile_links(
    _: int, probes: Sequence[_Member], targets: Sequence[_Member], scheme: SegmentScheme
) -> Rows:
    """Count the matching target documents for each probe, and the matching probe documents for each insider."""
    index = SegmentIndex(scheme, [target.shingles for target in targets])
    copy_counts = np.array([target.copies for target in targets])
    link_counts = np.zeros(len(targets), np.int64)
    for probe in probes:
        matches = index.partners(probe.shingles)
        link_counts[matches] += probe.copies
        if len(matches):
            yield probe.row, int(copy_counts[matches].sum())
    yield from (
        (target.row, count)
        for target, count in zip(targets, link_counts.tolist())
        if target.is_insider and count
    )
