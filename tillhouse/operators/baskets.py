"""Exact item co-occurrence counts for skewed data, where a single basket may contain most items.

The number of pairs is quadratic in basket size, so large baskets are handled in two ways. A pair that occurs in ``n``
baskets must occur in at least one outside the ``n - 1`` largest, so those are excluded from pair generation and only
used to complete the counts of candidate pairs. Other large baskets are split into blocks, and each pair of blocks is
processed independently.

A small input can explode into many pairs, so the number of tasks is based on pair count rather than bytes. Most pairs
cannot reach the minimum support and are pruned immediately after aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import materialize, union_all
from tillhouse.operators.skew import lookup_join

ITEMS_PER_BLOCK = 256
PAIRS_PER_TASK = 500_000


def frequent_pairs(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the pairs (``item`` < ``other_item``) that co-occur in at least ``min_baskets`` baskets.

    Each pair includes its co-occurrence count (``shared_baskets``), each item's basket count (``baskets`` and
    ``other_baskets``), and its ``lift``, the ratio of observed to expected co-occurrence. Duplicate rows count once,
    and rows with a null basket or item are dropped. ``items_per_block`` only affects partitioning.
    """
    if min_baskets < 1:
        raise ValueError("A pair must share at least one basket.")
    entries = rows.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    entries = materialize(entries.distinct(), "baskets")
    basket_sizes = materialize(
        entries.groupBy("basket").agg(F.count("*").alias("size")), "basket-sizes"
    )
    large_baskets = basket_sizes.filter(F.col("size") > items_per_block)
    largest_basket_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("size"), "basket").take(min_baskets - 1)
    ]
    is_unpaired = F.col("basket").isin(largest_basket_ids)

    unpaired_counts = (
        entries.filter(is_unpaired)
        .groupBy("item")
        .agg(F.count("*").alias("unpaired_count"))
    )
    entries_to_pair = lookup_join(
        entries.filter(~is_unpaired),
        materialize(unpaired_counts, "unpaired-items"),
        "item",
        "left",
    )
    pairs_in_basket = F.when(~is_unpaired, F.col("size") * ((F.col("size") - 1) / 2))
    total_baskets, total_pairs = basket_sizes.agg(
        F.count("*"), F.sum(pairs_in_basket)
    ).first()
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_pairs or 0) / PAIRS_PER_TASK),
    )

    unpaired_upper_bound = F.max(F.least("one.unpaired_count", "other.unpaired_count"))
    candidate_pairs = (
        _tiles(
            entries_to_pair.fillna(0, ["unpaired_count"]),
            large_baskets,
            items_per_block,
            num_tasks,
        )
        .select(F.explode("items").alias("one"), "other_items")
        .select("one", F.explode("other_items").alias("other"))
        .filter(F.col("one.item") < F.col("other.item"))
        .groupBy(
            F.col("one.item").alias("item"), F.col("other.item").alias("other_item")
        )
        .agg(F.count("*").alias("paired"), unpaired_upper_bound.alias("most_unpaired"))
        .filter(F.col("paired") + F.col("most_unpaired") >= min_baskets)
    )
    item_stats = entries.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.collect_list(F.when(is_unpaired, F.col("basket"))).alias("unpaired"),
    )
    other_item_stats = item_stats.toDF(
        *(f"other_{name}" for name in item_stats.columns)
    )
    support = F.col("paired") + F.size(F.array_intersect("unpaired", "other_unpaired"))
    lift = (
        support.cast("double")
        * total_baskets
        / (F.col("baskets").cast("double") * F.col("other_baskets"))
    )
    return (
        lookup_join(
            lookup_join(candidate_pairs, item_stats, "item"),
            other_item_stats,
            "other_item",
        )
        .filter(support >= min_baskets)
        .select(
            "item",
            "other_item",
            support.alias("shared_baskets"),
            "baskets",
            "other_baskets",
            lift.alias("lift"),
        )
    )


def _tiles(
    entries: DataFrame, large: DataFrame, items_per_block: int, tasks: int
) -> DataFrame:
    """Return blocks of ``items`` and ``other_items`` whose cross products cover each ordered pair in a basket once."""
    block_counts = large.select(
        "basket", F.ceil(F.col("size") / items_per_block).alias("blocks")
    )
    blocks = (
        lookup_join(entries, block_counts, "basket", "left")
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        )
        .agg(F.collect_list(F.struct("item", "unpaired_count")).alias("items"))
    )
    small_baskets = blocks.filter(
        F.col("blocks").isNull() & (F.size("items") > 1)
    ).select("basket", "items")

    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
        "other_block"
    )
    replicated_blocks = blocks.filter(F.col("blocks").isNotNull()).select(
        "basket", "block", other_block, "items"
    )
    tile_key = ["basket", "block", "other_block"]
    tiles = replicated_blocks.join(
        replicated_blocks.toDF("basket", "other_block", "block", "other_items"),
        tile_key,
    )
    # Set an explicit partition count so AQE doesn't coalesce partitions based on their byte size.
    repartitioned_df = union_all([small_baskets, tiles]).repartition(tasks, *tile_key)
    return repartitioned_df.select(
        "items", F.coalesce("other_items", "items").alias("other_items")
    )
