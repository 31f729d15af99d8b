"""Tests for frequent item pairs against brute-force pair counts on synthetic baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import create_df
from tillhouse.entities import ID, schema_of
from tillhouse.operators import baskets as pairing
from tillhouse.operators.baskets import frequent_pairs

ORDER_LINES_SCHEMA = schema_of(order_id=ID, product_id=ID)


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_counts_are_exact_when_baskets_are_tiled_or_skip_pair_expansion(
    spark, min_baskets
):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in (30, 17, 17, 9, 5, 4, 4, 3, 2, 2, 1)
    ]
    lines = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in lines)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            left,
            right,
            support,
            item_counts[left],
            item_counts[right],
            support * len(baskets) / (item_counts[left] * item_counts[right]),
        )
        for (left, right), support in pair_counts.items()
        if support >= min_baskets
    ]
    df = create_df(
        spark, ORDER_LINES_SCHEMA, [*lines, *lines[::3], (None, 1), (99, None)]
    )
    assert_same_rows(
        frequent_pairs(df, "order_id", "product_id", min_baskets, items_per_block=4),
        expected,
    )


def test_basket_with_all_items_is_counted_without_pair_expansion(spark):
    full_basket = spark.range(500_000).selectExpr("0L AS order_id", "id AS product_id")
    df = full_basket.union(
        create_df(spark, ORDER_LINES_SCHEMA, [(1, 7), (1, 9), (2, 9)])
    )
    assert_same_rows(
        frequent_pairs(df, "order_id", "product_id", 2), [(7, 9, 2, 2, 3, 1.0)]
    )


def test_pairs_per_task_stay_bounded_when_small_input_expands_to_many_pairs(
    spark, monkeypatch
):
    captured_tiles = []
    original_tiles = pairing._tiles
    monkeypatch.setattr(
        pairing,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args))
        or captured_tiles[-1],
    )
    df = spark.range(1000 * 200).selectExpr(
        "id div 200 AS order_id", "id AS product_id"
    )
    frequent_pairs(df, "order_id", "product_id", 2)

    pair_count = F.sum(F.size("items") * (F.size("other_items") - 1) / 2).alias("pairs")
    pairs_per_partition = [
        row.pairs
        for row in captured_tiles[0]
        .groupBy(F.spark_partition_id())
        .agg(pair_count)
        .collect()
    ]
    assert sum(pairs_per_partition) == 1000 * 200 * 199 / 2
    assert max(pairs_per_partition) < 1_000_000


def test_pairs_below_min_support_even_with_largest_basket_are_pruned_before_join(
    spark, monkeypatch
):
    join_inputs = []
    original_join = pairing.lookup_join
    monkeypatch.setattr(
        pairing,
        "lookup_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    lines = [(0, item) for item in range(300)] + [(1, item) for item in range(298, 400)]
    pairs = frequent_pairs(
        create_df(spark, ORDER_LINES_SCHEMA, lines), "order_id", "product_id", 2
    )
    assert_same_rows(pairs, [(298, 299, 2, 2, 2, 1.0)])
    assert {df.count() for df in join_inputs if "other_item" in df.columns} == {1}
