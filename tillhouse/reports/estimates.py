"""Approximate counts from bounded-size sketches, where exact counts would need memory for every key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.reports.sales import with_category


def monthly_category_summaries(
    fact_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build mergeable HyperLogLog (HLL) sketches of orders and customers per category and month."""
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("month")
    sketches = (
        with_category(fact_orders, dim_product)
        .groupBy("category", month)
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch(F.col("order_id")).alias("orders"),
            distinct_sketch(F.col("customer_id")).alias("customers"),
        )
    )
    period_label = F.coalesce(
        F.date_format("month", "yyyy-MM"), F.lit("unknown")
    ).alias("period_label")
    return sketches.select(
        "category", period_label, "line_count", "orders", "customers"
    )


def merge_summaries(sketches: DataFrame, period_label: str) -> DataFrame:
    """Merge monthly sketches into one period per category. A customer active in several months is counted once."""
    return sketches.groupBy("category").agg(
        F.lit(period_label).alias("period_label"),
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("orders").alias("orders"),
        F.hll_union_agg("customers").alias("customers"),
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct order and customer counts from each row's HLL sketches."""
    return sketches.select(
        "category",
        "period_label",
        "line_count",
        F.hll_sketch_estimate("orders").alias("approx_orders"),
        F.hll_sketch_estimate("customers").alias("approx_customers"),
    )


def most_viewed_products(
    silver_events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every product with at least ``min_share`` of all views, and none with less than half of that.

    A frequent-items sketch with ``m`` counters has a maximum error of ``3.5 / m`` of all views. It is sized to keep
    the error below a quarter of ``min_share``, so a threshold of ``0.75 * min_share`` separates the two cases.
    """
    num_counters = math.ceil(4 * 3.5 / min_share)
    top_k = math.ceil(2 / min_share)
    views = silver_events.filter(
        (F.col("event_type") == "product_view") & F.col("product_id").isNotNull()
    )
    frequent_items = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        views.agg(frequent_items.alias("frequent"), F.count("*").alias("total_views"))
        .select(F.inline("frequent").alias("product_id", "approx_views"), "total_views")
        .filter(F.col("approx_views") >= 0.75 * min_share * F.col("total_views"))
    )
