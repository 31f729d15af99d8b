"""Sales reports built on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import TOTAL
from tillhouse.functions.money import sum_amount
from tillhouse.operators.baskets import frequent_pairs
from tillhouse.operators.skew import lookup_join


def with_category(order_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the product's current category to each order line."""
    return lookup_join(
        order_lines, dim_product.select("product_id", "category"), "product_id", "left"
    )


def with_calendar(df: DataFrame, dim_date: DataFrame, *attributes: str) -> DataFrame:
    """Add date dimension ``attributes`` for the order date. They are null for dates outside ``dim_date``."""
    date_lookup = dim_date.select(F.col("date_sk").alias("order_date_sk"), *attributes)
    return lookup_join(df, date_lookup, "order_date_sk", "left")


def category_monthly_revenue(
    fact_orders: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    current_customers: DataFrame,
) -> DataFrame:
    """Aggregate lines, orders, units and revenue by month, category and the customer's current country."""
    baskets = with_calendar(
        _category_baskets(fact_orders, dim_product), dim_date, "year", "month"
    )
    with_country = lookup_join(
        baskets,
        current_customers.select("customer_id", "country"),
        "customer_id",
        "left",
    )
    return with_country.groupBy("year", "month", "category", "country").agg(
        F.sum("line_count").alias("line_count"),
        F.count("*").alias("order_count"),
        F.sum("units").alias("units"),
        sum_amount("line_revenue").alias("line_revenue"),
    )


def slice_totals(
    fact_orders: DataFrame, dim_date: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute exact orders, customers, units and revenue for every combination of year, channel and category filters.

    A cube with two distinct counts would replicate every line 24 times, so rows are pre-aggregated before
    each expansion instead. An order has one year and one channel, so order counts are additive once lines are
    aggregated to order grain, with and without category. Only customers still need a distinct count in the cube.
    """
    sums = [F.sum("units").alias("units"), F.sum("line_revenue").alias("line_revenue")]
    order_keys = ["order_id", "customer_id", "year", "channel"]
    order_lines = with_calendar(
        with_category(fact_orders, dim_product), dim_date, "year"
    ).select(
        *order_keys,
        "category",
        F.col("quantity").alias("units"),
        F.col("line_total_amount").alias("line_revenue"),
    )
    orders = order_lines.groupingSets(
        [[*order_keys, "category"], order_keys], *order_keys, "category"
    ).agg((F.grouping("category") == 0).alias("by_category"), *sums)

    customer_keys = ["customer_id", "by_category", "category"]
    grouping_sets = [["year", "channel"], ["year"], ["channel"], []]
    customers = orders.groupingSets(
        [customer_keys + keys for keys in grouping_sets],
        *customer_keys,
        "year",
        "channel",
    ).agg(
        (F.grouping("year") == 0).alias("by_year"),
        (F.grouping("channel") == 0).alias("by_channel"),
        F.count("*").alias("order_count"),
        *sums,
    )
    return (
        customers.groupBy(
            "by_year", "by_channel", "by_category", "year", "channel", "category"
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customer_count"),
            *sums,
        )
        .withColumn("line_revenue", F.col("line_revenue").cast(TOTAL))
    )


def price_drift(fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Summarize each product's historical sale prices and the revenue difference at its current price."""
    price = F.col("historical_unit_price")
    product_sales = (
        fact_orders.filter(price > 0)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("line_total_amount").alias("sold_amount"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )
    return product_sales.join(
        dim_product.select("product_id", "current_unit_price"), "product_id", "left"
    ).select(
        "product_id",
        "units",
        F.col("sold_amount").cast(TOTAL),
        "min_price",
        "max_price",
        (F.col("sold_amount").cast("double") / F.col("units")).alias("mean_price"),
        "current_unit_price",
        (F.col("units") * F.col("current_unit_price") - F.col("sold_amount"))
        .cast(TOTAL)
        .alias("revaluation"),
    )


def revenue_by_segment_then_and_now(
    order_headers: DataFrame, current_customers: DataFrame
) -> DataFrame:
    """Aggregate orders, customers and revenue by the customer's segment at order time and current segment."""
    customer_totals = order_headers.groupBy(
        "customer_id", F.col("segment").alias("segment_then")
    ).agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    current_segments = current_customers.select(
        "customer_id", F.col("segment").alias("segment_now")
    )
    return (
        customer_totals.join(current_segments, "customer_id", "left")
        .groupBy("segment_then", "segment_now")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customer_count"),
            sum_amount("revenue").alias("revenue"),
        )
    )


def revenue_definitions(silver_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute revenue per channel under every definition in use, to explain discrepancies between reports.

    ``order_revenue`` sums the stored totals of all Silver orders. ``dashboard_revenue`` excludes orders
    with no valid line, and ``uncancelled_revenue`` also excludes cancelled orders. ``line_revenue`` sums the
    line amounts instead. ``repeated_total_revenue`` is the overcounted result of summing the order
    total over the rows of the sales fact table.
    """
    line_totals = order_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_amount"),
    )
    order_total = F.col("total_amount")
    has_lines = F.col("line_count").isNotNull()
    amounts = {
        "order_revenue": order_total,
        "dashboard_revenue": F.when(has_lines, order_total),
        "uncancelled_revenue": F.when(
            has_lines & ~F.col("status").eqNullSafe("Cancelled"), order_total
        ),
        "line_revenue": F.col("lines_amount"),
        "repeated_total_revenue": order_total * F.col("line_count"),
    }
    orders = silver_orders.join(line_totals, "order_id", "left")
    return orders.groupBy("channel").agg(
        *(sum_amount(amount).alias(name) for name, amount in amounts.items())
    )


def _category_baskets(fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        with_category(fact_orders, dim_product)
        .groupBy("order_id", "customer_id", "order_date_sk", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total_amount").alias("line_revenue"),
        )
    )


def bought_together(
    order_lines: DataFrame, dim_product: DataFrame, min_orders: int
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    All orders are included, regardless of status or size. Quantities and repeated lines of a product are ignored.
    """
    pairs = frequent_pairs(order_lines, "order_id", "product_id", min_orders)
    product_names = dim_product.select("product_id", "product_name")
    pairs = lookup_join(
        pairs, product_names.toDF("item", "product_name"), "item", "left"
    )
    return lookup_join(
        pairs,
        product_names.toDF("other_item", "other_product_name"),
        "other_item",
        "left",
    ).select(
        F.col("item").alias("product_id"),
        F.col("other_item").alias("other_product_id"),
        "product_name",
        "other_product_name",
        F.col("shared_baskets").alias("pair_orders"),
        F.col("baskets").alias("product_orders"),
        F.col("other_baskets").alias("other_product_orders"),
        "lift",
    )
