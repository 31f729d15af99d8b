"""Measures for the dashboard's KPI cards and charts.

Sales measures cover orders of any status that have at least one valid line. The order total is repeated on every
line, so the revenue measures take one row per order to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import sum_amount
from tillhouse.plans.facts import to_order_grain
from tillhouse.reports.sales import with_calendar, with_category
from tillhouse.reports.support import support_cards

MEASURE_INPUTS = (
    "fact_orders",
    "fact_support_tickets",
    "dim_customer_current",
    "dim_product",
    "dim_date",
)


def revenue_cards(orders: DataFrame) -> DataFrame:
    """Return one row with total revenue, order count and average order value."""
    avg_order_value = F.try_divide(F.col("revenue").cast("double"), "order_count")
    return _revenue_by(orders, []).select(
        F.col("revenue").alias("total_revenue"),
        "order_count",
        avg_order_value.alias("average_order_value"),
    )


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Return revenue and order count per sales channel; a missing or unknown channel is null."""
    return _revenue_by(orders, ["channel"])


def revenue_by_period(
    orders: DataFrame, dim_date: DataFrame, period: Sequence[str]
) -> DataFrame:
    """Return revenue and order count by the ``period`` columns, which are null for dates outside ``dim_date``."""
    daily = with_calendar(_revenue_by(orders, ["order_date_sk"]), dim_date, *period)
    return daily.groupBy(*period).agg(
        sum_amount("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
    )


def customers_by(current_customers: DataFrame, attribute: str) -> DataFrame:
    """Count customers by ``attribute``, using each customer's current version."""
    return current_customers.groupBy(attribute).agg(
        F.count("*").alias("customer_count")
    )


def top_products(
    fact_orders: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by units sold. Products with the same name are combined; ties are broken by name."""
    units_by_product = fact_orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    units_by_name = (
        units_by_product.join(
            dim_product.select("product_id", "product_name"), "product_id", "left"
        )
        .groupBy("product_name")
        .agg(F.sum("units").alias("units"))
    )
    ordering = [F.desc("units"), F.asc_nulls_last("product_name")]
    top_rows = units_by_name.orderBy(*ordering).limit(top_n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("sales_rank"),
        "product_name",
        "units",
    )


def orders_by_category(fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Count distinct orders per category. An order is counted in every category it contains."""
    lines = with_category(fact_orders, dim_product)
    return lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count")
    )


def all_measures(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return the five cards and seven charts as rows of ``measure``, ``label`` (null on cards), ``measure_value``."""
    sales = gold["fact_orders"]
    customers = gold["dim_customer_current"]
    products = gold["dim_product"]
    dates = gold["dim_date"]
    orders = to_order_grain(sales)

    def unpivot_cards(df: DataFrame, *measures: str) -> DataFrame:
        values = df.select(*(F.col(name).cast("double") for name in measures))
        return values.unpivot([], list(measures), "measure", "measure_value")

    def format_chart(
        measure: str, df: DataFrame, label_column: str, value_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(measure).alias("measure"),
            F.col(label_column).cast("string").alias("label"),
            F.col(value_column).cast("double").alias("measure_value"),
        )

    return union_all(
        [
            format_chart(
                "revenue_by_channel", revenue_by_channel(orders), "channel", "revenue"
            ),
            format_chart(
                "revenue_by_month",
                revenue_by_period(orders, dates, ["month"]),
                "month",
                "revenue",
            ),
            format_chart(
                "revenue_by_year",
                revenue_by_period(orders, dates, ["year"]),
                "year",
                "revenue",
            ),
            format_chart(
                "customers_by_country",
                customers_by(customers, "country"),
                "country",
                "customer_count",
            ),
            format_chart(
                "customers_by_segment",
                customers_by(customers, "segment"),
                "segment",
                "customer_count",
            ),
            format_chart(
                "top_products", top_products(sales, products), "product_name", "units"
            ),
            format_chart(
                "orders_by_category",
                orders_by_category(sales, products),
                "category",
                "order_count",
            ),
            unpivot_cards(
                revenue_cards(orders),
                "total_revenue",
                "order_count",
                "average_order_value",
            ),
            unpivot_cards(
                support_cards(gold["fact_support_tickets"]),
                "mean_resolution_days",
                "open_tickets",
            ),
        ]
    )


def _revenue_by(orders: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    measures = [
        sum_amount("order_total_amount").alias("revenue"),
        F.count("*").alias("order_count"),
    ]
    return orders.groupBy(*group_columns).agg(*measures)
