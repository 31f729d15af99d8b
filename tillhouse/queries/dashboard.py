"""Entry points for the dashboard's KPI cards and charts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import vocabularies
from tillhouse.jobs.dashboard import refresh_category_summaries, refresh_measures
from tillhouse.plans import shortcuts
from tillhouse.reports import dashboard, estimates, sales, support
from tillhouse.warehouse import SnapshotReader, Warehouse


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Overwrite the table of all twelve dashboard measures, and return it."""
    return refresh_measures(Warehouse.open(spark, location))


def kpi_revenue_cards(spark: SparkSession, location: str) -> DataFrame:
    """Return total revenue, order count and average order value."""
    read = SnapshotReader.open(spark, location)
    return dashboard.revenue_cards(shortcuts.sold_orders(read))


def kpi_support_cards(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean resolution time in days, and the resolved and open ticket counts."""
    read = SnapshotReader.open(spark, location)
    return support.support_cards(read("fact_support_tickets"))


def revenue_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and order count per sales channel."""
    read = SnapshotReader.open(spark, location)
    return dashboard.revenue_by_channel(shortcuts.sold_orders(read))


def revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and order count per calendar month, aggregated across years to show seasonality."""
    read = SnapshotReader.open(spark, location)
    return dashboard.revenue_by_period(
        shortcuts.sold_orders(read), read("dim_date"), ["month", "month_name"]
    )


def revenue_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and order count per year."""
    read = SnapshotReader.open(spark, location)
    return dashboard.revenue_by_period(
        shortcuts.sold_orders(read), read("dim_date"), ["year"]
    )


def customers_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Count customers by current country."""
    read = SnapshotReader.open(spark, location)
    return dashboard.customers_by(read("dim_customer_current"), "country")


def customers_by_country_folded(spark: SparkSession, location: str) -> DataFrame:
    """Count customers by current country, grouping accented and unaccented spellings together."""
    read = SnapshotReader.open(spark, location)
    country = replace(vocabularies.COUNTRY, ignore_accents=True)(F.col("country"))
    return dashboard.customers_by(
        read("dim_customer_current").withColumn("country", country), "country"
    )


def customers_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Count customers by current segment."""
    read = SnapshotReader.open(spark, location)
    return dashboard.customers_by(read("dim_customer_current"), "segment")


def top_products(spark: SparkSession, location: str, places: int = 10) -> DataFrame:
    """Return the top product names by units sold."""
    read = SnapshotReader.open(spark, location)
    return dashboard.top_products(
        shortcuts.sold_lines(read), shortcuts.product_labels(read), places
    )


def orders_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Count the orders containing each product category."""
    read = SnapshotReader.open(spark, location)
    return dashboard.orders_by_category(
        shortcuts.sold_lines(read), shortcuts.product_labels(read)
    )


def dashboard_slice_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return exact totals and distinct counts for every combination of the year, channel and category filters."""
    read = SnapshotReader.open(spark, location)
    return sales.slice_totals(
        read("fact_orders"), read("dim_date"), shortcuts.product_labels(read)
    )


def approx_orders_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the monthly summaries, and estimate each category's order and customer counts per month and overall."""
    monthly_summaries = refresh_category_summaries(Warehouse.open(spark, location))
    return estimates.estimate_counts(
        monthly_summaries.unionByName(
            estimates.merge_summaries(monthly_summaries, "all")
        )
    )
