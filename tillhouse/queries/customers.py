"""Entry points for queries on customers and their history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.history import versions_as_of
from tillhouse.plans import dimensions, shortcuts
from tillhouse.reports import customers
from tillhouse.warehouse import SnapshotReader


def customer_history_lookup(
    spark: SparkSession, location: str, customer_id: int = 1
) -> DataFrame:
    """Return one customer's history, from ``dim_customer`` if materialized or else from only that customer's changes."""
    read = SnapshotReader.open(spark, location)
    customer_filter = F.col("customer_id") == customer_id
    if read.is_stored("dim_customer"):
        history = read("dim_customer").filter(customer_filter)
    else:
        heavy_customers = read.heavy_keys("customer_id", CUSTOMERS) & {customer_id}
        history = dimensions.customer_history(
            read("silver_customers").filter(customer_filter), heavy_customers
        )
    return history.select(customers.VERSION_COLUMNS)


def customers_as_of(
    spark: SparkSession, location: str, moment: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of all customers as of ``moment``, for reproducing past reports."""
    read = SnapshotReader.open(spark, location)
    return versions_as_of(read("dim_customer"), timestamp_literal(moment)).select(
        customers.VERSION_COLUMNS
    )


def segment_changes_across_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return all segment transitions, including those across versions with no segment."""
    read = SnapshotReader.open(spark, location)
    heavy_customers = read.heavy_keys("customer_id", CUSTOMERS)
    return dimensions.segment_changes(
        shortcuts.customer_versions(read), heavy_customers, skip_unknown=True
    )


def customer_change_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count each customer's changes that arrived late, were duplicated or have no change timestamp."""
    read = SnapshotReader.open(spark, location)
    return customers.change_audit(
        read("raw_customers"), read.heavy_keys("customer_id", CUSTOMERS)
    )


def segment_migration_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Count the transitions between each pair of segments per year."""
    read = SnapshotReader.open(spark, location)
    return customers.migration_matrix(read("customer_segment_changes"))


def segment_month_end_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count customers per segment and country at each month end."""
    read = SnapshotReader.open(spark, location)
    return customers.month_end_counts(read("dim_customer"))


def signup_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of ordering customers and their spend per monthly signup cohort and month since signup."""
    read = SnapshotReader.open(spark, location)
    return customers.cohort_retention(
        read("dim_customer_current"), read("silver_orders")
    )


def customer_overview(spark: SparkSession, location: str) -> DataFrame:
    """Summarise orders, payments, tickets and segment transitions in one row per customer."""
    read = SnapshotReader.open(spark, location)
    return customers.overview(
        read("dim_customer_current"),
        read("silver_orders"),
        shortcuts.payments_for_order_join(read),
        read("fact_support_tickets"),
        read("customer_segment_changes"),
    )
