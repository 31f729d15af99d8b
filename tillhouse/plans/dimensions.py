"""Gold dimension tables: customers (SCD Type 2), products and dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS
from tillhouse.frames import union_all
from tillhouse.functions.dates import date_key
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.history import (
    START_AT,
    attribute_changes,
    with_end_times,
    collapse_unchanged_versions,
    distinct_versions,
)
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.skew import HeavyKeys

# Default range of the date dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

SUNDAY, SATURDAY = 1, 7


def customer_versions(silver_customers: DataFrame) -> DataFrame:
    """Deduplicate on customer and ``updated_at``, keeping the most recently delivered row.

    A new ``updated_at`` counts as a new version even if no other column changed.
    """
    versions = distinct_versions(
        silver_customers, "customer_id", "updated_at", CUSTOMERS.precedence
    )
    return versions.select(*CUSTOMERS.columns, START_AT)


def customer_history(
    silver_customers: DataFrame, heavy_customers: HeavyKeys | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer history. Late-arriving changes are sequenced by their change time."""
    return with_end_times(
        customer_versions(silver_customers), "customer_id", heavy_customers
    )


def latest_customer_versions(silver_customers: DataFrame) -> DataFrame:
    """Return the current version of each customer without building the full ``customer_history``."""
    precedence = [
        "updated_at",
        *(name for name in CUSTOMERS.precedence if name != "updated_at"),
    ]
    return get_latest_rows(
        silver_customers.filter(F.col("updated_at").isNotNull()),
        ["customer_id"],
        precedence,
    )


def tracked_customer_history(
    versions: DataFrame, heavy_customers: HeavyKeys | None = None
) -> DataFrame:
    """Build a compact history that starts a new version only when segment, city or country changes."""
    return collapse_unchanged_versions(
        versions,
        "customer_id",
        ["segment", "city", "country"],
        ["full_name", "email", "phone"],
        heavy_customers,
    )


def segment_changes(
    versions: DataFrame,
    heavy_customers: HeavyKeys | None = None,
    *,
    skip_unknown: bool = False,
) -> DataFrame:
    """Return each customer transition between two known segments, with the attributes of the outgoing version.

    With ``skip_unknown``, the last known segment is forward-filled through versions without one, so
    transitions across those versions are included.
    """
    segment_versions = versions.select("customer_id", START_AT, "full_name", "segment")
    changes = attribute_changes(
        segment_versions,
        "customer_id",
        "segment",
        skip_unknown=skip_unknown,
        heavy=heavy_customers,
    )
    changed_at = F.col("successor")[START_AT]
    return changes.select(
        "customer_id",
        "full_name",
        F.col("segment").alias("last_segment"),
        F.col("successor.segment").alias("new_segment"),
        F.col(START_AT).alias("start_date"),
        changed_at.alias("end_date"),
        changed_at.alias("change_date"),
    )


def products(silver_products: DataFrame) -> DataFrame:
    """Build the current-state product dimension, renaming the price to distinguish it from the price paid."""
    return silver_products.withColumnRenamed("unit_price", "current_unit_price")


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build a date dimension with one row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int"))
    return _with_date_attributes(offsets.select(day.alias("calendar_date")))


def business_calendar(
    orders: DataFrame, payments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Build a date dimension from the earliest to the latest date on any valid order, payment or ticket."""
    timestamps = union_all(
        df.select(F.col(column).alias("moment"))
        for df, column in (
            (orders, "order_date"),
            (payments, "payment_date"),
            (tickets, "created_at"),
        )
    )
    return _with_date_attributes(build_date_spine(timestamps, F.col("moment")))


def _with_date_attributes(date_spine: DataFrame) -> DataFrame:
    day = F.col("calendar_date")
    return date_spine.select(
        date_key(day).alias("date_sk"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.day(day).alias("day"),
        F.dayofweek(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.dayofweek(day).isin(SUNDAY, SATURDAY).alias("is_weekend"),
    )
