"""Entry points for customer support."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, SUPPORT_TICKETS
from tillhouse.jobs.ticket_priority import TRAIN_BEFORE, suggest_priorities
from tillhouse.plans import shortcuts
from tillhouse.reports import support
from tillhouse.warehouse import SnapshotReader, Warehouse


def support_resolution_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate tickets and resolution times by priority and point-in-time customer segment."""
    reader = SnapshotReader.open(spark, location)
    return support.resolution_by_segment(
        reader("fact_support_tickets"),
        shortcuts.customer_versions(reader),
        reader.heavy_keys("customer_id", CUSTOMERS, SUPPORT_TICKETS),
    )


def ticket_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Count opened, closed and unresolved tickets per day."""
    reader = SnapshotReader.open(spark, location)
    return support.daily_backlog(reader("fact_support_tickets"))


def approx_resolution_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of resolution time for each priority."""
    reader = SnapshotReader.open(spark, location)
    return support.resolution_quantiles(reader("fact_support_tickets"))


def ticket_priority_model(
    spark: SparkSession, location: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train and save the priority model, and return its prediction for every ticket."""
    return suggest_priorities(Warehouse.open(spark, location), train_before)
