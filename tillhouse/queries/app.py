"""Entry points for app events.

Topic consumers read their messages from ``app_topic.parquet`` in the given location. To use a
live broker, pass ``sources.topic.kafka_messages`` to the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import APP_EVENTS, CUSTOMERS, INGESTED_AT, ORDERS
from tillhouse.jobs.app_funnel import run_app_funnel
from tillhouse.plans import shortcuts
from tillhouse.plans.current_state import EVENT_STATE
from tillhouse.reports import app, delays, estimates, ingestion
from tillhouse.sources.topic import archive_topic, ingest_topic, stored_messages
from tillhouse.streaming.deduplication import deduplicate_events
from tillhouse.streaming.totals import update_hourly_events
from tillhouse.streaming.upserts import upsert_new_rows
from tillhouse.warehouse import SnapshotReader, Warehouse


def app_funnel_job(spark: SparkSession, location: str) -> DataFrame:
    """Process new messages through Bronze and Silver, and return the updated daily funnel."""
    return run_app_funnel(
        Warehouse.open(spark, location), _read_topic_stream(spark, location)
    )


def app_events_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Append new messages to Bronze, and return all consumed messages in decoded form."""
    return _ingest_and_read_messages(spark, location).select(
        "topic_partition",
        "topic_offset",
        F.col(INGESTED_AT).alias("received_at"),
        *APP_EVENTS.columns,
        "is_malformed",
    )


def app_events_new_fields(spark: SparkSession, location: str) -> DataFrame:
    """Append new messages to Bronze, and list the payload fields that are not in the declared schema."""
    return ingestion.new_event_fields(_ingest_and_read_messages(spark, location))


def app_events_archive(spark: SparkSession, location: str) -> DataFrame:
    """Append new messages to the permanent archive, and summarise it by day and partition."""
    archive = Warehouse.open(spark, location).topic_archive
    return ingestion.archive_contents(
        archive_topic(_read_topic_stream(spark, location), archive)
    )


def silver_app_events(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new Bronze events into the Silver table (one row per event), and return it."""
    return upsert_new_rows(Warehouse.open(spark, location), EVENT_STATE)


def app_events_bounded_dedup(
    spark: SparkSession, location: str, delay_hours: float = 24.0
) -> DataFrame:
    """Stream new Bronze events into a deduplicated table with a ``delay_hours`` watermark delay, and return it."""
    return deduplicate_events(
        Warehouse.open(spark, location), timedelta(hours=delay_hours)
    )


def app_event_delays(
    spark: SparkSession, location: str, delay_hours: Sequence[int] = (1, 6, 24, 72, 168)
) -> DataFrame:
    """Count late and duplicate events beyond each ``delay_hours`` threshold, to help choose a watermark delay."""
    read = SnapshotReader.open(spark, location)
    return delays.event_delays(read("raw_app_events"), delay_hours)


def hourly_event_counts(spark: SparkSession, location: str) -> DataFrame:
    """Stream new Bronze events into the stored counts per hour and event type, and return the counts."""
    return update_hourly_events(Warehouse.open(spark, location))


def session_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Return the view, add-to-cart and purchase timestamps of each session's funnel."""
    read = SnapshotReader.open(spark, location)
    return read("app_sessions")


def product_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count views, carts, purchases and abandoned carts per product."""
    read = SnapshotReader.open(spark, location)
    heavy_sessions = read.heavy_keys("session_id", APP_EVENTS)
    return app.product_funnel(
        read("silver_app_events"), shortcuts.product_labels(read), heavy_sessions
    )


def funnel_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Return the funnel per customer segment, using the segment as of the session time."""
    read = SnapshotReader.open(spark, location)
    return app.funnel_by_segment(
        read("app_sessions"),
        shortcuts.customer_versions(read),
        read.heavy_keys("customer_id", CUSTOMERS, APP_EVENTS),
    )


def purchase_order_matching(
    spark: SparkSession, location: str, tolerance_minutes: float = 10.0
) -> DataFrame:
    """Match each purchase event to an order within ``tolerance_minutes``, if one exists."""
    read = SnapshotReader.open(spark, location)
    return app.match_purchases(
        read("silver_app_events"),
        read("fact_orders"),
        timedelta(minutes=tolerance_minutes),
        read.heavy_keys("customer_id", ORDERS, APP_EVENTS),
    )


def approx_top_viewed_products(
    spark: SparkSession, location: str, share: float = 0.002
) -> DataFrame:
    """Return the products that account for at least ``share`` of all views, with approximate view counts."""
    read = SnapshotReader.open(spark, location)
    return estimates.most_viewed_products(read("silver_app_events"), share)


def _read_topic_stream(spark: SparkSession, location: str) -> DataFrame:
    return stored_messages(spark, f"{location}/app_topic.parquet")


def _ingest_and_read_messages(spark: SparkSession, location: str) -> DataFrame:
    bronze = Warehouse.open(spark, location).bronze(APP_EVENTS)
    ingest_topic(_read_topic_stream(spark, location), bronze)
    return bronze.without_adopted().read()
