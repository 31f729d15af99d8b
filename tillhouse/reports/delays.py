"""Ingestion latency reports, used to size extract lookback windows and streaming watermarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INGESTED_AT, Entity
from tillhouse.functions.dates import SECONDS_PER_HOUR, seconds_between
from tillhouse.operators.feed_clock import with_clock


def delivery_delays(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count the entity's versions by the delay, in calendar days, from source change to first ingestion.

    ``share_arrived`` is the cumulative share of versions ingested within that many days.
    """
    audit_column = entity.audit_column
    versions = (
        bronze.dropna(subset=[entity.id, audit_column])
        .groupBy(entity.id, audit_column)
        .agg(F.min(INGESTED_AT).alias("arrived_at"))
    )
    delay = F.datediff(
        F.col("arrived_at").cast("date"), F.col(audit_column).cast("date")
    )
    delay_counts = versions.groupBy(delay.alias("delay_days")).agg(
        F.count("*").alias("version_count")
    )
    # These unpartitioned windows process only one row per distinct delay, regardless of the number of versions.
    sum_versions_over = F.sum("version_count").over
    cumulative_share = sum_versions_over(
        Window.orderBy("delay_days")
    ) / sum_versions_over(Window.partitionBy())
    return delay_counts.select(
        F.lit(entity.name).alias("entity"), "*", cumulative_share.alias("share_arrived")
    )


def event_delays(bronze_events: DataFrame, delay_hours: Sequence[int]) -> DataFrame:
    """Count the events at risk of incorrect deduplication for each candidate watermark delay.

    ``late_events`` have a record whose event time lagged the feed clock by at least the delay on arrival, and may be
    dropped. ``lingering_events`` have duplicates at least the delay apart in event time, and may be double counted.
    """
    events = (
        with_clock(bronze_events.dropna(subset=["event_id", "event_time"]))
        .groupBy("event_id")
        .agg(
            F.max(seconds_between(F.col("event_time"), F.col("clock"))).alias(
                "late_by"
            ),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "lingered_for"
            ),
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(hours).alias("delay_hours"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("late_by") >= hours * SECONDS_PER_HOUR).alias(
                "late_events"
            ),
            F.count_if(F.col("lingered_for") >= hours * SECONDS_PER_HOUR).alias(
                "lingering_events"
            ),
        )
        for hours in delay_hours
    ]
    return events.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
