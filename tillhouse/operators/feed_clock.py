"""Event-time high-water mark of a feed: the maximum ``event_time`` among the rows ingested so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INGESTED_AT
from tillhouse.functions.dates import hour_start
from tillhouse.operators.skew import lookup_join


def with_clock(events: DataFrame) -> DataFrame:
    """Add ``clock``, the maximum ``event_time`` up to and including each row's ingestion batch.

    Batches are aggregated to one row each and windowed by hour, so the unpartitioned window sorts only one row per hour.
    """
    batches = events.groupBy(INGESTED_AT).agg(F.max("event_time").alias("newest"))
    batches = batches.withColumn("hour", hour_start(F.col(INGESTED_AT)))
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hourly_max = batches.groupBy("hour").agg(F.max("newest").alias("newest"))
    prior_hours_max = hourly_max.select(
        "hour", F.max("newest").over(prior_hours_window).alias("carried")
    )
    high_water_mark = F.greatest(
        "carried", F.max("newest").over(Window.partitionBy("hour").orderBy(INGESTED_AT))
    )
    return lookup_join(
        events,
        batches.join(prior_hours_max, "hour").select(
            INGESTED_AT, high_water_mark.alias("clock")
        ),
        INGESTED_AT,
    )
