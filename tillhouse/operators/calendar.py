"""Date spine generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, timestamp: Column) -> DataFrame:
    """Return one ``calendar_date`` per day from the earliest to the latest ``timestamp``, or no rows if none exist."""
    day = timestamp.cast("date")
    bounds = df.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    offsets = bounds.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("offset"),
    )
    return offsets.select(F.date_add("first", F.col("offset")).alias("calendar_date"))
