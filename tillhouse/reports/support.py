"""Support reports: ticket volume, backlog and resolution times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.skew import HeavyKeys
from tillhouse.operators.temporal_joins import as_of_join

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def support_cards(fact_tickets: DataFrame) -> DataFrame:
    """Return one row with the mean resolution time in days and the resolved and open ticket counts."""
    return fact_tickets.agg(
        _mean_resolution_days(), _resolved_tickets(), _open_tickets()
    )


def resolution_by_segment(
    fact_tickets: DataFrame,
    customer_versions: DataFrame,
    heavy_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Aggregate ticket counts and resolution times by priority and customer segment as of ticket creation."""
    tickets = as_of_join(
        fact_tickets.drop("subject"),
        customer_versions,
        key="customer_id",
        fact_time="created_at",
        fact_id="ticket_id",
        attributes=["segment"],
        heavy=heavy_keys,
    )
    return tickets.groupBy("segment", "priority").agg(
        F.count("*").alias("ticket_count"),
        _open_tickets(),
        _resolved_tickets(),
        _mean_resolution_days(),
        F.max("resolution_time_days").alias("max_resolution_days"),
    )


def resolution_quantiles(fact_tickets: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate resolution time quantiles per priority, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "resolution_time_days", list(QUANTILES.values()), accuracy
    )
    return (
        fact_tickets.filter(F.col("resolution_time_days").isNotNull())
        .groupBy("priority")
        .agg(F.count("*").alias("ticket_count"), estimates.alias("days"))
        .select(
            "priority",
            "ticket_count",
            *(F.col("days")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def daily_backlog(fact_tickets: DataFrame) -> DataFrame:
    """Count opened, closed and unresolved tickets for each day, starting from the earliest creation date.

    A closed ticket's close date is the date of its last update, but no earlier than its creation date.
    """
    open_date = F.col("created_at").cast("date")
    close_date = F.when(
        F.col("ticket_status") == "Closed",
        F.greatest(open_date, F.col("updated_at").cast("date")),
    )
    daily_counts = (
        fact_tickets.filter(open_date.isNotNull())
        .select(
            F.posexplode(F.array(open_date, close_date)).alias(
                "is_closing", "calendar_date"
            )
        )
        .filter(F.col("calendar_date").isNotNull())
        .groupBy("calendar_date")
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    days = (
        build_date_spine(daily_counts, F.col("calendar_date"))
        .join(daily_counts, "calendar_date", "left")
        .fillna(0)
    )
    # The unpartitioned window processes only one row per calendar day, regardless of ticket volume.
    cumulative_window = Window.orderBy("calendar_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def _open_tickets() -> Column:
    return F.count_if(F.col("ticket_status") == "Open").alias("open_tickets")


def _resolved_tickets() -> Column:
    return F.count("resolution_time_days").alias("resolved_tickets")


def _mean_resolution_days() -> Column:
    # Values have two decimal places. Summing them as integer hundredths makes the mean independent of row order.
    hundredths = F.sum(F.rint(F.col("resolution_time_days") * 100).cast("long"))
    return F.try_divide(hundredths, F.count("resolution_time_days") * 100).alias(
        "mean_resolution_days"
    )
