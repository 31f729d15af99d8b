"""App conversion funnel: view, add to cart and purchase, ordered by event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import max_before, min_before, with_running_aggregates
from tillhouse.operators.skew import HeavyKeys

EVENT_COLUMNS = ["event_id", "event_type", "event_time"]
STEP_EVENT_TYPES = ["product_view", "add_to_cart", "purchase"]
VIEW, CART, PURCHASE = 1, 2, 3
STEP_TIMES = ["viewed_at", "carted_at", "purchased_at"]


def funnel_steps(
    events: DataFrame,
    keys: Sequence[str],
    heavy_keys: HeavyKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Group events by ``keys`` and compute the timestamp of each funnel step, plus any extra ``aggregates``.

    A step is the earliest event of its type at or after the previous step, or null if there is none.
    Events with a null key, type or time are dropped.
    """
    event_time = F.col("event_time")
    step = F.col("step")
    valid_events = events.dropna(
        subset=[*keys, "event_type", "event_time"]
    ).withColumns(
        {
            "step": F.array_position(F.lit(STEP_EVENT_TYPES), F.col("event_type")),
            # Events with the same type and time are interchangeable; the hash only lets them be split across slices.
            "tie_break": F.hash("event_id"),
        }
    )
    running_aggregates = {
        "first_view": min_before(F.when(step == VIEW, event_time)),
        "last_cart": max_before(F.when(step == CART, event_time)),
    }
    order_by = ["event_time", "step", "tie_break"]
    timeline = with_running_aggregates(
        valid_events.drop("event_id", "event_type"),
        keys,
        order_by,
        running_aggregates,
        heavy_keys,
    )
    return timeline.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        F.min(F.when(step == VIEW, event_time)).alias("viewed_at"),
        F.min(
            F.when((step == CART) & F.col("first_view").isNotNull(), event_time)
        ).alias("carted_at"),
        F.min(
            F.when(
                (step == PURCHASE) & (F.col("last_cart") >= F.col("first_view")),
                event_time,
            )
        ).alias("purchased_at"),
    )


def sessions(
    silver_events: DataFrame, heavy_sessions: HeavyKeys | None = None
) -> DataFrame:
    """Compute funnel progress per session. Steps may involve different products, and there is no time limit."""
    events = silver_events.select(*EVENT_COLUMNS, "session_id", "customer_id")
    steps = funnel_steps(
        events,
        ["session_id"],
        heavy_sessions,
        customer_id=F.min("customer_id"),
        event_count=F.count("*"),
    )
    return steps.withColumn(
        "steps_reached", sum(F.col(name).isNotNull().cast("int") for name in STEP_TIMES)
    )


def conversion_by(steps: DataFrame, group_by: Column | str) -> DataFrame:
    """Count the funnels reaching each step and compute the view-to-purchase conversion rate per group."""
    step_counts = [F.count(name).alias(name.removesuffix("_at")) for name in STEP_TIMES]
    return with_conversion(
        steps.filter(F.col("viewed_at").isNotNull()).groupBy(group_by).agg(*step_counts)
    )


def with_conversion(step_counts: DataFrame) -> DataFrame:
    """Add ``conversion``, the ratio of the ``purchased`` count to the ``viewed`` count."""
    return step_counts.withColumn("conversion", F.try_divide("purchased", "viewed"))
