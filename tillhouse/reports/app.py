"""App conversion funnels and reconciliation of purchase events against orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import HeavyKeys
from tillhouse.operators.temporal_joins import as_of_join, nearest_join
from tillhouse.plans.funnels import EVENT_COLUMNS, conversion_by, funnel_steps

MATCH_TOLERANCE = timedelta(minutes=10)


def product_funnel(
    silver_events: DataFrame,
    dim_product: DataFrame,
    heavy_sessions: HeavyKeys | None = None,
) -> DataFrame:
    """Count the sessions that reach each funnel step (view, cart, purchase) for each viewed product."""
    keys = ["session_id", "product_id"]
    steps = funnel_steps(
        silver_events.select(*EVENT_COLUMNS, *keys), keys, heavy_sessions
    )
    funnel_counts = conversion_by(steps, "product_id")
    return funnel_counts.join(dim_product, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "viewed",
        "carted",
        "purchased",
        (F.col("carted") - F.col("purchased")).alias("abandoned"),
        "conversion",
    )


def funnel_by_segment(
    sessions: DataFrame,
    customer_versions: DataFrame,
    heavy_customers: HeavyKeys | None = None,
) -> DataFrame:
    """Compute the funnel per audience: the customer's segment as of the session's first view, anonymous, or unknown."""
    sessions_with_segment = as_of_join(
        sessions.filter(F.col("viewed_at").isNotNull()),
        customer_versions,
        key="customer_id",
        fact_time="viewed_at",
        fact_id="session_id",
        attributes=["segment"],
        heavy=heavy_customers,
    )
    audience = F.when(F.col("customer_id").isNull(), "anonymous").otherwise(
        F.coalesce("segment", F.lit("unknown"))
    )
    return conversion_by(sessions_with_segment, audience.alias("audience"))


def match_purchases(
    silver_events: DataFrame,
    fact_orders: DataFrame,
    tolerance: timedelta = MATCH_TOLERANCE,
    heavy_customers: HeavyKeys | None = None,
) -> DataFrame:
    """Match each purchase event to the order nearest in time for the same customer and product.

    The order columns are null if no order falls within ``tolerance``.
    """
    purchases = silver_events.filter(F.col("event_type") == "purchase")
    return nearest_join(
        purchases.select("event_id", "customer_id", "product_id", "event_time"),
        fact_orders,
        keys=["customer_id", "product_id"],
        event_time="event_time",
        event_id="event_id",
        candidate_time="order_date",
        candidate_id="order_id",
        tolerance=tolerance,
        heavy=heavy_customers,
    )
