"""Customer reports: change auditing, segment migration, activity totals and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INGESTED_AT
from tillhouse.frames import union_all
from tillhouse.functions.dates import month_index
from tillhouse.functions.money import coalesce_zero, sum_amount
from tillhouse.operators.history import END_AT, START_AT
from tillhouse.operators.running import min_after, with_running_aggregates
from tillhouse.operators.skew import HeavyKeys

VERSION_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "phone",
    "city",
    "country",
    "segment",
    "updated_at",
    START_AT,
    END_AT,
]


def change_audit(
    bronze_customers: DataFrame, heavy_customers: HeavyKeys | None = None
) -> DataFrame:
    """Count rows with a null ``updated_at``, duplicate rows and late-arriving versions per customer.

    A version is late if a newer version arrived in an earlier load.
    """
    has_updated_at = F.col("updated_at").isNotNull()
    version_arrivals = (
        bronze_customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "updated_at")
        .agg(F.count("*").alias("rows"), F.min(INGESTED_AT).alias("arrived_at"))
    )
    arrivals_with_successor = with_running_aggregates(
        version_arrivals,
        ["customer_id"],
        ["updated_at"],
        {"successor_arrived_at": min_after("arrived_at")},
        heavy_customers,
    )
    return arrivals_with_successor.groupBy("customer_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(has_updated_at, 0).otherwise(F.col("rows"))).alias(
            "unsequenced_rows"
        ),
        F.count_if(has_updated_at).alias("version_count"),
        F.sum(F.when(has_updated_at, F.col("rows") - 1).otherwise(0)).alias(
            "repeated_rows"
        ),
        F.count_if(
            has_updated_at & (F.col("successor_arrived_at") < F.col("arrived_at"))
        ).alias("late_versions"),
    )


def migration_matrix(segment_changes: DataFrame) -> DataFrame:
    """Count transitions per year and segment pair, with their share of all transitions from the source segment."""
    transitions = segment_changes.groupBy(
        F.year("change_date").alias("year"), "last_segment", "new_segment"
    ).agg(
        F.count("*").alias("change_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    outgoing_total = F.sum("change_count").over(
        Window.partitionBy("year", "last_segment")
    )
    return transitions.withColumn(
        "change_share", F.col("change_count") / outgoing_total
    )


def month_end_counts(history: DataFrame) -> DataFrame:
    """Count customers per segment and country at each month end, through the month of the last change.

    Each version contributes +1 in its start month and -1 in its end month. Only the running totals of these
    deltas are exploded across months, never the versions themselves.
    """
    group_columns = ["segment", "country"]
    deltas = [
        F.struct(
            F.trunc(F.col(bound).cast("date"), "month").alias("month"),
            F.lit(delta).alias("step"),
        )
        for bound, delta in ((START_AT, 1), (END_AT, -1))
    ]
    monthly_deltas = (
        history.select(*group_columns, F.inline(F.array(*deltas)))
        .filter(F.col("month").isNotNull())
        .groupBy(*group_columns, "month")
        .agg(F.sum("step").alias("step"))
    )
    month_window = Window.partitionBy(*group_columns).orderBy("month")
    end_month_exclusive = monthly_deltas.select(
        F.add_months(F.max("month"), 1)
    ).scalar()
    running_counts = monthly_deltas.withColumns(
        {
            "customer_count": F.sum("step").over(month_window),
            "until": F.lead("month").over(month_window),
        }
    ).withColumn(
        "months_held",
        F.months_between(F.coalesce("until", end_month_exclusive), "month").cast("int"),
    )
    return (
        running_counts.filter(F.col("customer_count") > 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("months_held") - 1)))
        .select(
            F.add_months("month", F.col("offset")).alias("month_start"),
            *group_columns,
            "customer_count",
        )
    )


def overview(
    current_customers: DataFrame,
    silver_orders: DataFrame,
    payments: DataFrame,
    fact_tickets: DataFrame,
    segment_changes: DataFrame,
) -> DataFrame:
    """Return one row per customer summarizing orders, approved payments, tickets and segment changes.

    The activity types are unioned and aggregated together to avoid join fan-out.
    """
    approved = (
        payments.filter(F.col("status") == "Approved")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("approved"))
    )
    orders = silver_orders.select(
        "order_id", "customer_id", "order_date", "total_amount"
    )
    activity = union_all(
        [
            orders.join(approved, "order_id", "left"),
            fact_tickets.select("customer_id", "ticket_id", "ticket_status"),
            segment_changes.select("customer_id", "change_date"),
        ]
    )
    totals = activity.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        sum_amount("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        sum_amount("approved").alias("approved_amount"),
        F.count("ticket_id").alias("ticket_count"),
        F.count_if(F.col("ticket_status") == "Open").alias("open_tickets"),
        F.count("change_date").alias("segment_changes"),
    )
    return (
        current_customers.select("customer_id", "segment", "country")
        .join(totals, "customer_id", "left")
        .fillna(0, ["order_count", "ticket_count", "open_tickets", "segment_changes"])
        .withColumns(
            {name: coalesce_zero(name) for name in ("revenue", "approved_amount")}
        )
    )


def cohort_retention(
    current_customers: DataFrame, silver_orders: DataFrame
) -> DataFrame:
    """Compute active customers, revenue and retention by monthly signup cohort and months since signup.

    Every cohort has a row for month 0. Orders before the signup month give negative offsets; customers and orders
    without a date are excluded. Orders are pre-aggregated by customer and month so hot keys can't skew the join.
    """
    cohorts = current_customers.select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    ).dropna()
    monthly_orders = (
        silver_orders.filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_index(F.col("order_date")).alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("spent"))
    )
    age_column = "months_since_signup"
    signup_month = month_index(F.col("cohort_month"))
    activity = monthly_orders.join(cohorts, "customer_id").withColumn(
        age_column, F.col("month") - signup_month
    )
    signups = cohorts.withColumns({age_column: F.lit(0), "signed_up": F.lit(True)})
    cohort_metrics = (
        union_all([activity, signups])
        .groupBy("cohort_month", age_column)
        .agg(
            F.sum(F.count("signed_up"))
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            F.count("orders").alias("active_customers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
            coalesce_zero(sum_amount("spent")).alias("revenue"),
        )
    )
    return cohort_metrics.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )
