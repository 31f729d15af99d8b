"""Payment reports: order reconciliation, retries and status transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import PAYMENTS, TOTAL
from tillhouse.functions.dates import SECONDS_PER_HOUR, seconds_between
from tillhouse.functions.money import beyond_tolerance, coalesce_zero, sum_amount
from tillhouse.operators.history import START_AT, attribute_changes, distinct_versions
from tillhouse.operators.skew import HeavyKeys, forget_partitioning
from tillhouse.plans.silver import ATTEMPT_ORDER, clean


def orders_without_payment(
    silver_orders: DataFrame, silver_payments: DataFrame
) -> DataFrame:
    """Return Silver orders with no payment attempt. These need follow-up but are not data errors."""
    unpaid = silver_orders.join(
        silver_payments.select("order_id").distinct(), "order_id", "left_anti"
    )
    return unpaid.select(
        "order_id", "customer_id", "order_date", "channel", "status", "total_amount"
    )


def order_settlement(silver_orders: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Reconcile order totals with approved payments as settled, unpaid, underpaid, overpaid or unknown."""
    payment_totals = (
        forget_partitioning(silver_payments)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if("amount_mismatch_flag").alias("mismatch_count"),
            F.count_if(_has_status("Approved")).alias("approved_count"),
            sum_amount(F.when(_has_status("Approved"), F.col("amount"))).alias(
                "approved_amount"
            ),
            sum_amount(F.when(_has_status("Refunded"), F.col("amount"))).alias(
                "refunded_amount"
            ),
        )
    )
    orders = (
        silver_orders.select("order_id", "total_amount")
        .join(payment_totals, "order_id", "left")
        .fillna(0, ["attempt_count", "mismatch_count", "approved_count"])
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("approved_amount", "refunded_amount")
            }
        )
        .withColumn(
            "balance", (F.col("total_amount") - F.col("approved_amount")).cast(TOTAL)
        )
    )
    outcome = (
        F.when(F.col("total_amount").isNull(), "unknown")
        .when(~beyond_tolerance(F.col("balance")), "settled")
        .when(F.col("approved_count") == 0, "unpaid")
        .when(F.col("balance") > 0, "underpaid")
        .otherwise("overpaid")
    )
    return orders.withColumn("outcome", outcome).drop("approved_count")


def retry_outcomes(payments: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Count retries, first-attempt failures and recoveries of valid orders, grouped by first payment method."""
    order_attempts = payments.groupBy("order_id").agg(
        F.min(F.struct(*ATTEMPT_ORDER, "payment_method", "status")).alias("first"),
        F.bool_or(_has_status("Approved")).alias("is_approved"),
        F.count("*").alias("attempts"),
    )
    orders = order_attempts.join(order_ids, "order_id", "left_semi")
    first_failed = F.col("first.status") == "Failed"
    method_stats = orders.groupBy(
        F.col("first.payment_method").alias("first_method")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("attempts") > 1).alias("retried_orders"),
        F.count_if(first_failed).alias("first_failed"),
        F.count_if(first_failed & F.col("is_approved")).alias("recovered"),
        F.max("attempts").cast("int").alias("max_attempts"),
    )
    return method_stats.withColumn(
        "recovery_rate", F.try_divide("recovered", "first_failed")
    )


def status_transitions(
    bronze_payments: DataFrame, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Compute the count, total amount and mean duration of each payment status transition in the source data."""
    deduplicated = distinct_versions(
        bronze_payments,
        "payment_id",
        "updated_at",
        PAYMENTS.precedence_for(["amount", "status"]),
    )
    versions = clean(
        deduplicated.select("payment_id", START_AT, "amount", "status"), PAYMENTS
    )
    changes = attribute_changes(
        versions, "payment_id", "status", carry=["amount"], heavy=heavy_keys
    )
    total_seconds = F.sum(
        seconds_between(F.col(START_AT), F.col("successor")[START_AT])
    ).cast("double")
    return changes.groupBy(
        F.col("status").alias("from_status"),
        F.col("successor.status").alias("to_status"),
    ).agg(
        F.count("*").alias("transition_count"),
        sum_amount("successor.amount").alias("amount_total"),
        (total_seconds / F.count("*") / SECONDS_PER_HOUR).alias("mean_hours"),
    )


def _has_status(status: str) -> Column:
    return F.col("status") == status
