"""Gold fact tables: sales at line and order grain, payments and support tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import LINE_AMOUNT, PAYMENTS
from tillhouse.functions import vocabularies
from tillhouse.functions.dates import (
    date_key,
    elapsed_days,
    elapsed_hours,
    coalesce_unknown_key,
)
from tillhouse.operators.running import (
    count_after,
    count_before,
    max_before,
    with_running_aggregates,
)
from tillhouse.operators.skew import HeavyKeys, lookup_join
from tillhouse.operators.temporal_joins import as_of_join
from tillhouse.plans.silver import ATTEMPT_ORDER, latest_records

SOLD_ORDER_COLUMNS = ["order_id", "order_date_sk", "channel", "order_total_amount"]


def sales(order_lines: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Build the sales fact: one row per line of a valid order, with the price at the time of sale.

    ``order_total_amount`` is the order's stored total, repeated on each of its lines. Deduplicate to one
    row per order before summing it.
    """
    orders = _with_order_dimension_keys(silver_orders).withColumnRenamed(
        "total_amount", "order_total_amount"
    )
    return lookup_join(priced_lines(order_lines), orders, "order_id")


def priced_lines(order_lines: DataFrame) -> DataFrame:
    """Select the line-level columns of the sales fact and compute the line total."""
    return order_lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("unit_price").alias("historical_unit_price"),
        (F.col("quantity") * F.col("unit_price"))
        .cast(LINE_AMOUNT)
        .alias("line_total_amount"),
    )


def to_order_grain(fact_orders: DataFrame) -> DataFrame:
    """Deduplicate the sales fact to one row per order to avoid double-counting order totals."""
    return fact_orders.select(SOLD_ORDER_COLUMNS).distinct()


def orders_with_lines(order_lines: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Return the same rows as ``to_order_grain(sales(...))`` without building the sales fact."""
    orders = _with_order_dimension_keys(silver_orders).withColumnRenamed(
        "total_amount", "order_total_amount"
    )
    return orders.select(SOLD_ORDER_COLUMNS).join(
        order_lines.select("order_id").distinct(), "order_id", "left_semi"
    )


def order_headers(
    silver_orders: DataFrame,
    customer_versions: DataFrame,
    heavy_customers: HeavyKeys | None = None,
    *,
    backdate_first_version: bool = False,
) -> DataFrame:
    """Return one row per valid order, with the customer's segment, city and country as of the order date.

    These are null for orders that predate the customer's history, unless ``backdate_first_version`` is set.
    """
    return as_of_join(
        _with_order_dimension_keys(silver_orders).drop("created_at"),
        customer_versions,
        key="customer_id",
        fact_time="order_date",
        fact_id="order_id",
        attributes=["segment", "city", "country"],
        backdate_first_version=backdate_first_version,
        heavy=heavy_customers,
    )


def order_milestones(
    silver_orders: DataFrame, bronze_orders: DataFrame, bronze_payments: DataFrame
) -> DataFrame:
    """Return one row per valid order, with when it was first paid, shipped, completed, cancelled and refunded.

    All delivered versions are considered, including superseded ones. Every version of a payment is attributed to
    the order that its latest version references. A milestone absent from all versions is null; it is never
    inferred from another milestone.
    """

    def first_status_time(status: str) -> Column:
        return F.min(F.when(F.col("state") == status, F.col("updated_at")))

    fulfilment_milestones = (
        bronze_orders.withColumn("state", vocabularies.ORDER_STATUS(F.col("status")))
        .groupBy("order_id")
        .agg(
            *(
                first_status_time(status).alias(f"{status.lower()}_at")
                for status in ("Shipped", "Completed", "Cancelled")
            )
        )
    )
    payment_versions = bronze_payments.withColumn(
        "state", vocabularies.PAYMENT_STATUS(F.col("status"))
    )
    payment_milestones = (
        latest_records(
            payment_versions,
            PAYMENTS,
            ["order_id"],
            paid=first_status_time("Approved"),
            refunded=first_status_time("Refunded"),
        )
        .groupBy("order_id")
        .agg(F.min("paid").alias("paid_at"), F.min("refunded").alias("refunded_at"))
    )
    orders = (
        _with_order_dimension_keys(silver_orders)
        .join(fulfilment_milestones, "order_id", "left")
        .join(payment_milestones, "order_id", "left")
    )
    duration_end_columns = {
        "hours_to_pay": "paid_at",
        "hours_to_ship": "shipped_at",
        "hours_to_complete": "completed_at",
    }
    return orders.withColumns(
        {
            name: elapsed_hours(F.col("order_date"), F.col(end))
            for name, end in duration_end_columns.items()
        }
    )


def payments(silver_payments: DataFrame) -> DataFrame:
    """Build the payments fact: one row per payment attempt, with its date dimension key."""
    return silver_payments.withColumnRenamed("status", "payment_status").withColumn(
        "payment_date_sk", date_key(F.col("payment_date"))
    )


def payment_attempts(
    silver_payments: DataFrame, heavy_orders: HeavyKeys | None = None
) -> DataFrame:
    """Number the payment attempts within each order and add the status of the previous attempt."""
    running_aggregates = {
        "earlier": count_before(),
        "previous": max_before(F.struct(*ATTEMPT_ORDER, "payment_status")),
        "later": count_after(),
    }
    required_columns = [
        "order_id",
        *ATTEMPT_ORDER,
        "payment_date_sk",
        "payment_method",
        "amount",
        "payment_status",
    ]
    attempts = payments(silver_payments).select(required_columns)
    return with_running_aggregates(
        attempts, ["order_id"], ATTEMPT_ORDER, running_aggregates, heavy_orders
    ).withColumns(
        {
            "payment_attempt_number": (F.col("earlier") + 1).cast("int"),
            "attempt_count": F.col("earlier") + 1 + F.col("later"),
            "is_retry": F.col("earlier") > 0,
            "is_last_attempt": F.col("later") == 0,
            "previous_status": F.col("previous.payment_status"),
        }
    )


def support_tickets(silver_tickets: DataFrame) -> DataFrame:
    """Build the support fact: one row per ticket, using a closed ticket's last update as its resolution time."""
    created_at = F.col("created_at")
    updated_at = F.col("updated_at")
    return silver_tickets.withColumnRenamed("status", "ticket_status").withColumns(
        {
            "customer_id": coalesce_unknown_key(F.col("customer_id")),
            "created_date_sk": date_key(created_at),
            "resolution_time_days": F.when(
                F.col("ticket_status") == "Closed", elapsed_days(created_at, updated_at)
            ),
        }
    )


def _with_order_dimension_keys(silver_orders: DataFrame) -> DataFrame:
    return silver_orders.select(
        "order_id",
        coalesce_unknown_key(F.col("customer_id")).alias("customer_id"),
        date_key(F.col("order_date")).alias("order_date_sk"),
        "order_date",
        "channel",
        F.col("status").alias("order_status"),
        "total_amount",
        "created_at",
    )
