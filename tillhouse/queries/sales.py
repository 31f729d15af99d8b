"""Entry points for sales and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.plans import facts, shortcuts
from tillhouse.reports import payments, sales
from tillhouse.streaming.totals import update_daily_revenue
from tillhouse.warehouse import SnapshotReader, Warehouse


def category_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by month, product category and customer country."""
    reader = SnapshotReader.open(spark, location)
    return sales.category_monthly_revenue(
        reader("fact_orders"),
        reader("dim_date"),
        shortcuts.product_labels(reader),
        reader("dim_customer_current"),
    )


def revenue_by_segment_then_and_now(spark: SparkSession, location: str) -> DataFrame:
    """Compare revenue by customer segment at order time with revenue by current segment."""
    reader = SnapshotReader.open(spark, location)
    return sales.revenue_by_segment_then_and_now(
        reader("fact_order_headers"), reader("dim_customer_current")
    )


def orders_before_history(spark: SparkSession, location: str) -> DataFrame:
    """Return orders that predate their customer's first version, attributed to that version as a fallback."""
    reader = SnapshotReader.open(spark, location)
    versions = shortcuts.customer_versions(reader)
    heavy_customers = reader.heavy_keys("customer_id", CUSTOMERS, ORDERS)
    orders = facts.order_headers(
        reader("silver_orders"), versions, heavy_customers, backdate_first_version=True
    )
    return orders.filter("order_date < version_start_at")


def revenue_definitions(spark: SparkSession, location: str) -> DataFrame:
    """Compare revenue per channel across definitions: order totals, dashboard, excluding cancellations, line totals."""
    reader = SnapshotReader.open(spark, location)
    return sales.revenue_definitions(
        reader("silver_orders"), shortcuts.lines_for_order_join(reader)
    )


def price_drift(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's selling prices with its current catalogue price."""
    reader = SnapshotReader.open(spark, location)
    return sales.price_drift(shortcuts.sold_lines(reader), reader("dim_product"))


def products_bought_together(
    spark: SparkSession, location: str, min_orders: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift, for cross-selling."""
    reader = SnapshotReader.open(spark, location)
    return sales.bought_together(
        shortcuts.sold_lines(reader), shortcuts.product_labels(reader), min_orders
    )


def daily_revenue_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream new order versions into the table of daily revenue per channel and return it."""
    return update_daily_revenue(Warehouse.open(spark, location))


def orders_without_payment(spark: SparkSession, location: str) -> DataFrame:
    """Return valid orders with no payment attempts."""
    reader = SnapshotReader.open(spark, location)
    return payments.orders_without_payment(
        reader("silver_orders"), shortcuts.payments_for_order_join(reader)
    )


def order_settlement(spark: SparkSession, location: str) -> DataFrame:
    """Return the paid amount and outstanding balance for each order."""
    reader = SnapshotReader.open(spark, location)
    return payments.order_settlement(
        reader("silver_orders"), shortcuts.checked_payments(reader)
    )


def payment_retry_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Report failed first attempts and successful retries per payment method."""
    reader = SnapshotReader.open(spark, location)
    return payments.retry_outcomes(
        shortcuts.payments_for_order_join(reader), shortcuts.order_ids(reader)
    )


def payment_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the count, amount and mean duration for each payment status transition."""
    reader = SnapshotReader.open(spark, location)
    return payments.status_transitions(
        reader("raw_payments"), reader.heavy_keys("payment_id", PAYMENTS)
    )
