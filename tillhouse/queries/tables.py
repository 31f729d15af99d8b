"""Entry points that refresh and return a Silver or Gold table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.export import export_gold
from tillhouse.jobs.refresh import rebuild_from_bronze
from tillhouse.jobs.sales_update import store_sales_as_of, update_sales
from tillhouse.plans.current_state import PAYMENT_STATE, PRODUCT_STATE
from tillhouse.streaming.customers import (
    update_immutable_history,
    update_customer_history,
    update_silver_customers,
)
from tillhouse.streaming.upserts import upsert_new_rows
from tillhouse.warehouse import Warehouse


def full_rebuild_from_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the six Silver and eight Gold tables of the daily refresh, and return their control totals."""
    return rebuild_from_bronze(Warehouse.open(spark, location))


def gold_snapshot_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the dashboard's eight tables as one snapshot, and return its manifest."""
    return export_gold(Warehouse.open(spark, location)).manifest()


def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Stream new customer rows into Silver, which retains every version in cleaned form."""
    warehouse = Warehouse.open(spark, location)
    update_silver_customers(warehouse)
    return warehouse.read("silver_customers")


def silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the latest, cleaned version of each product."""
    return Warehouse.open(spark, location).refresh("silver_products")


def silver_orders(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the latest, cleaned version of each order that references a known customer."""
    return Warehouse.open(spark, location).refresh("silver_orders")


def silver_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the order lines that have a positive quantity, a known product and a valid order."""
    return Warehouse.open(spark, location).refresh("silver_order_items")


def silver_payments(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the payments for valid orders, with attempt numbers and an amount mismatch flag."""
    return Warehouse.open(spark, location).refresh("silver_payments")


def silver_support_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the latest, cleaned version of each ticket that references a known customer."""
    return Warehouse.open(spark, location).refresh("silver_support_tickets")


def payments_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new payment versions into the current-state table that mirrors the source."""
    return upsert_new_rows(Warehouse.open(spark, location), PAYMENT_STATE)


def dim_customer(spark: SparkSession, location: str) -> DataFrame:
    """Stream new customer rows through Silver into the SCD Type 2 history, resequencing late-arriving changes."""
    warehouse = Warehouse.open(spark, location)
    update_silver_customers(warehouse)
    update_customer_history(warehouse)
    return warehouse.read("dim_customer")


def dim_customer_close_and_insert(spark: SparkSession, location: str) -> DataFrame:
    """Stream new customer rows through Silver into the SCD Type 2 history whose closed versions are immutable."""
    warehouse = Warehouse.open(spark, location)
    update_silver_customers(warehouse)
    return update_immutable_history(warehouse).drop(
        "signup_date", "created_at", "updated_at"
    )


def dim_customer_current(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the table holding the current version of each customer."""
    return Warehouse.open(spark, location).refresh("dim_customer_current")


def dim_customer_tracked(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the compact history, which tracks only changes to segment, city or country."""
    return Warehouse.open(spark, location).refresh("dim_customer_tracked")


def customer_segment_changes(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the table of customer segment transitions."""
    return Warehouse.open(spark, location).refresh("customer_segment_changes")


def dim_product(spark: SparkSession, location: str) -> DataFrame:
    """Run a full refresh of the product dimension."""
    return Warehouse.open(spark, location).refresh("dim_product")


def dim_product_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new product versions into the live product dimension."""
    return upsert_new_rows(Warehouse.open(spark, location), PRODUCT_STATE)


def dim_date_from_data(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the date dimension covering all valid orders, payments and tickets."""
    return Warehouse.open(spark, location).refresh("dim_date_from_data")


def fact_orders(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the sales fact table, which has one row per order line."""
    return Warehouse.open(spark, location).refresh("fact_orders")


def fact_orders_incremental(
    spark: SparkSession, location: str, cutoff: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Apply loads from ``cutoff`` onward to the sales fact table and return the inserted, updated and deleted lines.

    If the table does not exist yet, it is first built from the loads before ``cutoff``.
    """
    warehouse = Warehouse.open(spark, location)
    if not warehouse.is_stored("fact_orders"):
        store_sales_as_of(warehouse, cutoff)
    return update_sales(warehouse, cutoff).select(
        "order_item_id",
        "change_type",
        "order_id",
        "customer_id",
        "product_id",
        "order_date_sk",
        "channel",
        "order_status",
        "quantity",
        "line_total_amount",
        "order_total_amount",
    )


def fact_order_headers(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the order fact table, which attributes each order to the customer version in effect at order time."""
    return Warehouse.open(spark, location).refresh("fact_order_headers")


def fact_order_milestones(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the table recording when each order was paid, shipped, completed, cancelled and refunded."""
    return Warehouse.open(spark, location).refresh("fact_order_milestones")


def fact_payments(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the payment fact table, which has one row per attempt."""
    return Warehouse.open(spark, location).refresh("fact_payments")


def fact_payment_attempts(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the table of payment attempt numbers used by the dashboard."""
    return Warehouse.open(spark, location).refresh("fact_payment_attempts")


def fact_support_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the support fact table, which has one row per ticket with its resolution time."""
    return Warehouse.open(spark, location).refresh("fact_support_tickets")
