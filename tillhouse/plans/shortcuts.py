"""Optimized read paths for callers that need only part of a table.

Deriving a table from Bronze ranks versions by all of their columns, which prevents column pruning.
These functions compute the same values from fewer columns and steps. If the table is already
materialized, they scan it instead, which is cheaper still.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from tillhouse.entities import CUSTOMERS, PRODUCTS
from tillhouse.operators.history import current_versions
from tillhouse.operators.integrity import drop_orphans
from tillhouse.plans import dimensions, facts, silver

if TYPE_CHECKING:
    from tillhouse.warehouse import SnapshotReader


def customer_ids(read: SnapshotReader) -> DataFrame:
    """Return the distinct customer IDs in ``silver_customers``."""
    source_table = (
        "silver_customers" if read.is_stored("silver_customers") else "raw_customers"
    )
    return silver.distinct_ids(read(source_table), CUSTOMERS)


def product_ids(read: SnapshotReader) -> DataFrame:
    """Return the product IDs in ``silver_products``."""
    if read.is_stored("silver_products"):
        return read("silver_products").select("product_id")
    return silver.distinct_ids(read("raw_products"), PRODUCTS)


def order_ids(read: SnapshotReader) -> DataFrame:
    """Return the order IDs in ``silver_orders``."""
    if read.is_stored("silver_orders"):
        return read("silver_orders").select("order_id")
    return silver.orders(read("raw_orders"), customer_ids(read), needed=[]).select(
        "order_id"
    )


def product_labels(read: SnapshotReader) -> DataFrame:
    """Return the names and categories in ``dim_product`` without reading the large description column."""
    label_columns = ["product_id", "product_name", "category"]
    if read.is_stored("dim_product") or read.is_stored("silver_products"):
        return read("dim_product").select(label_columns)
    return silver.clean(
        silver.latest_records(read("raw_products"), PRODUCTS, label_columns), PRODUCTS
    ).select(label_columns)


def customer_versions(read: SnapshotReader) -> DataFrame:
    """Return ``dim_customer`` for callers that don't need version end times."""
    if read.is_stored("dim_customer"):
        return read("dim_customer")
    return dimensions.customer_versions(read("silver_customers"))


def open_customer_versions(read: SnapshotReader) -> DataFrame:
    """Return the current version of each customer in ``dim_customer``."""
    if read.is_stored("dim_customer"):
        return current_versions(read("dim_customer"))
    return dimensions.latest_customer_versions(read("silver_customers"))


def lines_for_order_join(read: SnapshotReader) -> DataFrame:
    """Return ``silver_order_items`` for callers that don't need its timestamps.

    The result may contain orphans, which the caller must drop by joining to orders.
    """
    if read.is_stored("silver_order_items"):
        return read("silver_order_items")
    return silver.sellable_lines(
        read("raw_order_items"), product_ids(read), ["order_id", "unit_price"]
    )


def sold_lines(read: SnapshotReader) -> DataFrame:
    """Return ``fact_orders`` for callers that need only line-level columns."""
    if read.is_stored("fact_orders") or read.is_stored("silver_order_items"):
        return read("fact_orders")
    return facts.priced_lines(
        drop_orphans(lines_for_order_join(read), order_ids(read), "order_id")
    )


def sold_orders(read: SnapshotReader) -> DataFrame:
    """Return one row per order in ``fact_orders``, with its date key, channel and total."""
    if read.is_stored("fact_orders"):
        return facts.to_order_grain(read("fact_orders"))
    return facts.orders_with_lines(lines_for_order_join(read), read("silver_orders"))


def payments_for_order_join(read: SnapshotReader) -> DataFrame:
    """Return ``silver_payments`` for callers that need only its source columns.

    The result may contain orphans, which the caller must drop by joining to orders.
    """
    if read.is_stored("silver_payments"):
        return read("silver_payments")
    return silver.cleaned_payments(read("raw_payments"))


def payments_of_clean_orders(read: SnapshotReader) -> DataFrame:
    """Return ``silver_payments`` for callers that don't need attempt numbers or the mismatch flag."""
    if read.is_stored("silver_payments"):
        return read("silver_payments")
    return drop_orphans(payments_for_order_join(read), order_ids(read), "order_id")


def checked_payments(read: SnapshotReader) -> DataFrame:
    """Return ``silver_payments`` for callers that don't need attempt numbers."""
    if read.is_stored("silver_payments"):
        return read("silver_payments")
    return silver.checked_payments(read("raw_payments"), read("silver_orders"))


def tickets_without_bodies(read: SnapshotReader) -> DataFrame:
    """Return ``silver_support_tickets`` for callers that don't need the large ``body`` column."""
    if read.is_stored("silver_support_tickets"):
        return read("silver_support_tickets")
    return silver.tickets_without_bodies(
        read("raw_support_tickets"), customer_ids(read)
    )
