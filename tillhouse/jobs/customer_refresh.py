"""Refresh only the customer tables, e.g. after a manual correction between daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.session import map_concurrently
from tillhouse.storage.tables import Table
from tillhouse.streaming.customers import (
    update_customer_history,
    update_silver_customers,
)
from tillhouse.warehouse import Warehouse

LISTING_SORT_COLUMNS = ["customer_id", "start_date"]


def refresh_customers(warehouse: Warehouse) -> DataFrame:
    """Merge new customer rows into the history, then refresh the current view and the segment changes.

    The segment changes are also written as a report sorted by customer and start date for easy review,
    and returned in that order.
    """
    update_silver_customers(warehouse)
    update_customer_history(warehouse)
    _, segment_changes = map_concurrently(
        warehouse.spark,
        warehouse.refresh,
        ["dim_customer_current", "customer_segment_changes"],
    )
    sorted_changes = segment_changes.orderBy(*LISTING_SORT_COLUMNS)
    Table(warehouse.root / "reports" / "segment_change_listing").replace(sorted_changes)
    return sorted_changes
