"""Test that incremental sales fact updates detect new rows by load rather than by ingestion timestamp."""

from __future__ import annotations

from tests.comparing import assert_same_rows
from tests.made_up import at, append_to_bronze
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.jobs.sales_update import update_sales


def test_late_load_with_old_timestamp_is_applied_once(warehouse):
    def run_update():
        return update_sales(warehouse, since=at(5)).select(
            "order_item_id", "change_type"
        )

    def ingest(entity, day, *records):
        append_to_bronze(
            warehouse,
            entity,
            [{**record, "ingested_at": at(day)} for record in records],
        )

    ingest(CUSTOMERS, 5, {"customer_id": 1})
    ingest(PRODUCTS, 5, {"product_id": 1})
    ingest(ORDERS, 5, *({"order_id": n, "customer_id": n} for n in (1, 2)))
    ingest(
        ORDER_ITEMS,
        5,
        *(
            {"order_item_id": n, "order_id": n, "product_id": 1, "quantity": 1}
            for n in (1, 2)
        ),
    )
    assert_same_rows(run_update(), [(1, "insert")])

    ingest(CUSTOMERS, 1, {"customer_id": 1}, {"customer_id": 2}, {"customer_id": None})
    assert_same_rows(run_update(), [(2, "insert")])
    assert_same_rows(run_update(), [])
