"""Test change data capture between full snapshots of synthetic orders."""

from __future__ import annotations

from tests.comparing import assert_same_rows
from tests.made_up import at, create_df, write_parquet
from tillhouse.cli import main
from tillhouse.entities import ORDERS
from tillhouse.sources.snapshots import list_changes


def make_orders(*rows):
    return [
        dict(zip(("order_id", "channel", "status", "updated_at"), row)) for row in rows
    ]


OLD_SNAPSHOT = make_orders(
    (1, "web", None, at(1)),
    (2, "web", "pending", at(5)),
    (3, "app", "pending", at(2)),
    (4, "app"),
)
NEW_SNAPSHOT = make_orders(
    (1, "web", None, at(1)),
    (2, "web", "shipped", at(6)),
    (3, None, "Pending", at(2)),
    (5, "app", None, at(5)),
    (6, "app"),
    (None, "app"),
)
EXPECTED_CHANGES = [
    ("orders", 2, "update", "status,updated_at", False),
    ("orders", 3, "update", "channel,status", True),
    ("orders", 5, "insert", None, True),
    ("orders", 6, "insert", None, True),
]


def capture(warehouse, snapshot):
    return list_changes(
        warehouse.change_capture(ORDERS).capture(
            create_df(warehouse.spark, ORDERS.schema, snapshot)
        ),
        ORDERS,
    )


def test_each_snapshot_is_diffed_against_previous_snapshot(warehouse):
    assert_same_rows(
        capture(warehouse, OLD_SNAPSHOT),
        [("orders", order_id, "insert", None, False) for order_id in (1, 2, 3, 4)],
    )
    assert_same_rows(capture(warehouse, NEW_SNAPSHOT), EXPECTED_CHANGES)
    assert capture(warehouse, NEW_SNAPSHOT).isEmpty()
    assert [path[-8:] for path in warehouse.obsolete_folders()] == [
        "1/export",
        "2/export",
    ]


def test_failed_capture_preserves_previous_snapshot(spark, warehouse, crash):
    warehouse.change_capture(ORDERS).start_from(
        create_df(spark, ORDERS.schema, OLD_SNAPSHOT)
    )
    with crash("before", "orders"):
        capture(warehouse, NEW_SNAPSHOT)
    assert_same_rows(capture(warehouse, NEW_SNAPSHOT), EXPECTED_CHANGES)


def test_capture_command_appends_full_changed_records_to_bronze_once(
    warehouse, tmp_path
):
    for index, snapshot in enumerate([OLD_SNAPSHOT, NEW_SNAPSHOT, NEW_SNAPSHOT]):
        write_parquet(tmp_path / f"{index}.parquet", ORDERS.schema, snapshot)
        main(
            [
                "capture",
                warehouse.root.path,
                "orders",
                str(tmp_path / f"{index}.parquet"),
            ]
        )
    expected = create_df(
        warehouse.spark, ORDERS.schema, OLD_SNAPSHOT + NEW_SNAPSHOT[1:-1]
    )
    assert_same_rows(warehouse.read("raw_orders").select(ORDERS.columns), expected)
