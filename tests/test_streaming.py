"""Test that tables updated in micro-batches match a full rebuild, regardless of arrival order or crashes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    to_row_multiset,
    run_reference_sql,
    create_stress_session,
)
from tests.made_up import (
    LOAD_TIMES,
    at,
    append_to_bronze,
    create_df,
    split_randomly,
    generate_edge_case_tables,
)
from tillhouse.entities import APP_EVENTS, CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.jobs.customer_refresh import refresh_customers
from tillhouse.plans.current_state import (
    EVENT_STATE,
    ORDER_STATE,
    PAYMENT_STATE,
    PRODUCT_STATE,
)
from tillhouse.storage.tables import Table
from tillhouse.streaming import customers
from tillhouse.streaming.feeds import Pace
from tillhouse.streaming.totals import (
    ParentReference,
    update_daily_revenue,
    update_hourly_events,
    update_totals,
)
from tillhouse.streaming.upserts import ROWS_WITHOUT_ID, upsert_new_rows
from tillhouse.warehouse import Warehouse

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def feed_with_crashes(crash):
    """Ingest the edge-case rows in three shuffled loads, crash the job after each, then run it to completion."""

    def feed(warehouse, entity, table_name, run_job):
        for crash_point, batch in zip(
            ["after", "before", "after"],
            split_randomly(EDGE_CASE_TABLES[entity.bronze_table], 3),
        ):
            append_to_bronze(warehouse, entity, batch)
            with crash(crash_point, table_name):
                run_job()
        return run_job()

    return feed


def get_latest_changes(table):
    version = table.version()
    return table.changes_after(version.number - 1, version)


def test_silver_customers_process_and_count_each_row_exactly_once(
    warehouse, odd_data, feed_with_crashes
):
    feed_with_crashes(
        warehouse,
        CUSTOMERS,
        "silver_customers",
        lambda: customers.update_silver_customers(warehouse),
    )
    assert_matches_definition(
        warehouse.read("silver_customers"), "silver_customers", odd_data
    )

    table = warehouse.table("silver_customers")
    rule_counts = [
        (rule, counts["passed"], counts["failed"])
        for rule, counts in table.properties()["rule_counts"].items()
    ]
    expected_sql = "SELECT rule_name, passed, failed FROM quality_rule_report WHERE entity = 'customers'"
    assert_same_rows(rule_counts, run_reference_sql(expected_sql, odd_data))
    assert table.read().filter("processed_at IS NULL").isEmpty()


@pytest.mark.parametrize("is_strained", [False, True], ids=["plain", "sliced"])
def test_history_handles_out_of_order_changes(
    spark, tmp_path, odd_data, feed_with_crashes, is_strained
):
    warehouse = Warehouse.create(
        create_stress_session(spark) if is_strained else spark, str(tmp_path)
    )

    def run_job():
        customers.update_silver_customers(warehouse)
        customers.update_customer_history(warehouse)

    feed_with_crashes(warehouse, CUSTOMERS, "dim_customer", run_job)
    assert_matches_definition(warehouse.read("dim_customer"), "dim_customer", odd_data)
    unsequenced = run_reference_sql(
        "SELECT * FROM silver_customers WHERE updated_at IS NULL", odd_data
    )
    assert_same_rows(
        customers.get_unsequenced_changes_table(warehouse).read(), unsequenced
    )


def test_segment_change_closes_current_version_and_inserts_new_version(
    spark, warehouse
):
    def make_customer(customer_id, day, segment):
        return {
            "customer_id": customer_id,
            "segment": segment,
            "updated_at": at(day),
            "ingested_at": at(day),
        }

    append_to_bronze(
        warehouse,
        CUSTOMERS,
        [
            make_customer(1, 1, "regular"),
            make_customer(2, 1, "vip"),
            make_customer(2, 2, "premium"),
        ],
    )
    refresh_customers(warehouse)
    customers.append_customer_changes(
        warehouse,
        create_df(spark, customers.SILVER.schema, [make_customer(1, 5, "VIP")]),
    )
    segment_changes = refresh_customers(warehouse)

    assert [
        (change.customer_id, change.new_segment) for change in segment_changes.collect()
    ] == [(1, "VIP"), (2, "Premium")]
    assert_same_rows(
        warehouse.read("dim_customer_current").select("segment"),
        [("VIP",), ("Premium",)],
    )
    assert_same_rows(
        get_latest_changes(warehouse.table("dim_customer")).select(
            "change_type", "segment", "start_at", "end_at"
        ),
        [
            ("superseded", "Regular", at(1), None),
            ("update", "Regular", at(1), at(5)),
            ("insert", "VIP", at(5), None),
        ],
    )


def test_immutable_history_preserves_closed_versions_and_accounts_for_every_row(
    warehouse, odd_data, crash
):
    closed_versions = to_row_multiset([])
    for load_times in (LOAD_TIMES[:1], LOAD_TIMES[1:3], LOAD_TIMES[3:]):
        append_to_bronze(
            warehouse,
            CUSTOMERS,
            [
                row
                for row in EDGE_CASE_TABLES["raw_customers"]
                if row["ingested_at"] in load_times
            ],
        )
        customers.update_silver_customers(warehouse)
        with crash(
            "after",
            "rejected_customers" if len(load_times) > 1 else "dim_customer_as_reported",
        ):
            customers.update_immutable_history(warehouse)
        history = customers.update_immutable_history(warehouse)
        assert closed_versions <= (
            closed_versions := to_row_multiset(history.filter("end_at IS NOT NULL"))
        )

    reported = history.drop("signup_date", "created_at", "updated_at")
    assert_matches_definition(reported, "dim_customer_close_and_insert", odd_data)
    rejected = (
        customers.get_rejected_changes_table(warehouse)
        .read()
        .selectExpr("*", "explode(sequence(1, copies))")
    )
    assert_same_rows(
        history.select(CUSTOMERS.columns).union(rejected.select(CUSTOMERS.columns)),
        warehouse.read("silver_customers").select(CUSTOMERS.columns),
    )
    reasons = rejected.selectExpr("updated_at IS NULL", "reason").distinct()
    assert_same_rows(reasons, [(True, "unsequenced"), (False, "stale")])


def test_rebuilding_silver_does_not_duplicate_quarantined_rows(warehouse):
    def ingest_and_refresh(*versions):
        rows = [
            {
                "customer_id": 1,
                "updated_at": update_day and at(update_day),
                "ingested_at": at(load_day),
            }
            for update_day, load_day in versions
        ]
        append_to_bronze(warehouse, CUSTOMERS, rows)
        warehouse.refresh("silver_customers")
        customers.update_customer_history(warehouse)
        return customers.update_immutable_history(warehouse).select(
            "start_at", "end_at"
        )

    ingest_and_refresh((2, 2), (1, 3), (None, 3))
    assert_same_rows(ingest_and_refresh((4, 4)), [(at(2), at(4)), (at(4), None)])
    rejected = customers.get_rejected_changes_table(warehouse).read()
    assert_same_rows(
        rejected.select("updated_at", "copies", "reason"),
        [(at(1), 1, "stale"), (None, 1, "unsequenced")],
    )
    assert customers.get_unsequenced_changes_table(warehouse).read().count() == 1


def test_load_metrics_count_each_row_once(warehouse, odd_data, feed_with_crashes):
    load_metrics = feed_with_crashes(
        warehouse,
        CUSTOMERS,
        "customer_loads",
        lambda: customers.update_customer_load_metrics(warehouse),
    )
    assert_matches_definition(load_metrics, "customer_rule_metrics_stream", odd_data)


@pytest.mark.parametrize(
    ("definition", "state"),
    [
        ("silver_app_events", EVENT_STATE),
        ("payments_upsert", PAYMENT_STATE),
        ("dim_product_upsert", PRODUCT_STATE),
    ],
    ids=["events", "payments", "products"],
)
def test_upserts_match_reference_definition(
    warehouse, odd_data, feed_with_crashes, definition, state
):
    result = feed_with_crashes(
        warehouse, state.entity, state.table, lambda: upsert_new_rows(warehouse, state)
    )
    assert_matches_definition(result, definition, odd_data)
    null_id_count = sum(
        row[state.entity.id] is None
        for row in EDGE_CASE_TABLES[state.entity.bronze_table]
    )
    assert warehouse.table(state.table).properties()[ROWS_WITHOUT_ID] == null_id_count


def test_redelivered_stale_version_does_not_undo_refund_or_write_changes(warehouse):
    for load_day, (status, updated_at) in enumerate(
        [("approved", at(1)), ("refunded", at(2)), ("approved", at(1))]
    ):
        payment = {
            "payment_id": 1,
            "status": status,
            "updated_at": updated_at,
            "ingested_at": at(load_day),
        }
        append_to_bronze(warehouse, PAYMENTS, [payment])
    assert_same_rows(
        upsert_new_rows(warehouse, PAYMENT_STATE, ONE_FILE_PER_BATCH).select("status"),
        [("Refunded",)],
    )
    assert get_latest_changes(warehouse.table(PAYMENT_STATE.table)).isEmpty()


def test_hourly_counts_reflect_deduplicated_events(
    warehouse, odd_data, feed_with_crashes
):
    hourly_counts = feed_with_crashes(
        warehouse,
        APP_EVENTS,
        "hourly_event_counts",
        lambda: update_hourly_events(warehouse),
    )
    assert_matches_definition(hourly_counts, "hourly_event_counts", odd_data)


def test_daily_revenue_reflects_latest_order_versions(
    warehouse, odd_data, feed_with_crashes
):
    append_to_bronze(warehouse, CUSTOMERS, EDGE_CASE_TABLES["raw_customers"])
    daily_revenue = feed_with_crashes(
        warehouse, ORDERS, "orders_current", lambda: update_daily_revenue(warehouse)
    )
    assert_matches_definition(daily_revenue, "daily_revenue_stream", odd_data)


def test_daily_revenue_retracts_old_versions_and_includes_orders_of_late_arriving_customers(
    warehouse,
):
    def ingest_order_and_update_revenue(load_day, customer_id, channel, amount):
        order = {
            "order_id": 1,
            "customer_id": customer_id,
            "channel": channel,
            "total_amount": amount,
        }
        append_to_bronze(
            warehouse,
            ORDERS,
            [{**order, "order_date": at(1), "ingested_at": at(load_day)}],
        )
        return update_daily_revenue(warehouse)

    append_to_bronze(warehouse, CUSTOMERS, [{"customer_id": 1, "ingested_at": at(1)}])
    assert_same_rows(
        ingest_order_and_update_revenue(1, 1, "web", Decimal(5)),
        [(20260301, "Web", 1, Decimal(5))],
    )
    assert_same_rows(
        ingest_order_and_update_revenue(2, 1, "web", None), [(20260301, "Web", 1, None)]
    )
    assert_same_rows(ingest_order_and_update_revenue(3, 2, "app", Decimal(7)), [])
    append_to_bronze(warehouse, CUSTOMERS, [{"customer_id": 2, "ingested_at": at(4)}])
    assert_same_rows(
        update_daily_revenue(warehouse), [(20260301, "App", 1, Decimal(7))]
    )


def test_totals_add_only_orders_of_new_customers_without_full_recompute(warehouse):
    orders = warehouse.table("orders_current")
    totals = Table(warehouse.root / "gold" / "orders_per_customer")
    parents = ParentReference(warehouse.bronze(CUSTOMERS), "customer_id")

    def run_incremental_update(customer_ids, order_changes=None):
        def compute_contributions(df):
            processed_rows.extend(df.select("order_id", "sign").collect())
            return df.selectExpr("customer_id", "bigint(sign) AS row_count")

        processed_rows = []
        append_to_bronze(
            warehouse,
            CUSTOMERS,
            [
                {"customer_id": customer_id, "ingested_at": at(1)}
                for customer_id in customer_ids
            ],
        )
        if order_changes:
            append_to_bronze(
                warehouse,
                ORDERS,
                [
                    dict(zip(("order_id", "customer_id", "ingested_at"), row))
                    for row in order_changes
                ],
            )
            upsert_new_rows(warehouse, ORDER_STATE)
        update_totals(totals, orders, ["customer_id"], compute_contributions, parents)
        return processed_rows

    assert_same_rows(
        run_incremental_update([1], [(n, n, at(1)) for n in (1, 2, 3)]), [(1, 1)]
    )
    assert_same_rows(run_incremental_update([1, 2, 2, None]), [(2, 1)])
    assert_same_rows(
        run_incremental_update([3], [(1, 3, at(2))]), [(1, -1), (1, 1), (3, 1)]
    )
    assert_same_rows(totals.read(), [(2, 1), (3, 2)])
