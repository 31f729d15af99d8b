"""Tests for the scheduled jobs across repeated runs and incremental loads."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_sql,
    run_checks,
)
from tests.made_up import (
    LOAD_TIMES,
    at,
    csv_line,
    append_to_bronze,
    write_landing_file,
    generate_edge_case_tables,
    write_tables,
)
from tillhouse.entities import BUSINESS_ENTITIES, CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.jobs.dashboard import refresh_measures
from tillhouse.jobs.export import get_current_snapshot, export_gold
from tillhouse.jobs.quality import (
    get_quarantine_table,
    quarantine_orphans,
    get_rule_log,
)
from tillhouse.jobs.refresh import (
    REFRESHED_TABLES,
    compute_control_totals,
    rebuild_from_bronze,
    run_daily_refresh,
)
from tillhouse.jobs.sales_update import SOURCES, store_sales_as_of, update_sales
from tillhouse.jobs.sql_access import publish_in_catalog
from tillhouse.plans.catalog import DASHBOARD_TABLES, TABLES
from tillhouse.queries.registry import entry_points
from tillhouse.warehouse import Warehouse

# Together, these queries cover every fast path that the refresh doesn't exercise.
QUERIES_WITH_FAST_PATHS = [
    "customer_history_lookup",
    "customer_overview",
    "fact_order_headers",
    "order_settlement",
    "payment_retry_outcomes",
    "revenue_by_channel",
    "revenue_definitions",
    "top_products",
]


@pytest.fixture(scope="module")
def rebuilt(spark, odd_data, tmp_path_factory):
    """Return a warehouse rebuilt from edge-case data, starting with a stale product dimension and optional table."""
    warehouse = Warehouse.create(
        spark, str(tmp_path_factory.mktemp("rebuilt")), adopt=str(odd_data)
    )
    for stale_table in ("dim_product", "dim_customer_tracked"):
        warehouse.table(stale_table).replace(warehouse.read(stale_table).limit(1))
    rebuild_from_bronze(warehouse)
    return warehouse


def test_daily_refreshes_match_full_rebuild_and_export_only_on_success(
    spark, warehouse, crash, tmp_path
):
    # CSV can't distinguish empty strings from nulls.
    tables = {
        name: [
            {column: None if value == "" else value for column, value in row.items()}
            for row in rows
        ]
        for name, rows in generate_edge_case_tables(seed=2).items()
    }

    def write_loads(*load_indices):
        for entity in BUSINESS_ENTITIES:
            for index in load_indices:
                rows = [
                    row
                    for row in tables[entity.bronze_table]
                    if row["ingested_at"] == LOAD_TIMES[index]
                ]
                lines = map(
                    csv_line,
                    [
                        entity.columns,
                        *([row[name] for name in entity.columns] for row in rows),
                    ],
                )
                write_landing_file(
                    warehouse,
                    f"{entity.name}_{index}.csv",
                    *lines,
                    landed_at=LOAD_TIMES[index],
                )

    write_loads(0, 3)
    with crash("before", "fact_orders"):
        run_daily_refresh(spark, warehouse.root.path)
    assert get_current_snapshot(warehouse) is None

    write_loads(1, 2)
    sizes = run_daily_refresh(spark, warehouse.root.path)
    full_data_dir = write_tables(tmp_path / "whole", tables)
    for name in DASHBOARD_TABLES:
        assert_matches_definition(
            get_current_snapshot(warehouse).read(name), name, full_data_dir
        )
    expected_sizes = run_reference_sql(
        "SELECT * EXCLUDE (amount_total) FROM full_rebuild_from_bronze", full_data_dir
    )
    assert_same_rows(sizes.filter("layer != 'bronze'").drop("layer"), expected_sizes)
    assert_matches_definition(
        get_rule_log(warehouse).read().drop("run_id", "run_at"),
        "quality_rule_report",
        full_data_dir,
    )


@pytest.mark.parametrize("name", REFRESHED_TABLES)
def test_rebuild_writes_each_table_with_declared_schema_and_description(
    spark, rebuilt, odd_data, name
):
    table, spec = rebuilt.table(name), TABLES[name]
    assert_matches_definition(rebuilt.read(name), name, odd_data)
    assert spark.read.parquet(*table.read().inputFiles()).schema == spec.stored_schema
    assert ("processed_at" in spec.stored_schema.names) == (spec.layer == "silver")
    assert table.properties()["description"] == spec.description


def test_optional_table_is_refreshed_only_if_materialised(rebuilt, odd_data):
    assert_matches_definition(
        rebuilt.read("dim_customer_tracked"), "dim_customer_tracked", odd_data
    )
    assert not rebuilt.is_stored("dim_date_from_data")


def test_fact_files_are_sorted_by_date(spark, rebuilt):
    for path in rebuilt.read("fact_orders").inputFiles():
        date_keys = spark.read.parquet(path).select("order_date_sk").collect()
        assert date_keys == sorted(date_keys)


def test_rebuild_logs_quality_rule_counts(rebuilt, odd_data):
    assert_matches_definition(
        get_rule_log(rebuilt).read().drop("run_id", "run_at"),
        "quality_rule_report",
        odd_data,
    )


def test_query_results_match_between_materialised_tables_and_views(
    spark, rebuilt, odd_data
):
    def check_query(name):
        assert_matches_definition(
            entry_points()[name](spark, rebuilt.root.path), name, odd_data
        )

    for future in run_checks(check_query, QUERIES_WITH_FAST_PATHS).values():
        future.result()


def test_customer_streams_reset_after_table_rebuild(spark, warehouse):
    def apply_customer_change(day):
        append_to_bronze(
            warehouse,
            CUSTOMERS,
            [{"customer_id": 1, "updated_at": at(day), "ingested_at": at(day)}],
        )
        return entry_points()["dim_customer"](spark, warehouse.root.path).select(
            "start_at", "end_at"
        )

    apply_customer_change(1)
    warehouse.refresh("silver_customers")
    assert_same_rows(apply_customer_change(2), [(at(1), at(2)), (at(2), None)])
    warehouse.refresh("dim_customer")
    assert_same_rows(
        apply_customer_change(3), [(at(1), at(2)), (at(2), at(3)), (at(3), None)]
    )
    assert warehouse.read("silver_customers").count() == 3


def test_control_totals_count_distinct_ids_across_bigint_range(warehouse):
    ids = [0, 1, 1, 31, 32, 63, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    append_to_bronze(
        warehouse,
        ORDERS,
        [{"order_id": order_id, "ingested_at": at(1)} for order_id in ids],
    )
    assert_same_rows(
        compute_control_totals(warehouse, ["raw_orders", "raw_payments"]),
        [
            ("raw_orders", "bronze", 14, 11, None),
            ("raw_payments", "bronze", 0, 0, None),
        ],
    )


def test_date_dimension_includes_leap_days(warehouse):
    dim_date = warehouse.read("dim_date")
    leap_day = (
        20200229,
        date(2020, 2, 29),
        2020,
        1,
        2,
        "February",
        29,
        7,
        "Saturday",
        True,
    )
    assert dim_date.count() == 4018
    assert_same_rows(dim_date.filter("date_sk = 20200229"), [leap_day])


def test_failed_export_keeps_previous_snapshot_and_retry_replaces_it(
    spark, warehouse, crash
):
    publish_in_catalog(export_gold(warehouse), "shop_gold")
    append_to_bronze(warehouse, PRODUCTS, [{"product_id": 1, "ingested_at": at(1)}])
    with crash("before", "exports"):
        export_gold(warehouse)
    assert (
        get_current_snapshot(warehouse).read("dim_product").count()
        == spark.table("shop_gold.dim_product").count()
        == 0
    )

    publish_in_catalog(export_gold(warehouse), "shop_gold")
    assert (
        get_current_snapshot(warehouse).read("dim_product").count()
        == spark.table("shop_gold.dim_product").count()
        == 1
    )
    for name in DASHBOARD_TABLES:
        assert (
            spark.catalog.getTable(f"shop_gold.{name}").description
            == TABLES[name].description
        )


def test_export_and_dashboard_read_consistent_snapshot(warehouse):
    def append_sale(number):
        ids = dict.fromkeys(
            ["customer_id", "product_id", "order_id", "order_item_id", "quantity"],
            number,
        )
        for entity in SOURCES:
            append_to_bronze(
                warehouse,
                entity,
                [{**ids, "category": "hogar", "ingested_at": at(number)}],
            )

    def assert_consistent_snapshot_with_two_products():
        snapshot = export_gold(warehouse)
        assert [
            snapshot.read(name).count() for name in ("fact_orders", "dim_product")
        ] == [2, 2]
        by_category = refresh_measures(warehouse).filter(
            "measure = 'orders_by_category'"
        )
        assert_same_rows(by_category.select("label", "measure_value"), [("Hogar", 2.0)])

    append_sale(1)
    warehouse.refresh("dim_product")
    append_sale(2)
    assert_consistent_snapshot_with_two_products()

    rebuild_from_bronze(warehouse)
    append_sale(3)
    for name in ("silver_products", "dim_product"):
        warehouse.refresh(name)
    assert_consistent_snapshot_with_two_products()
    assert not any("silver_products" in path for path in warehouse.obsolete_folders())


def test_incremental_sales_update_matches_full_refresh(warehouse, odd_data, tmp_path):
    def get_source_tables(load_times):
        tables = {
            entity.bronze_table: generate_edge_case_tables(seed=1)[entity.bronze_table]
            for entity in SOURCES
        }
        return {
            name: [row for row in rows if row["ingested_at"] in load_times]
            for name, rows in tables.items()
        }

    def append_loads(load_times):
        for entity in SOURCES:
            append_to_bronze(
                warehouse, entity, get_source_tables(load_times)[entity.bronze_table]
            )

    def compute_expected_facts(load_count):
        data_dir = write_tables(
            tmp_path / f"after {load_count}", get_source_tables(LOAD_TIMES[:load_count])
        )
        return {
            row[0]: row
            for row in run_reference_sql("SELECT * FROM fact_orders", data_dir)
        }

    append_loads(LOAD_TIMES[:1])
    store_sales_as_of(warehouse, LOAD_TIMES[1])
    change_types = set()
    for start, end in ((1, 3), (3, 4)):
        old, new = compute_expected_facts(start), compute_expected_facts(end)
        expected = [
            (
                item_id,
                (
                    "insert"
                    if item_id not in old
                    else "update" if item_id in new else "delete"
                ),
            )
            for item_id in old | new
            if old.get(item_id) != new.get(item_id)
        ]
        append_loads(LOAD_TIMES[start:end])
        assert_same_rows(
            update_sales(warehouse, LOAD_TIMES[start]).select(
                "order_item_id", "change_type"
            ),
            expected,
        )
        change_types |= {change_type for _, change_type in expected}

    assert change_types == {"insert", "update", "delete"}
    assert update_sales(warehouse, LOAD_TIMES[3]).isEmpty()
    assert_matches_definition(warehouse.read("fact_orders"), "fact_orders", odd_data)


def test_orphan_is_quarantined_unmodified_until_parent_arrives(warehouse):
    append_to_bronze(
        warehouse,
        ORDERS,
        [{"order_id": 1, "customer_id": 7, "channel": " web", "ingested_at": at(1)}],
    )
    assert_same_rows(
        quarantine_orphans(warehouse), [("orders", 1, "customers", 7, "unknown_parent")]
    )
    assert_same_rows(
        get_quarantine_table(warehouse, ORDERS).read().select("channel", "ingested_at"),
        [(" web", at(1))],
    )
    append_to_bronze(warehouse, CUSTOMERS, [{"customer_id": 7, "ingested_at": at(2)}])
    assert quarantine_orphans(warehouse).isEmpty()
