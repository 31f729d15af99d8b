"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from tests.embedded_database import embedded_database
from tests.made_up import (
    at,
    append_to_bronze,
    create_df,
    write_landing_file,
    write_parquet,
)
from tillhouse.cli import main
from tillhouse.entities import APP_EVENTS, ORDERS, PRODUCTS
from tillhouse.queries.registry import entry_points
from tillhouse.sources.topic import stored_messages
from tillhouse.warehouse import Warehouse


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(entry_points())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_query_parameters_and_writes_full_result(spark, odd_data, tmp_path):
    main(
        [
            "run",
            str(odd_data),
            "customers_as_of",
            "moment=2040-01-01",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    expected = run_reference_sql(
        "SELECT customer_id, segment FROM dim_customer_current", odd_data
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("customer_id", "segment"),
        expected,
    )


def test_run_rejects_unknown_parameter(spark, odd_data):
    with pytest.raises(SystemExit, match="it takes places"):
        main(["run", str(odd_data), "top_products", "rows=3"])


def test_funnel_picks_up_new_bronze_events_and_old_totals_become_obsolete(
    warehouse, capsys
):
    for index, event_type in enumerate(["product_view", "add_to_cart"]):
        event = {
            "event_id": event_type,
            "event_type": event_type,
            "session_id": "s",
            "event_time": at(1, index),
        }
        append_to_bronze(warehouse, APP_EVENTS, [{**event, "ingested_at": at(2)}])
        main(["funnel", warehouse.root.path])
        assert f"|2026-03-01|1|{index}|0|" in capsys.readouterr().out.replace(" ", "")
    main(["obsolete", warehouse.root.path])
    assert capsys.readouterr().out.split() == [
        f"{warehouse.root.path}/gold/daily_funnel/000000001-000000001"
    ]


def test_dedup_appends_each_event_once(spark, warehouse):
    append_to_bronze(
        warehouse,
        APP_EVENTS,
        [
            {"event_id": event_id, "event_time": at(1), "ingested_at": at(1)}
            for event_id in "aab"
        ],
    )
    main(["dedup", warehouse.root.path, "--delay-hours", "0.5"])
    deduplicated = spark.read.parquet(
        f"{warehouse.root.path}/silver/first_app_events/[0-9]*"
    )
    assert_same_rows(deduplicated.select("event_id"), [("a",), ("b",)])


def test_topic_is_consumed_and_archived_independently(
    spark, warehouse, odd_data, monkeypatch
):
    def fake_kafka_messages(session, servers, topic, options):
        return stored_messages(session, str(odd_data / f"{topic}.parquet"))

    monkeypatch.setattr("tillhouse.cli.kafka_messages", fake_kafka_messages)
    for command in ("consume", "archive"):
        main([command, warehouse.root.path, "broker.example:9092", "app_topic"])
    expected_offsets = run_reference_sql("SELECT topic_offset FROM app_topic", odd_data)
    assert_same_rows(
        warehouse.read("raw_app_events").select("topic_offset"), expected_offsets
    )
    assert_same_rows(
        spark.read.parquet((warehouse.topic_archive / "messages").path).select(
            "topic_offset"
        ),
        expected_offsets,
    )


def test_publishes_star_schema_from_csv_parquet_and_jdbc_sources(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "shop")
    main(["init", root])
    write_landing_file(Warehouse.open(spark, root), "customers.csv", "customer_id", "1")
    write_landing_file(
        Warehouse.open(spark, root),
        "order_items.csv",
        "order_item_id,order_id,product_id,quantity",
        "4,2,3,5",
    )
    write_parquet(
        tmp_path / "deltas" / "products.parquet",
        PRODUCTS.schema,
        [{"product_id": 3, "category": "deporte"}],
    )
    main(["deltas", root, "products", str(tmp_path / "deltas")])
    with embedded_database(spark) as url:
        create_df(
            spark,
            ORDERS.schema,
            [{"order_id": 2, "customer_id": 1, "updated_at": at(1)}],
        ).write.jdbc(url, "sales")
        main(["extract", root, "orders", url, "sales"])

    main(["daily", root, "--publish", "cli_gold"])
    assert_same_rows(
        spark.sql("SELECT order_id, quantity FROM cli_gold.fact_orders"), [(2, 5)]
    )
    main(
        [
            "sql",
            root,
            "SELECT category FROM fact_orders JOIN dim_product USING (product_id)",
        ]
    )
    assert "Deportes" in capsys.readouterr().out
