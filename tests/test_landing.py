"""Tests for landing file ingestion. All records, including malformed values, are synthetic."""

from __future__ import annotations

import gzip
import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from itertools import islice, permutations
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, create_df, write_landing_file, write_parquet
from tillhouse.entities import ORDER_ITEMS, ORDERS, Entity, schema_of
from tillhouse.jobs.refresh import ingest_landing
from tillhouse.queries import ingestion
from tillhouse.reports.ingestion import (
    column_fill,
    landed_extracts,
    rescued_values,
    resent_files,
)
from tillhouse.sources.csv_files import read_records
from tillhouse.sources.csv_records import LINE_SCHEMA, split_records
from tillhouse.sources.deltas import ingest_deltas
from tillhouse.sources.inference import infer_types, inferred_entity
from tillhouse.sources.landing import append_records, ingest_csv
from tillhouse.streaming.feeds import Pace
from tillhouse.warehouse import Warehouse


def ingest_orders(warehouse, files_per_batch=None):
    ingest_csv(
        warehouse.landing, ORDERS, warehouse.bronze(ORDERS), Pace(files_per_batch)
    )
    return warehouse.read("raw_orders")


def test_files_are_routed_to_entities_by_name_prefix(warehouse):
    write_landing_file(warehouse, "orders_1.csv", "order_id", "1", landed_at=at(5, 7))
    write_landing_file(warehouse, "order_items_1.csv", "order_item_id", "2")
    for ignored in (
        "orders_2.csv.tmp",
        "Orders_3.csv",
        "stores_1.csv",
        "old_orders.csv",
    ):
        write_landing_file(warehouse, ignored, "order_id", "9")
    ingest_landing(warehouse, stamp_file_time=True)
    assert_same_rows(
        warehouse.read("raw_orders").select("order_id", "ingested_at"), [(1, at(5, 7))]
    )
    assert_same_rows(warehouse.read("raw_order_items").select("order_item_id"), [(2,)])
    assert warehouse.read("raw_payments").isEmpty()


def test_latest_ingested_file_takes_precedence_despite_older_mtime(warehouse):
    for index, (status, mtime) in enumerate([("pending", at(9)), ("completed", at(1))]):
        write_landing_file(
            warehouse,
            f"orders_{index}.csv",
            "order_id,status",
            f"1,{status}",
            landed_at=mtime,
        )
        bronze = ingest_orders(warehouse)
    assert_same_rows(bronze.selectExpr("max_by(status, ingested_at)"), [("completed",)])


def test_column_aliases_apply_per_source(warehouse):
    write_landing_file(warehouse, "products_1.csv", "ProductID,Category", "1,hogar")
    write_landing_file(warehouse, "order_items_1.csv", "order_item_id,ProductID", "2,1")
    ingest_landing(
        warehouse,
        aliases={"products": {"ProductID": "product_id", "Category": "category"}},
    )
    assert_same_rows(
        warehouse.read("dim_product").select("product_id", "category"), [(1, "Hogar")]
    )
    assert_same_rows(
        warehouse.read("raw_order_items").select("product_id", "ProductID"),
        [(None, "1")],
    )


def test_ingestion_handles_many_distinct_headers(spark, warehouse):
    lines = []
    for index, header in enumerate(islice(permutations(ORDERS.columns), 10_500)):
        record = (str(index) if name == "order_id" else "" for name in header)
        lines += [
            (f"orders_{index}.csv", line_number, at(1), ",".join(row))
            for line_number, row in enumerate([header, record])
        ]
    with split_records(spark.createDataFrame(lines, LINE_SCHEMA)) as records:
        append_records(records, ORDERS, warehouse.bronze(ORDERS))
    assert_same_rows(
        warehouse.read("raw_orders").select("order_id"),
        [(order_id,) for order_id in range(10_500)],
    )


def test_resent_files_considers_only_files_ingested_into_bronze(spark):
    records = ["order_id", "1"]
    files = {
        "orders_1.csv.tmp": records,
        "payments_1.csv": records,
        "orders_1.csv": records,
        "orders_2.csv": records,
    }
    files |= {"orders_3.csv": records[:1], "orders_4.csv": records[:1]}
    lines = [
        (name, n, at(day), text)
        for day, name in enumerate(files)
        for n, text in enumerate(files[name])
    ]
    assert_same_rows(
        resent_files(create_df(spark, LINE_SCHEMA, lines)),
        [("orders_2.csv", at(3), 2, "orders_1.csv")],
    )


def test_landing_reports_ingest_new_files_first(spark, warehouse):
    write_landing_file(warehouse, "orders_1.csv", "order_id", "1")
    files_df = ingestion.bronze_landing_ingest(spark, warehouse.root.path)
    assert_same_rows(files_df, [("orders_1.csv", "orders", 1, 0, 7, 0)])

    write_landing_file(warehouse, "payments_1.csv", "payment_id,amount", "2,n/d")
    rescued_df = ingestion.bronze_rescued_values(spark, warehouse.root.path)
    assert_same_rows(rescued_df, [("payments", "payments_1.csv", 2, "amount", "n/d")])

    write_landing_file(warehouse, "orders_2.csv", "order_id,fee", "3,1.50")
    columns_df = ingestion.bronze_schema_evolution(spark, warehouse.root.path)
    assert_same_rows(columns_df.filter("is_new"), [("orders", "fee", True, 1, 1)])


def test_fields_are_matched_by_name_and_keep_raw_values(warehouse):
    records = [
        '" a, ""b"" ",1,back\\',
        "",
        '"",2',
        ",3,web,surplus",
        "#,4,",
        "channel,order_id,status",
    ]
    write_landing_file(
        warehouse, "orders.csv", '﻿channel,"order_id",status', *records, line_end="\r\n"
    )
    assert_same_rows(
        ingest_orders(warehouse).select("order_id", "channel", "status"),
        [
            (1, ' a, "b" ', "back\\"),
            (2, None, None),
            (3, None, "web"),
            (4, "#", None),
            (None, "channel", "status"),
        ],
    )


def test_unparseable_values_are_stored_in_rescued_data(warehouse):
    file_name = "orders 1+%.csv"
    write_landing_file(
        warehouse,
        file_name,
        "order_id,total_amount,channel",
        '1,"12,50",añ',
        "n/d,$4,",
        "3,4.5,😀",
    )
    bronze = ingest_orders(warehouse)
    rows = {row.order_id: row for row in bronze.collect()}
    assert (rows[1].total_amount, json.loads(rows[1].rescued_data)) == (
        None,
        {"total_amount": "12,50"},
    )
    assert (rows[3].total_amount, rows[3].rescued_data) == (Decimal("4.50"), None)

    expected_rescued = [
        (1, "total_amount", "12,50"),
        (None, "order_id", "n/d"),
        (None, "total_amount", "$4"),
    ]
    assert_same_rows(
        rescued_values(bronze, ORDERS),
        [("orders", file_name, *rescued) for rescued in expected_rescued],
    )
    assert_same_rows(
        landed_extracts(bronze, ORDERS), [(file_name, "orders", 3, 2, 19, 3)]
    )


def test_files_are_ingested_exactly_once_even_with_old_mtime(warehouse):
    write_landing_file(
        warehouse, "orders_1.csv", "order_id", "1", "1", landed_at=at(300)
    )
    assert ingest_orders(warehouse).count() == ingest_orders(warehouse).count() == 2
    write_landing_file(warehouse, "orders_0.csv", "order_id", "2", landed_at=at(1))
    assert_same_rows(ingest_orders(warehouse).select("order_id"), [(1,), (1,), (2,)])


@pytest.mark.parametrize("when", ["before", "after"])
def test_ingestion_resumes_after_crash_without_data_loss_or_duplicates(
    warehouse, crash, when
):
    for order_id in (1, 2, 3):
        write_landing_file(
            warehouse, f"orders_{order_id}.csv", "order_id", str(order_id)
        )
        with crash(when, "raw_orders"):
            ingest_orders(warehouse, files_per_batch=1)
        if order_id != 2:
            ingest_orders(warehouse, files_per_batch=1)
    assert_same_rows(
        warehouse.read("raw_orders").select("order_id"), [(1,), (2,), (3,)]
    )


def test_missing_checkpoint_raises_instead_of_duplicating_rows(warehouse):
    bronze = warehouse.bronze(ORDERS)
    bronze.append(
        bronze.read(), {"feed.landing": {"checkpoint": "no-longer-there", "batch": 4}}
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        ingest_orders(warehouse)


def test_schema_evolution_adds_string_columns_and_matches_headers_exactly(warehouse):
    write_landing_file(warehouse, "orders_1.csv", "order_id,fee", "1,2.50")
    ingest_orders(warehouse)
    write_landing_file(
        warehouse, "orders_2.csv", "Fee,order_id,a.b `c`,Status", "x,2,y,"
    )
    write_landing_file(warehouse, "orders_3.csv", "order_id,unused")
    bronze = ingest_orders(warehouse)
    assert_same_rows(
        bronze.select("order_id", "fee", "Fee_2"), [(1, "2.50", None), (2, None, "x")]
    )
    assert_same_rows(
        column_fill(bronze, ORDERS)
        .filter("is_new")
        .select("column_name", "filled_count", "null_count"),
        [
            ("fee", 1, 1),
            ("Fee", 1, 1),
            ("a.b `c`", 1, 1),
            ("Status", 0, 2),
            ("unused", 0, 2),
        ],
    )


def test_large_file_is_split_into_partitions_sharing_one_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    warehouse = Warehouse.create(session, str(tmp_path))
    write_landing_file(
        warehouse,
        "orders.csv",
        "channel,order_id",
        *(f"web,{order_id}" for order_id in range(2000)),
    )
    bronze = ingest_orders(warehouse)
    assert_same_rows(
        bronze.select("order_id", "channel"),
        [(order_id, "web") for order_id in range(2000)],
    )
    assert len(bronze.inputFiles()) > 4


def test_multi_block_files_use_own_headers_with_low_read_amplification(spark, tmp_path):
    def get_bytes_read():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    session = spark.newSession()
    row_count = 20_000
    padding = "x" * 500
    session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    warehouse = Warehouse.create(session, str(tmp_path))
    write_landing_file(
        warehouse,
        "orders_1.csv",
        "order_id,channel",
        *[f"1,{padding}"] * row_count,
        landed_at=at(1),
    )
    write_landing_file(
        warehouse,
        "orders [2]+%.csv",
        "status,order_id",
        *[f"{padding},2"] * row_count,
        landed_at=at(2, 5),
    )
    write_landing_file(warehouse, "orders {3}.csv", "order_id", "3", landed_at=at(3))
    bytes_before = get_bytes_read()
    ingest_csv(
        warehouse.landing, ORDERS, warehouse.bronze(ORDERS), stamp_file_time=True
    )
    assert (
        1 <= (get_bytes_read() - bytes_before) / warehouse.landing.size_in_bytes() < 1.2
    )
    counts = warehouse.read("raw_orders").groupBy("order_id", "ingested_at").count()
    assert_same_rows(
        counts, [(1, at(1), row_count), (2, at(2, 5), row_count), (3, at(3), 1)]
    )


def test_headers_are_recognised_when_parallelism_changes_after_detection(
    spark, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    for order_id in "123":
        write_landing_file(warehouse, f"orders_{order_id}.csv", "order_id", order_id)
    file_sizes = {
        str(path): path.stat().st_size
        for path in Path(warehouse.landing.path).iterdir()
    }
    with read_records(session, file_sizes) as records:
        session.conf.set("spark.sql.leafNodeDefaultParallelism", "64")
        assert_same_rows(
            records.rows.select(records.field("order_id")), [("1",), ("2",), ("3",)]
        )


def test_empty_file_adds_no_rows(warehouse):
    Path(warehouse.landing.path, "orders.csv").touch()
    assert ingest_orders(warehouse).isEmpty()


def test_directory_of_part_files_is_ingested_as_one_extract(warehouse):
    write_landing_file(warehouse, "orders_1.csv/part-0.csv", "order_id", "1")
    Path(warehouse.landing.path, "orders_1.csv/part-1.csv.gz").write_bytes(
        gzip.compress(b"order_id\n2\n3\n")
    )
    extracts = landed_extracts(ingest_orders(warehouse), ORDERS)
    assert_same_rows(extracts.select("file_name", "row_count"), [("orders_1.csv", 3)])


def test_csv_and_parquet_deltas_load_into_same_table_exactly_once(warehouse, crash):
    def ingest():
        ingest_deltas(warehouse.landing, ORDER_ITEMS, warehouse.bronze(ORDER_ITEMS))

    write_landing_file(
        warehouse,
        "order_items_1.csv",
        ",".join(ORDER_ITEMS.columns),
        "1,,3,n/d,0.10,2026-03-01 00:00:00.000001",
    )
    with crash("after", "raw_order_items"):
        ingest()
    write_parquet(
        Path(warehouse.landing.path, "order_items_2.parquet"),
        ORDER_ITEMS.schema,
        [{"order_item_id": 2}],
    )
    ingest()
    bronze = warehouse.read("raw_order_items").filter("ingested_at IS NOT NULL")
    assert_same_rows(
        bronze.select("order_item_id", "unit_price", "created_at", "rescued_data"),
        [
            (
                1,
                Decimal("0.10"),
                datetime(2026, 3, 1, microsecond=1),
                '{"quantity":"n/d"}',
            ),
            (2, None, None, None),
        ],
    )


def test_interval_trigger_ingests_files_arriving_while_stream_runs(spark, warehouse):
    bronze = warehouse.bronze(ORDERS)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest_deltas,
            warehouse.landing,
            ORDERS,
            bronze,
            Pace(interval="200 milliseconds"),
        )
        try:
            for order_id in (1, 2):
                staging_path = Path(warehouse.landing.path, "upload")
                write_parquet(staging_path, ORDERS.schema, [{"order_id": order_id}])
                staging_path.rename(
                    staging_path.with_name(f"orders_{order_id}.parquet")
                )
                deadline = time.monotonic() + 120
                while (
                    bronze.read().count() < order_id
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert_same_rows(bronze.read().select("order_id"), [(1,), (2,)])


def test_delta_header_mismatch_raises_instead_of_misaligning_columns(warehouse):
    write_landing_file(
        warehouse,
        "order_items_1.csv",
        ",".join(reversed(ORDER_ITEMS.columns)),
        ",,1,2,3,4",
    )
    with pytest.raises(Exception, match="order_items_1.csv"):
        ingest_deltas(warehouse.landing, ORDER_ITEMS, warehouse.bronze(ORDER_ITEMS))
    assert not warehouse.bronze(ORDER_ITEMS).exists()


def test_single_value_widens_inferred_type_and_stored_schema_is_reused(
    spark, folder, warehouse
):
    columns = {
        "small": ("1", "-2", "int"),
        "large": ("1", "3000000000", "bigint"),
        "real": ("1", "2.5e3", "double"),
        "day": ("2026-03-01", "", "date"),
        "moment": ("2026-03-01", "2026-03-01 10:00:00", "timestamp_ntz"),
        "mixed": ("1", "2026-03-01", "string"),
        "unused": ("", "", "string"),
    }
    csv_lines = [
        ",".join(columns),
        *(",".join(values[row] for values in columns.values()) for row in range(2)),
    ]
    lines_df = create_df(
        spark,
        LINE_SCHEMA,
        [
            ("stores.csv", line_number, at(1), text)
            for line_number, text in enumerate(csv_lines)
        ],
    )
    infer_types(lines_df, [Entity("stores", schema_of())], folder / "types")

    stores = inferred_entity(folder / "types", "stores")
    inferred_types = [
        (field.name, field.dataType.simpleString()) for field in stores.schema
    ]
    assert inferred_types == [(name, values[-1]) for name, values in columns.items()]

    write_landing_file(warehouse, "stores.csv", "real,small", "1e2,x")
    ingest_csv(warehouse.landing, stores, warehouse.bronze(stores))
    assert_same_rows(
        warehouse.bronze(stores).read().select("real", "rescued_data"),
        [(100.0, '{"small":"x"}')],
    )
    with pytest.raises(LookupError):
        inferred_entity(folder / "types", "suppliers")
