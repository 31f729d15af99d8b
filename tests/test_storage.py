"""Test atomic table writes and reading stored tables back through a warehouse."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import at, append_to_bronze, create_df
from tillhouse.entities import INT, PRODUCTS, TEXT, schema_of
from tillhouse.operators.changes import diff_snapshots
from tillhouse.storage.tables import AppendTable, KeyedTable, Table
from tillhouse.warehouse import SnapshotReader, Warehouse

SCHEMA = schema_of(id=INT, value=TEXT)


def test_unwritten_table_reads_as_empty_only_with_declared_schema(folder):
    assert Table(folder, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_replace_keeps_declared_schema_and_isolates_existing_readers(spark, folder):
    table = Table(folder, SCHEMA)
    table.replace(
        create_df(spark, "extra int, value string, id int", [(0, "old", 1)]), {"run": 1}
    )
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.lit("new")))
    assert_same_rows(original_df, [(1, "old")])
    assert_same_rows(table.read(), [(1, "new")])
    assert table.properties() == {}


def test_failed_write_leaves_rows_and_properties_unchanged(spark, folder):
    table = AppendTable(folder, SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, "a")]), {"mark": 1})
    with pytest.raises(Exception, match="lost"):
        table.append(
            table.read().withColumn("value", F.raise_error("lost").cast(TEXT)),
            {"mark": 2},
        )
    assert_same_rows(table.read(), [(1, "a")])
    assert table.properties() == {"mark": 1}
    assert [Path(path).name[:7] for path in table.obsolete_folders()] == ["staging"]


def test_append_adds_columns_without_rewrite_and_rejects_type_changes(spark, folder):
    table = AppendTable(folder, SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    initial_files = set(table.read().inputFiles())
    table.append(create_df(spark, "added string, id int", [("x", 2)]))
    assert_same_rows(table.read(), [(1, "a", None), (2, None, "x")])
    assert initial_files < set(table.read().inputFiles())
    with pytest.raises(TypeError, match="added"):
        table.append(create_df(spark, "added int", [(1,)]))


def test_patches_reproduce_each_snapshot_before_and_after_compaction(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["id"], max_patches=3)
    for snapshot in (
        [(1, "a"), (2, "b")],
        [(1, None), (3, "c")],
        [(1, None), (2, "again")],
        [(2, "again")],
        [],
    ):
        table.patch(
            diff_snapshots(table.read(), create_df(spark, SCHEMA, snapshot), ["id"]),
            {f"had {len(snapshot)}": True},
        )
        assert_same_rows(table.read(), snapshot)
    assert table.version().base > 1
    assert table.properties().keys() == {"had 0", "had 1", "had 2"}


def test_change_feed_is_readable_across_compaction(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["id"], max_patches=1)
    for row_id in (1, 2):
        previous_version = table.version()
        table.patch(
            create_df(spark, SCHEMA, [(row_id, "a")]).withColumn(
                "change_type", F.lit("insert")
            )
        )
    assert table.version().base > previous_version.number
    assert_same_rows(
        table.changes_after(previous_version.number, table.version()).select("id"),
        [(2,)],
    )


def test_small_loads_are_compacted_into_fewer_folders(spark, folder, monkeypatch):
    monkeypatch.setattr("tillhouse.storage.tables.MERGED_LOADS", 3)
    table, versions = AppendTable(folder, SCHEMA), []
    for row_id in range(13):
        table.append(create_df(spark, SCHEMA, [(row_id, "a")]))
        versions.append(table.version())
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    for load_count in (8, 13):
        assert_same_rows(
            table.read(versions[load_count - 1]).select("id"),
            [(row_id,) for row_id in range(load_count)],
        )


def test_lookup_matches_current_values_in_any_column(spark, folder):
    def lookup_rows(column_ddl, *values):
        return table.rows_with(
            create_df(spark, column_ddl, [(value,) for value in values])
        )

    table = KeyedTable(folder, SCHEMA, ["id"])
    assert lookup_rows("id int", 1).isEmpty()
    table.replace(
        create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "a"), (4, "a"), (5, None)])
    )
    new_snapshot = create_df(
        spark, SCHEMA, [(1, "b"), (2, "a"), (4, "a"), (5, None), (6, "a")]
    )
    table.patch(diff_snapshots(table.read(), new_snapshot, ["id"]))
    assert_same_rows(
        lookup_rows("value string", "a", None), [(2, "a"), (4, "a"), (6, "a")]
    )
    assert_same_rows(lookup_rows("id int", 1, 3, 5), [(1, "b"), (5, None)])
    assert lookup_rows("id int").isEmpty()


def test_only_unreferenced_folders_are_listed_as_obsolete(warehouse):
    for day in (1, 2):
        append_to_bronze(
            warehouse, PRODUCTS, [{"product_id": day, "ingested_at": at(day)}]
        )
        warehouse.refresh("dim_product")
    for name in (
        "exports/snapshot-1",
        "exports/snapshot-2",
        "exports/staging-3",
        "models/priority/model-1",
    ):
        (warehouse.root / name).make_folder()
    assert [
        str(Path(path).relative_to(warehouse.root.path))
        for path in warehouse.obsolete_folders()
    ] == [
        "gold/dim_product/000000001-000000001",
        "exports/snapshot-1",
        "exports/staging-3",
    ]


def test_warehouse_persists_and_validates_external_bronze_location(
    spark, odd_data, empty_data, tmp_path
):
    Warehouse.create(spark, str(tmp_path), adopt=str(odd_data))
    assert Warehouse.open(spark, str(tmp_path)).read("raw_products").count() == 33
    with pytest.raises(ValueError, match="other Bronze tables"):
        Warehouse.create(spark, str(tmp_path), adopt=str(empty_data))
    with pytest.raises(FileNotFoundError):
        Warehouse.create(
            spark, str(tmp_path / "other"), adopt=str(tmp_path / "nowhere")
        )


def test_open_rejects_nonexistent_location(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Warehouse.open(spark, str(tmp_path / "nowhere"))


def test_refresh_does_not_write_to_plain_bronze_folder(spark, odd_data):
    original_paths = sorted(odd_data.rglob("*"))
    Warehouse.open(spark, str(odd_data)).refresh("dim_product")
    assert sorted(odd_data.rglob("*")) == original_paths


def test_snapshot_reader_pins_table_version_on_first_read(warehouse):
    append_to_bronze(warehouse, PRODUCTS, [{"product_id": 1, "ingested_at": at(1)}])
    reader = SnapshotReader(warehouse)
    reader("raw_products")
    append_to_bronze(warehouse, PRODUCTS, [{"product_id": 2, "ingested_at": at(2)}])
    assert (reader("dim_product").count(), warehouse.read("dim_product").count()) == (
        1,
        2,
    )
