"""Publish the dashboard's Gold tables as a consistent snapshot of plain Parquet directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.entities import COUNT, TEXT, schema_of
from tillhouse.frames import union_all
from tillhouse.plans.catalog import DASHBOARD_TABLES, TABLES
from tillhouse.session import map_concurrently
from tillhouse.storage.location import Location
from tillhouse.warehouse import Warehouse

SNAPSHOT_PREFIX = "snapshot-"
# Upstream dependencies shared by several exported tables.
SHARED_PARENTS = ("silver_orders", "dim_customer")
MANIFEST_SCHEMA = schema_of(
    table_name=TEXT, column_name=TEXT, row_count=COUNT, null_count=COUNT
)


@dataclass(frozen=True)
class Snapshot:
    """An export with one directory per table and a manifest of column statistics."""

    location: Location

    def read(self, name: str) -> DataFrame:
        return self.location.spark.read.schema(TABLES[name].schema).parquet(
            (self.location / name).path
        )

    def manifest(self) -> DataFrame:
        """Return the row count and null count of every exported column."""
        return self.location.spark.read.schema(MANIFEST_SCHEMA).parquet(
            (self.location / "manifest").path
        )


def get_current_snapshot(warehouse: Warehouse) -> Snapshot | None:
    """Return the latest complete export for consumers to import, or None if there is none."""
    name = warehouse.exports.last_name(f"{SNAPSHOT_PREFIX}*")
    return Snapshot(warehouse.exports / name) if name else None


def export_gold(warehouse: Warehouse) -> Snapshot:
    """Export the dashboard tables. The snapshot becomes visible and current only after all tables are written."""
    exports = warehouse.exports
    reader = warehouse.consistent_reader()
    name = exports.next_name(SNAPSHOT_PREFIX)
    reader.share(*SHARED_PARENTS)
    tables = {table: reader(table) for table in DASHBOARD_TABLES}

    with exports.publishing(name) as staging:
        map_concurrently(
            warehouse.spark,
            lambda table: tables[table].write.parquet((staging / table).path),
            tables,
        )
        manifest = union_all(
            _count_nulls(table, Snapshot(staging).read(table)) for table in tables
        )
        manifest.write.parquet((staging / "manifest").path)
    return Snapshot(exports / name)


def _count_nulls(table: str, df: DataFrame) -> DataFrame:
    null_exprs = ", ".join(f"'{name}', count(*) - count({name})" for name in df.columns)
    counts = df.selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS row_count",
        f"map({null_exprs}) AS nulls",
    )
    return counts.selectExpr("*", "explode(nulls) AS (column_name, null_count)").to(
        MANIFEST_SCHEMA
    )
