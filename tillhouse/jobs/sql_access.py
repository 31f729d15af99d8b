"""Register tables as views in the Spark catalog so that users and dashboards can query them with SQL."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.frames import quoted
from tillhouse.jobs.export import Snapshot
from tillhouse.plans.catalog import DASHBOARD_TABLES, TABLES
from tillhouse.warehouse import SnapshotReader, Warehouse


def create_session_views(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Register the current snapshot of each table, from any layer, as a temporary view with the same name."""
    read_table = SnapshotReader(warehouse)
    for name in table_names:
        read_table(name).createOrReplaceTempView(name)


def publish_in_catalog(snapshot: Snapshot, schema: str = "gold") -> None:
    """Create or replace ``<schema>.<table>`` views over an exported snapshot, with table descriptions as comments.

    Using views instead of tables means that replacing or dropping one never modifies the data files.
    """
    spark = snapshot.location.spark
    namespace = ".".join(map(quoted, schema.split(".")))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    for name in DASHBOARD_TABLES:
        description = TABLES[name].description.replace("'", r"\'")
        parquet_source = f"parquet.{quoted((snapshot.location / name).path)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} COMMENT '{description}' AS SELECT * FROM {parquet_source}"
        )
