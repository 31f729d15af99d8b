"""Daily refresh job and full rebuild from Bronze."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import BUSINESS_ENTITIES, TEXT, Entity, schema_of
from tillhouse.frames import create_literal_df, union_all
from tillhouse.functions.money import sum_amount
from tillhouse.jobs.export import export_gold
from tillhouse.jobs.quality import log_stored_rule_counts
from tillhouse.plans.catalog import TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_records import Aliases
from tillhouse.sources.landing import ingest_csv
from tillhouse.streaming.customers import (
    update_customer_history,
    update_silver_customers,
)
from tillhouse.streaming.feeds import Pace
from tillhouse.warehouse import BRONZE_TABLES, Warehouse

# Daily refresh tables, grouped into stages. Each table depends only on tables from earlier stages.
STAGES = (
    ("silver_customers", "silver_products", "dim_date"),
    ("silver_orders", "silver_support_tickets", "dim_customer", "dim_product"),
    (
        "silver_order_items",
        "silver_payments",
        "dim_customer_current",
        "customer_segment_changes",
    ),
    ("fact_orders", "fact_payments", "fact_support_tickets"),
)
REFRESHED_TABLES = [name for stage in STAGES for name in stage]

# These are views by default. Once materialized, they are refreshed last so they don't go stale.
OPTIONAL_TABLES = (
    "dim_customer_tracked",
    "dim_date_from_data",
    "fact_order_headers",
    "fact_order_milestones",
    "fact_payment_attempts",
)

# The column summed for each table's control total.
CONTROL_AMOUNTS = {
    "silver_orders": "total_amount",
    "silver_payments": "amount",
    "fact_orders": "line_total_amount",
    "fact_payments": "amount",
}

# Entity name -> {source header name: declared column name}.
EntityAliases = Mapping[str, Aliases] | None


def run_daily_refresh(
    spark: SparkSession,
    root: str,
    files_per_batch: int | None = None,
    aliases: EntityAliases = None,
) -> DataFrame:
    """Ingest new landing files, refresh Silver and Gold, export Gold, and return row and id counts per table.

    Creates the warehouse under ``root`` if it doesn't exist. Every step is idempotent, so the job can be
    rerun after a failure. The export runs only after the entire refresh succeeds. Rows are timestamped
    with their source file's time, so results don't depend on how files are split across runs.
    """
    warehouse = Warehouse.create(spark, root)
    trigger = Pace(files_per_batch)
    ingest_landing(warehouse, files_per_batch, aliases, stamp_file_time=True)
    incremental_updates = {
        "silver_customers": lambda: update_silver_customers(warehouse, trigger),
        "dim_customer": lambda: update_customer_history(warehouse, trigger),
    }
    _refresh_in_stages(warehouse, incremental_updates)
    export_gold(warehouse)
    bronze_tables = [entity.bronze_table for entity in BUSINESS_ENTITIES]
    return compute_control_totals(warehouse, bronze_tables + REFRESHED_TABLES).drop(
        "amount_total"
    )


def rebuild_from_bronze(warehouse: Warehouse) -> DataFrame:
    """Rebuild all refreshed tables from Bronze, e.g. after cleaning rules change, and return control totals.

    The customer streams restart from the beginning on the next daily refresh.
    """
    _refresh_in_stages(warehouse, {})
    return compute_control_totals(warehouse, REFRESHED_TABLES).drop("layer")


def ingest_landing(
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    aliases: EntityAliases = None,
    stamp_file_time: bool = False,
) -> None:
    """Append new extracts from the landing directory to the six Bronze tables, then stop."""

    def ingest_entity(entity: Entity) -> None:
        column_aliases = (aliases or {}).get(entity.name)
        ingest_csv(
            warehouse.landing,
            entity,
            warehouse.bronze(entity),
            Pace(files_per_batch),
            column_aliases,
            stamp_file_time,
        )

    map_concurrently(warehouse.spark, ingest_entity, BUSINESS_ENTITIES)


def compute_control_totals(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """Return the layer, row count, distinct id count and control amount total of each table, even if empty."""
    table_metadata, table_dfs = [], []
    for name in tables:
        df = warehouse.read(name)
        id_column = df.columns[0]
        amount_expr = CONTROL_AMOUNTS.get(name, "NULL")
        table_metadata.append(
            {
                "table_name": name,
                "layer": "bronze" if name in BRONZE_TABLES else TABLES[name].layer,
            }
        )
        table_dfs.append(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"{id_column} AS id",
                f"{amount_expr} AS amount",
            )
        )

    # Count distinct ids with 64-bit bitmaps. The count is exact, and adjacent ids share one shuffled row.
    bitmaps_df = (
        union_all(table_dfs)
        .groupBy("table_name", F.shiftright("id", 6))
        .agg(
            F.count("*").alias("rows"),
            F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("ids"),
            F.sum("amount").alias("amount"),
        )
    )
    totals_df = bitmaps_df.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.bit_count("ids")).alias("id_count"),
        sum_amount("amount").alias("amount_total"),
    )
    metadata_df = create_literal_df(
        warehouse.spark, table_metadata, schema_of(table_name=TEXT, layer=TEXT)
    )
    return metadata_df.join(totals_df, "table_name", "left").fillna(
        0, ["row_count", "id_count"]
    )


def _refresh_in_stages(
    warehouse: Warehouse, incremental_updates: Mapping[str, Callable[[], None]]
) -> None:
    def refresh_table(name: str) -> None:
        if name in incremental_updates:
            incremental_updates[name]()
        # A stream writes nothing until its source has been loaded, but a refresh must record every table.
        if name not in incremental_updates or not warehouse.is_stored(name):
            warehouse.refresh(name)

    for stage in (*STAGES, filter(warehouse.is_stored, OPTIONAL_TABLES)):
        map_concurrently(warehouse.spark, refresh_table, stage)
    log_stored_rule_counts(warehouse)
    warehouse.record_refresh(REFRESHED_TABLES)
