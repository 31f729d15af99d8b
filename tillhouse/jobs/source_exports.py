"""Load exports that use the order system's column names through to Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import BUSINESS_ENTITIES
from tillhouse.frames import union_all
from tillhouse.jobs.refresh import EntityAliases, run_daily_refresh
from tillhouse.warehouse import Warehouse

# Words that are uppercase in the order system's column names.
ACRONYMS = ("id", "sku")

# Gold tables where an incorrectly mapped source column shows up as nulls.
CHECKED_TABLES = (
    "dim_customer",
    "dim_product",
    "fact_orders",
    "fact_payments",
    "fact_support_tickets",
)


def to_source_name(column: str) -> str:
    """Convert a declared column name to the order system's name, e.g. ``order_item_id`` to ``OrderItemID``."""
    return "".join(
        word.upper() if word in ACRONYMS else word.capitalize()
        for word in column.split("_")
    )


SOURCE_NAMES = {
    entity.name: {to_source_name(name): name for name in entity.columns}
    for entity in BUSINESS_ENTITIES
}


def load_source_exports(
    spark: SparkSession, root: str, aliases: EntityAliases = None
) -> DataFrame:
    """Run the daily refresh with per-entity column ``aliases``, such as ``SOURCE_NAMES``, and profile the Gold output.

    Column names are matched exactly, and unmapped names are left unchanged. Returns the row count, null count and
    exact distinct count for each column of ``CHECKED_TABLES``.
    """
    run_daily_refresh(spark, root, aliases=aliases)
    read_table = Warehouse.open(spark, root).consistent_reader()
    return union_all(
        _compute_column_totals(name, read_table(name)) for name in CHECKED_TABLES
    )


def _compute_column_totals(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.select(F.array(*column_stats).alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )
