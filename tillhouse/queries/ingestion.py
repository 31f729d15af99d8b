"""Entry points for ingesting and profiling source data.

The first four ingest the warehouse's landing directory. The other landing file queries read
``landing_lines.parquet`` in the given location: an archive of that directory with one row per line of each file.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import BUSINESS_ENTITIES, ORDERS, Entity
from tillhouse.frames import ensure_min_partitions, union_all
from tillhouse.jobs.refresh import ingest_landing
from tillhouse.jobs.watermark_backtest import backtest_watermarks
from tillhouse.reports import delays, ingestion
from tillhouse.reports.inferred_columns import inferred_columns
from tillhouse.sources.csv_records import LINE_SCHEMA
from tillhouse.sources.inference import infer_types
from tillhouse.sources.landing import write_declared_columns
from tillhouse.sources.undeclared import ingest_undeclared
from tillhouse.warehouse import SnapshotReader, Warehouse


def bronze_landing_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest new landing files, and return control totals for every file with records in Bronze."""
    return _ingest_and_report(
        Warehouse.open(spark, location), ingestion.landed_extracts
    )


def bronze_rescued_values(spark: SparkSession, location: str) -> DataFrame:
    """Ingest new landing files, and list every value that could not be cast to its column's type."""
    return _ingest_and_report(Warehouse.open(spark, location), ingestion.rescued_values)


def bronze_schema_evolution(spark: SparkSession, location: str) -> DataFrame:
    """Ingest new landing files, and report Bronze column completeness and the columns added by schema evolution."""
    return _ingest_and_report(Warehouse.open(spark, location), ingestion.column_fill)


def undeclared_entity_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest new landing files for any entity using schema inference, and describe every column stored so far."""
    warehouse = Warehouse.open(spark, location)
    ingest_undeclared(warehouse.landing, warehouse.root / "bronze")
    return inferred_columns(warehouse.root / "bronze")


def landing_type_inference(spark: SparkSession, location: str) -> DataFrame:
    """Infer each entity's column types from all its landed values, then write and return the result."""
    output_path = Warehouse.open(spark, location).root / "metrics" / "inferred_types"
    return infer_types(
        ensure_min_partitions(_read_landing_lines(spark, location)),
        BUSINESS_ENTITIES,
        output_path,
    ).drop("position")


def orders_schema_enforcement(spark: SparkSession, location: str) -> DataFrame:
    """Enforce the declared schema on the landed order records, then write and return them."""
    output_path = Warehouse.open(spark, location).root / "silver" / "landed_orders"
    return write_declared_columns(
        _read_landing_lines(spark, location), ORDERS, output_path
    )


def resent_landing_files(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate files that were resent under a new name and therefore ingested twice."""
    return ingestion.resent_files(_read_landing_lines(spark, location))


def delivery_delays(spark: SparkSession, location: str) -> DataFrame:
    """Report each entity's ingestion latency, in days from source change to arrival in Bronze."""
    read = SnapshotReader.open(spark, location)
    return union_all(
        delays.delivery_delays(read(entity.bronze_table), entity)
        for entity in BUSINESS_ENTITIES
    )


def watermark_extract(
    spark: SparkSession, location: str, first_run: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Backtest each entity's high-water mark extraction and report three runs: at ``first_run``, now and a rerun."""
    return backtest_watermarks(Warehouse.open(spark, location), [first_run, None, None])


def _ingest_and_report(
    warehouse: Warehouse, build_report: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    ingest_landing(warehouse)
    return union_all(
        build_report(warehouse.read(entity.bronze_table), entity)
        for entity in BUSINESS_ENTITIES
    )


def _read_landing_lines(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{location}/landing_lines.parquet")
