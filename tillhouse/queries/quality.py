"""Entry points for data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import BUSINESS_ENTITIES, CHILD_ENTITIES
from tillhouse.frames import union_all
from tillhouse.jobs.quality import check_rules, quarantine_orphans
from tillhouse.plans import shortcuts
from tillhouse.reports import duplicates, quality
from tillhouse.streaming.customers import update_customer_load_metrics
from tillhouse.warehouse import SnapshotReader, Warehouse


def quality_rule_report(spark: SparkSession, location: str) -> DataFrame:
    """Log and return pass and fail counts for each row-level Silver quality rule."""
    return check_rules(Warehouse.open(spark, location))


def customer_rule_metrics_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream new customer rows into the per-load quality metrics table and return it."""
    return update_customer_load_metrics(Warehouse.open(spark, location))


def orphan_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine records whose parent is missing from Silver and return the reason for each."""
    return quarantine_orphans(Warehouse.open(spark, location))


def layer_row_accounting(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each entity's Bronze row count by processing outcome."""
    reader = SnapshotReader.open(spark, location)
    return union_all(
        quality.row_accounting(entity, reader) for entity in BUSINESS_ENTITIES
    )


def late_parent_report(spark: SparkSession, location: str) -> DataFrame:
    """Count on-time, late-arriving and missing parents for each foreign key."""
    reader = SnapshotReader.open(spark, location)
    return union_all(
        quality.parent_arrivals(entity, reader) for entity in CHILD_ENTITIES
    )


def star_key_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report, per fact and dimension, the unmatched rows that a filter on that dimension would exclude."""
    return quality.key_coverage(SnapshotReader.open(spark, location))


def order_total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each order's stored total against its valid order lines."""
    reader = SnapshotReader.open(spark, location)
    return quality.order_total_reconciliation(
        reader("silver_orders"), shortcuts.lines_for_order_join(reader)
    )


def unmapped_vocabulary_values(spark: SparkSession, location: str) -> DataFrame:
    """Return Bronze values that have no vocabulary mapping, with their occurrence counts."""
    reader = SnapshotReader.open(spark, location)
    entities = filter(quality.vocabularies_of, BUSINESS_ENTITIES)
    return union_all(
        quality.unmapped_values(reader(entity.bronze_table), entity)
        for entity in entities
    )


def bronze_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for every source column."""
    reader = SnapshotReader.open(spark, location)
    return union_all(
        quality.column_profile(reader(entity.bronze_table), entity)
        for entity in BUSINESS_ENTITIES
    )


def duplicate_emails(spark: SparkSession, location: str) -> DataFrame:
    """Return email addresses shared by multiple customers."""
    reader = SnapshotReader.open(spark, location)
    return duplicates.duplicate_emails(reader("dim_customer_current"))


def duplicate_skus(spark: SparkSession, location: str) -> DataFrame:
    """Return SKUs shared by multiple products."""
    reader = SnapshotReader.open(spark, location)
    return duplicates.duplicate_skus(reader("silver_products"))


def shared_contact_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group customers linked directly or transitively by shared emails or phone numbers."""
    reader = SnapshotReader.open(spark, location)
    return duplicates.shared_contact_groups(reader("dim_customer_current"))
