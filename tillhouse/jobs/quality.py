"""Data quality jobs: log row-level rule results and quarantine orphan records excluded from Silver."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    BUSINESS_ENTITIES,
    CHILD_ENTITIES,
    COUNT,
    TEXT,
    TIMESTAMP,
    Entity,
    extend_schema,
    schema_of,
)
from tillhouse.frames import create_literal_df, union_all
from tillhouse.functions.dates import utc_now
from tillhouse.operators.rules import ZERO_COUNTS, RuleCounts, count_outcomes
from tillhouse.plans.catalog import TABLES
from tillhouse.plans.silver import RULES, latest_records
from tillhouse.reports.quality import with_missing_parents
from tillhouse.session import map_concurrently
from tillhouse.storage.tables import AppendTable, Table
from tillhouse.warehouse import SnapshotReader, Warehouse

RULE_COUNTS_SCHEMA = schema_of(
    entity=TEXT, rule_name=TEXT, on_violation=TEXT, passed=COUNT, failed=COUNT
)


def get_rule_log(warehouse: Warehouse) -> AppendTable:
    """Return the log table of pass and fail counts per rule and run."""
    schema = extend_schema(RULE_COUNTS_SCHEMA, run_id=TEXT, run_at=TIMESTAMP)
    return AppendTable(warehouse.root / "metrics" / "rule_counts", schema)


def check_rules(warehouse: Warehouse) -> DataFrame:
    """Evaluate all row-level rules on current Bronze data without writing Silver. Log and return the counts."""

    def evaluate_rules(entity: Entity) -> RuleCounts:
        unfiltered_df = TABLES[entity.silver_table].build(SnapshotReader(warehouse))
        return count_outcomes(unfiltered_df, RULES[entity])

    return _log_run(
        warehouse, map_concurrently(warehouse.spark, evaluate_rules, BUSINESS_ENTITIES)
    )


def log_stored_rule_counts(warehouse: Warehouse) -> DataFrame:
    """Log and return the rule counts collected when the current Silver tables were written."""
    tables = (warehouse.table(entity.silver_table) for entity in BUSINESS_ENTITIES)
    return _log_run(
        warehouse, [table.properties().get("rule_counts", {}) for table in tables]
    )


def get_quarantine_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's quarantine table, which holds full records plus a ``missing_parents`` column."""
    return Table(warehouse.root / "quarantine" / f"orphan_{entity.name}")


def quarantine_orphans(warehouse: Warehouse) -> DataFrame:
    """Overwrite each entity's quarantine table and return one row per quarantined record and missing parent."""
    reader = SnapshotReader(warehouse)

    def quarantine_entity(entity: Entity) -> DataFrame:
        records = latest_records(reader(entity.bronze_table), entity).to(
            entity.delivered_schema
        )
        table = get_quarantine_table(warehouse, entity)
        table.replace(
            with_missing_parents(records, entity, reader)
            .filter("NOT has_parents")
            .drop("has_parents")
        )
        return table.read().select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.id).alias("record_id"),
            F.inline("missing_parents"),
        )

    return union_all(
        map_concurrently(warehouse.spark, quarantine_entity, CHILD_ENTITIES)
    )


def _log_run(
    warehouse: Warehouse, counts_per_entity: Sequence[RuleCounts]
) -> DataFrame:
    records = [
        {
            "entity": entity.name,
            "rule_name": rule.name,
            "on_violation": rule.on_violation,
        }
        | counts.get(rule.name, ZERO_COUNTS)
        for entity, counts in zip(BUSINESS_ENTITIES, counts_per_entity, strict=True)
        for rule in RULES[entity]
    ]
    rule_log = get_rule_log(warehouse)
    run_id = uuid.uuid4().hex
    report = create_literal_df(warehouse.spark, records, RULE_COUNTS_SCHEMA)
    rule_log.append(report.withColumns({"run_id": F.lit(run_id), "run_at": utc_now()}))
    return rule_log.read().filter(F.col("run_id") == run_id).to(RULE_COUNTS_SCHEMA)
