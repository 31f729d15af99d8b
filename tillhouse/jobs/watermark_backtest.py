"""Backtest high-watermark extraction by replaying Bronze as the source and counting missed rows."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    BUSINESS_ENTITIES,
    COUNT,
    INGESTED_AT,
    INT,
    TEXT,
    TIMESTAMP,
    Entity,
    schema_of,
)
from tillhouse.frames import create_literal_df, scratch_path
from tillhouse.functions.dates import timestamp_literal
from tillhouse.session import map_concurrently
from tillhouse.sources.watermark import extract_changes
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable, Table
from tillhouse.warehouse import Warehouse

BACKTEST_SCHEMA = schema_of(
    entity=TEXT, run_no=INT, rows_taken=COUNT, high_mark=TIMESTAMP, rows_missed=COUNT
)


def backtest_watermarks(
    warehouse: Warehouse, run_times: list[datetime | None]
) -> DataFrame:
    """Extract each entity into a scratch table at each of the ``run_times``, which must be ascending.

    Each run reads the rows ingested before its run time, or all rows if that is None. ``rows_missed``
    counts those that no run has extracted: late-arriving rows and updates that didn't advance the audit column.
    Saves and returns a report with one row per entity and run.
    """
    scratch_root = Location(warehouse.spark, scratch_path(warehouse.spark, "extracts"))

    def backtest_entity(entity: Entity) -> list[dict[str, Any]]:
        bronze_df = warehouse.read(entity.bronze_table)
        output_table = AppendTable(scratch_root / entity.name, entity.delivered_schema)
        runs, total_extracted = [], 0
        for run_no, run_time in enumerate(run_times, start=1):
            source_df = (
                bronze_df.filter(F.col(INGESTED_AT) < timestamp_literal(run_time))
                if run_time
                else bronze_df
            )
            run = extract_changes(
                source_df.select(entity.columns), entity.audit_column, output_table
            )
            total_extracted = (
                run.rows_taken if run.was_full else total_extracted + run.rows_taken
            )
            runs.append(
                {
                    "entity": entity.name,
                    "run_no": run_no,
                    "rows_taken": run.rows_taken,
                    "high_mark": run.high_mark,
                    "rows_missed": (
                        0 if run.was_full else source_df.count() - total_extracted
                    ),
                }
            )
        return runs

    runs_per_entity = map_concurrently(
        warehouse.spark, backtest_entity, BUSINESS_ENTITIES
    )
    report_table = Table(
        warehouse.root / "metrics" / "watermark_backtest", BACKTEST_SCHEMA
    )
    report_table.replace(
        create_literal_df(
            warehouse.spark,
            (run for runs in runs_per_entity for run in runs),
            BACKTEST_SCHEMA,
        )
    )
    return report_table.read()
