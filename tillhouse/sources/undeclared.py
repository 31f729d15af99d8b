"""Ingest landed CSV files for any entity into typed Bronze tables using schema inference.

The entity is the case-sensitive file name without ``.csv``, up to the first underscore followed by a digit.
Each entity has its own table and stream. A new header adds a column whose type is inferred from all files in that
run. The type is then fixed, and values that fail conversion become null and are preserved in ``rescued_data``.

The schema, rows and stream progress are committed atomically, so a failed run is safe to retry.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import functions as F

from tillhouse.entities import (
    INGESTED_AT,
    RESCUED_DATA,
    SOURCE_FILE,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_records import CsvRecords, rescued_json
from tillhouse.sources.inference import infer_columns, parse_inferred
from tillhouse.sources.landing import (
    HEADER_NAME,
    resolve_column_names,
    stream_csv_records,
)
from tillhouse.storage.location import Location, escape_glob
from tillhouse.storage.tables import AppendTable

TABLE_PREFIX = "inferred_"
AUDIT_SCHEMA = schema_of(
    **{RESCUED_DATA: TEXT, INGESTED_AT: TIMESTAMP, SOURCE_FILE: TEXT}
)

# Table property key for the exact entity name, and column metadata keys stored alongside the header name.
ENTITY = "entity"
COLUMN_TYPE = "column_type"
ADDED_IN_RUN = "added_in_run"

_RUNS_FOLDER = "inference_runs"
_RUN_PREFIX = "run-"


def ingest_undeclared(landing: Location, bronze: Location) -> None:
    """Append new CSV files in ``landing`` to their entity tables under ``bronze``, then stop.

    Runs are numbered from 1. Runs with no new files increment the number; failed runs do not.
    """
    runs_dir = bronze / _RUNS_FOLDER
    run_name = runs_dir.next_name(_RUN_PREFIX)

    def ingest_entity(entity: str) -> None:
        table = inferred_table(bronze, entity)
        write_records = partial(
            _append, table, entity, int(run_name.removeprefix(_RUN_PREFIX))
        )
        stream_csv_records(
            landing / f"{escape_glob(entity)}{{.csv,_[0-9]*.csv}}", table, write_records
        )

    map_concurrently(
        landing.spark,
        ingest_entity,
        sorted(set(map(entity_of, landing.names("*.csv")))),
    )
    (runs_dir / run_name).make_folder()


def entity_of(file_name: str) -> str:
    """Parse the entity from a CSV file name, e.g. ``order_items`` from ``order_items_20260716_000.csv``."""
    return re.split(r"_[0-9]", file_name.removesuffix(".csv"))[0]


def inferred_table(bronze: Location, entity: str) -> AppendTable:
    """Return the entity's table. Its directory name escapes characters outside ``[a-z0-9_]`` as hex code points."""
    escaped_name = re.sub(r"[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", entity)
    return AppendTable(bronze / f"{TABLE_PREFIX}{escaped_name}", AUDIT_SCHEMA)


def inferred_tables(bronze: Location) -> list[AppendTable]:
    """List the tables for all entities ingested so far."""
    tables = [
        AppendTable(bronze / name, AUDIT_SCHEMA)
        for name in bronze.names(f"{TABLE_PREFIX}*")
    ]
    return [table for table in tables if table.exists()]


def _append(
    table: AppendTable,
    entity: str,
    run: int,
    records: CsvRecords,
    progress: Mapping[str, Any],
) -> None:
    table_schema = table.current_schema()
    metadata = {
        field.metadata[HEADER_NAME]: field.metadata
        for field in table_schema
        if HEADER_NAME in field.metadata
    }
    for name, column_type in infer_columns(
        records, [name for name in records.names if name not in metadata]
    ).items():
        metadata[name] = {
            HEADER_NAME: name,
            COLUMN_TYPE: column_type,
            ADDED_IN_RUN: run,
        }
    header_to_column = resolve_column_names(records.names, table_schema)
    parsed_values = {
        name: parse_inferred(records.field(name), metadata[name][COLUMN_TYPE])
        for name in header_to_column
    }
    rescued_values = {
        name: F.when(value.isNull(), records.field(name))
        for name, value in parsed_values.items()
    }
    typed_df = records.rows.select(
        *(
            value.alias(header_to_column[name], metadata=metadata[name])
            for name, value in parsed_values.items()
        ),
        rescued_json(rescued_values).alias(RESCUED_DATA),
        F.col("landed_at").alias(INGESTED_AT),
        F.col("file_name").alias(SOURCE_FILE),
    )
    table.append(typed_df, {**progress, ENTITY: entity})
