"""Ingest CSV extracts from a shared landing directory into Bronze.

An extract is named ``<entity>*.csv``. It is either a single file or, as written by parallel exporters, a
directory of part files that each have a header. Everything else in the landing directory is ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import (
    BOOLEAN,
    INGESTED_AT,
    RESCUED_DATA,
    SOURCE_FILE,
    TEXT,
    Entity,
    extend_schema,
    schema_of,
)
from tillhouse.sources.csv_files import read_records
from tillhouse.sources.csv_records import (
    Aliases,
    CsvRecords,
    apply_types,
    is_entity_file,
    split_records,
)
from tillhouse.storage.file_streams import file_listing_stream
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable, Properties, Table
from tillhouse.streaming.feeds import AVAILABLE_NOW, MicroBatch, Pace, run_stream

# Column metadata key for the original header name of a column added by schema evolution.
HEADER_NAME = "header_name"

# Limit the batch size for backlogs so Spark can broadcast the headers and avoid shuffling the data lines.
FILES_PER_BATCH = 20_000


def ingest_csv(
    landing: Location,
    entity: Entity,
    bronze: AppendTable,
    trigger: Pace = AVAILABLE_NOW,
    aliases: Aliases = None,
    stamp_file_time: bool = False,
) -> None:
    """Append the entity's new CSV extracts to ``bronze``, processing each file exactly once.

    ``ingested_at`` is the ingestion time, so later deliveries take precedence. With ``stamp_file_time``, it is the
    file's modification time instead. ``aliases`` maps source header names to declared column names.
    """

    def write_records(records: CsvRecords, progress: Mapping[str, Any]) -> None:
        append_records(records, entity, bronze, progress)

    trigger = Pace(trigger.files_per_batch or FILES_PER_BATCH, trigger.interval)
    stream_csv_records(
        landing / f"{entity.name}*.csv",
        bronze,
        write_records,
        trigger,
        aliases,
        stamp_file_time,
    )


def stream_csv_records(
    source_glob: Location,
    bronze: AppendTable,
    write_records: Callable[[CsvRecords, Mapping[str, Any]], None],
    trigger: Pace = AVAILABLE_NOW,
    aliases: Aliases = None,
    stamp_file_time: bool = False,
) -> None:
    """Stream new files matching a glob, passing ``write_records`` the records and the progress to commit with them."""

    def process_batch(batch: MicroBatch) -> None:
        with read_records(
            batch.rows.sparkSession,
            dict(batch.rows.collect()),
            aliases,
            stamp_file_time,
        ) as records:
            write_records(records, batch.progress)

    run_stream(
        file_listing_stream(source_glob, trigger.files_per_batch),
        bronze,
        "landing",
        process_batch,
        trigger,
    )


def append_records(
    records: CsvRecords,
    entity: Entity,
    bronze: AppendTable,
    properties: Properties = None,
) -> None:
    """Append raw records from complete files to ``bronze``, timestamped with each file's arrival time.

    Values that fail type conversion go to the rescued data column. New headers are added as string columns.
    """
    undeclared_headers = [
        name
        for name in records.names
        if name not in (*entity.columns, RESCUED_DATA, INGESTED_AT)
    ]
    extra_columns = resolve_column_names(undeclared_headers, bronze.current_schema())
    raw_df = records.rows.select(
        *(records.field(name).alias(name) for name in entity.columns),
        F.col("landed_at").alias(INGESTED_AT),
        F.col("file_name").alias(SOURCE_FILE),
        *(
            records.field(name).alias(column, metadata={HEADER_NAME: name})
            for name, column in extra_columns.items()
        ),
    )
    bronze.append(apply_types(raw_df, entity), properties)


def write_declared_columns(
    lines_df: DataFrame, entity: Entity, target: Location
) -> DataFrame:
    """Write the entity's records with its declared columns and types, regardless of the source files' schemas."""
    schema = extend_schema(
        StructType([*schema_of(file_name=TEXT), *entity.schema]), had_misfit=BOOLEAN
    )
    table = Table(target, schema)
    with split_records(lines_df.filter(is_entity_file(entity))) as records:
        raw_df = records.rows.select(
            "file_name", *(records.field(name).alias(name) for name in entity.columns)
        )
        table.replace(
            apply_types(raw_df, entity).withColumn(
                "had_misfit", F.col(RESCUED_DATA).isNotNull()
            )
        )
    return table.read()


def get_extract_name(source_file: Column, entity: Entity) -> Column:
    """Parse an extract's name from the path of its file or one of its part files."""
    encoded_name = F.regexp_extract(
        source_file, rf".*/({entity.name}[^/]*\.(?:csv|parquet))(?:/[^/]+)?\z", 1
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def resolve_column_names(
    headers: Sequence[str], table_schema: StructType
) -> dict[str, str]:
    """Map each undeclared header to its Bronze column name.

    Headers are case-sensitive, but Spark column names are not. Colliding names get a numeric suffix, and
    the original header is preserved in the column metadata.
    """
    header_to_column = {
        field.metadata[HEADER_NAME]: field.name
        for field in table_schema
        if HEADER_NAME in field.metadata
    }
    used_names = {name.lower() for name in table_schema.fieldNames()}
    for name in headers:
        if name not in header_to_column:
            candidates = itertools.chain(
                [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
            )
            header_to_column[name] = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(header_to_column[name].lower())
    return {name: header_to_column[name] for name in headers}
