"""Ingest incremental CSV and Parquet extracts exported by an enterprise system."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.entities import INGESTED_AT, SOURCE_FILE, TEXT, Entity, schema_of
from tillhouse.frames import union_all
from tillhouse.functions.dates import utc_now
from tillhouse.sources.csv_records import CSV_DIALECT, apply_types
from tillhouse.storage.file_streams import file_stream
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable
from tillhouse.streaming.feeds import AVAILABLE_NOW, MicroBatch, Pace, run_stream


def ingest_deltas(
    folder: Location,
    entity: Entity,
    bronze: AppendTable,
    pace: Pace = AVAILABLE_NOW,
    feed: str = "deltas",
) -> None:
    """Append every new ``<entity>*.csv`` and ``<entity>*.parquet`` in ``folder`` to ``bronze``, exactly once.

    A delta is a file or a folder of part files. Its schema is fixed by the source system, so it is
    read in a single pass. A CSV header that differs from the declared columns fails the run to avoid
    misaligned values. Unparseable CSV values go to ``rescued_data``. Each folder needs a unique ``feed`` name.
    """
    source_file = F.col("_metadata.file_path").alias(SOURCE_FILE)
    csv_stream = (
        file_stream(folder.spark, pace.files_per_batch)
        .schema(schema_of(**dict.fromkeys(entity.columns, TEXT)))
        .options(header=True, enforceSchema=False, **CSV_DIALECT)
        .csv((folder / f"{entity.name}*.csv").path)
        .select("*", source_file)
    )
    parquet_stream = (
        file_stream(folder.spark, pace.files_per_batch)
        .schema(entity.schema)
        .parquet((folder / f"{entity.name}*.parquet").path)
        .select("*", source_file)
    )

    def append_batch(batch: MicroBatch) -> None:
        bronze.append(batch.rows.withColumn(INGESTED_AT, utc_now()), batch.progress)

    run_stream(
        union_all([apply_types(csv_stream, entity), parquet_stream]),
        bronze,
        feed,
        append_batch,
        pace,
    )
