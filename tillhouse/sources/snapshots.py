"""Snapshot-based change data capture: derive inserts and updates from successive full exports of a table.

A watermark filter on the audit column misses late-arriving records and updates that leave the timestamp unchanged.
Diffing each snapshot against the previous one catches these too, at the cost of reading both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import BOOLEAN, TEXT, TIMESTAMP, Entity, extend_schema
from tillhouse.frames import create_empty_df
from tillhouse.operators.changes import CHANGE_TYPE, INSERT, UPDATE
from tillhouse.storage.location import Location

CAPTURE_PREFIX = "capture-"
EXPORT_FOLDER = "export"


class ChangeCapture:
    """Change capture for one entity, stored as numbered directories that each contain a snapshot and its delta.

    Both are committed in one atomic rename, so a snapshot only becomes the baseline once its delta exists, and a
    failed capture is safe to retry. Snapshots must have one row per id; rows with a null id are dropped.
    """

    def __init__(self, folder: Location, entity: Entity):
        self.entity = entity
        self._folder = folder / entity.name
        self._delta_name = f"{entity.name}.parquet"

    @property
    def deltas(self) -> Location:
        """A glob matching all capture directories, for loading into Bronze with ``sources.deltas.ingest_deltas``."""
        return self._folder / f"{CAPTURE_PREFIX}*"

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Save an already loaded snapshot as the baseline without producing a delta."""
        with self._folder.publishing(self._folder.next_name(CAPTURE_PREFIX)) as staging:
            self._stage(snapshot_df, staging)

    def capture(self, snapshot_df: DataFrame) -> DataFrame:
        """Write and return the ``changed_records`` since the last snapshot, saving this one as the next baseline."""
        previous_name = self._folder.last_name(f"{CAPTURE_PREFIX}*")
        capture_name = self._folder.next_name(CAPTURE_PREFIX)
        schema = self.entity.schema
        previous_df = (
            _read_parquet(self._folder / previous_name / EXPORT_FOLDER, schema)
            if previous_name
            else create_empty_df(snapshot_df.sparkSession, schema)
        )
        with self._folder.publishing(capture_name) as staging:
            delta_df = changed_records(
                previous_df, self._stage(snapshot_df, staging), self.entity
            )
            delta_df.write.parquet((staging / self._delta_name).path)
        delta_schema = extend_schema(
            schema, change_type=TEXT, changed_columns=TEXT, missed_by_watermark=BOOLEAN
        )
        return _read_parquet(
            self._folder / capture_name / self._delta_name, delta_schema
        )

    def obsolete_folders(self) -> list[str]:
        """List snapshots no longer needed as a baseline, for a retention job to delete. Deltas are excluded."""
        snapshots = [
            self._folder / name / EXPORT_FOLDER
            for name in self._folder.superseded_names()
        ]
        return [snapshot.path for snapshot in snapshots if snapshot.exists()]

    def _stage(self, snapshot_df: DataFrame, staging: Location) -> DataFrame:
        """Materialize the snapshot so the diff and the saved baseline agree even if the source changes mid-run."""
        valid_df = snapshot_df.to(self.entity.schema).filter(
            F.col(self.entity.id).isNotNull()
        )
        valid_df.write.parquet((staging / EXPORT_FOLDER).path)
        return _read_parquet(staging / EXPORT_FOLDER, self.entity.schema)


def changed_records(
    previous_df: DataFrame, current_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the full rows of ``current_df`` inserted or updated since ``previous_df``, using null-safe equality.

    Adds ``change_type``, ``changed_columns`` (updates only) and ``missed_by_watermark``, which flags audit
    timestamps that are null or no later than the maximum in ``previous_df``. Deletes are not reported.
    """
    audit_time = F.col(entity.audit_column)
    watermark = F.lit(previous_df.select(F.max(audit_time).cast(TEXT)).first()[0]).cast(
        TIMESTAMP
    )
    joined_df = current_df.join(
        previous_df.select(entity.id, F.struct(*entity.columns).alias("_old")),
        entity.id,
        "left",
    )

    is_matched = F.col("_old").isNotNull()
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col("_old")[name]), name)
        for name in entity.columns[1:]
    ]
    return joined_df.filter(
        ~F.col("_old").eqNullSafe(F.struct(*entity.columns))
    ).select(
        *entity.columns,
        F.when(is_matched, UPDATE).otherwise(INSERT).alias(CHANGE_TYPE),
        F.when(is_matched, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
        F.coalesce(audit_time <= watermark, watermark.isNotNull()).alias(
            "missed_by_watermark"
        ),
    )


def list_changes(delta_df: DataFrame, entity: Entity) -> DataFrame:
    """Return a delta's record ids and change metadata in a schema common to all entities."""
    id_columns = F.lit(entity.name).alias("entity"), F.col(entity.id).alias("record_id")
    return delta_df.select(
        *id_columns, CHANGE_TYPE, "changed_columns", "missed_by_watermark"
    )


def _read_parquet(folder: Location, schema: StructType) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(folder.path)
