"""Write a stream to a table with exactly-once micro-batch processing.

Spark's checkpoint guarantees that an interrupted batch is replayed with the same rows. The table
commits the batch id atomically with the batch's rows, so writes are idempotent and a replayed batch
is applied only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.storage.tables import AppendTable, Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available data in one batch, then stops.

    ``files_per_batch`` splits a backlog into smaller batches. ``interval``, such as ``"10 seconds"``,
    keeps the stream running until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def run(self, writer: DataStreamWriter) -> None:
        configured_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        query = configured_writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream."""

    rows: DataFrame
    feed: str
    checkpoint: str
    number: int

    @property
    def is_first(self) -> bool:
        """Whether this is the stream's first batch, which reads from the beginning of the source."""
        return self.number == 0

    @property
    def progress(self) -> dict[str, Any]:
        """The table properties that mark this batch as committed."""
        return {
            _progress_property(self.feed): {
                "checkpoint": self.checkpoint,
                "batch": self.number,
            }
        }

    def is_in(self, table: Table) -> bool:
        last_commit = table.properties().get(_progress_property(self.feed))
        return (
            last_commit is not None
            and last_commit["checkpoint"] == self.checkpoint
            and last_commit["batch"] >= self.number
        )

    def set_aside(self, df: DataFrame, table: AppendTable) -> None:
        """Write ``df`` to a side output table, unless this batch is already committed there."""
        if not self.is_in(table):
            write = table.replace if self.is_first else table.append
            write(df, self.progress)


def run_stream(
    stream: DataFrame,
    table: Table,
    stream_name: str,
    process_batch: Callable[[MicroBatch], None],
    trigger: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch`` for each batch of ``stream`` that isn't yet committed to ``table``.

    ``process_batch`` must commit ``batch.progress`` with its write to ``table``. The table also records the
    stream's checkpoint, so if it is rebuilt by other means, the stream restarts from the beginning.
    """
    last_commit = table.properties().get(_progress_property(stream_name))
    checkpoint = (
        last_commit["checkpoint"]
        if last_commit
        else f"{stream_name}-{uuid.uuid4().hex}"
    )
    checkpoint_dir = table.location / "checkpoints" / checkpoint
    if last_commit and not checkpoint_dir.exists():
        raise FileNotFoundError(
            f"The checkpoint {checkpoint_dir.path} is gone, so new rows can't be told from old ones."
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, stream_name, checkpoint, batch_id)
        if not batch.is_in(table):
            process_batch(batch)

    trigger.run(
        stream.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", checkpoint_dir.path
        )
    )


def _progress_property(stream_name: str) -> str:
    return f"feed.{stream_name}"
