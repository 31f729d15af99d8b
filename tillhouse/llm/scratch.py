"""Materialise intermediate tables in shared cluster storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A temporary directory for one operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, label)
        self._numbers = count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def step(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``. The result is only valid inside the ``with`` block."""
        return write_table(df, f"{self._folder}/{next(self._numbers)}")


def persist_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in its own scratch directory, which is not deleted automatically."""
    return write_table(df, scratch_path(df.sparkSession, label))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete shuffle files when a query ends, since a written table no longer needs them.

    Only a caller that found the setting disabled resets it, so concurrent writer threads never leave it enabled.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
