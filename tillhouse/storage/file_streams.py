"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from tillhouse.storage.location import Location

# By default, Spark ignores files more than a week older than the newest one it has seen. Late-arriving
# files that retain their original modification time must still be read.
UNLIMITED_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once, oldest first, up to ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def file_listing_stream(
    source_glob: Location, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` and ``length`` of new, non-empty files matching a glob, without opening them."""
    reader = file_stream(source_glob.spark, files_per_batch).format("binaryFile")
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(source_glob.path).select("path", "length")


def parquet_table_stream(
    location: Location, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table stored as either a single file or a directory."""
    if not location.exists():
        raise FileNotFoundError(f"There is no table at {location.path}.")
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    parent, separator, name = location.path.rstrip("/").rpartition("/")
    return (
        file_stream(location.spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )
