"""Read CSV files as records without a second full scan of large files to find their headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import create_literal_df
from tillhouse.functions.dates import from_instant, utc_now
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_records import (
    Aliases,
    CsvRecords,
    file_headers,
    split_records,
)
from tillhouse.storage.location import escape_glob

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_records(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    aliases: Aliases = None,
    use_file_mtime: bool = False,
) -> AbstractContextManager[CsvRecords]:
    """Return a context manager yielding the records of the files in ``file_sizes`` (path to size in bytes).

    Headers of single-block files are found in one scan. Each larger file uses one task that reads only its
    first line. ``landed_at`` is the current time, or the file's modification time if ``use_file_mtime`` is set.

    Line numbers depend on how files are packed into partitions, which by default varies with the executor count.
    This pins the minimum partition count in ``spark.conf``, so pass a dedicated session, such as a stream's.
    """
    spark.conf.set(
        _MIN_PARTITIONS_SETTING,
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism,
    )
    large_files = _find_multi_block_files(spark, file_sizes)
    lines = _read_lines(spark, sorted(file_sizes.keys() - large_files))
    headers = file_headers(lines)
    if large_files:
        first_lines = map_concurrently(
            spark, lambda path: _read_lines(spark, [path]).first(), large_files
        )
        header_rows = [
            {
                **line.asDict(),
                "header_line": line.line_no.asDict(),
                "header": line.line_text,
            }
            for line in first_lines
            if line
        ]
        lines = lines.union(_read_lines(spark, large_files))
        headers = headers.union(create_literal_df(spark, header_rows, headers.schema))
    return split_records(
        lines,
        aliases,
        headers if use_file_mtime else headers.withColumn("landed_at", utc_now()),
    )


def _find_multi_block_files(
    spark: SparkSession, file_sizes: Mapping[str, int]
) -> list[str]:
    """Return files whose first block fills a partition, so their header's ``line_no`` is stable across reads.

    Return an empty list if the partition count is capped, since several blocks may then share a partition.
    """
    if spark.conf.get("spark.sql.files.maxPartitionNum", None):
        return []
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return [path for path, size in file_sizes.items() if size > block_bytes]


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return spark.read.text(list(map(escape_glob, paths))).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block_start"),
            row_index.alias("row"),
        ).alias("line_no"),
        from_instant(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("line_text"),
    )
