"""Data skew handling: keep a very frequent key (a counter account, a kiosk session) from overloading a single task."""

from __future__ import annotations

from collections.abc import Collection, Hashable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HeavyKeys = Collection[Hashable]

HEAVY_KEY_ROWS_SETTING = "spark.tillhouse.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 200_000
MAX_HEAVY_KEYS = 10_000

_SAMPLED_ROWS_PER_HEAVY_KEY = 100
_STORED_BYTES_PER_ROW = 16
_UNLIMITED_PARTITIONS = 2**31 - 1


def find_heavy_keys(rows: DataFrame, key: str) -> frozenset[Hashable]:
    """Return the values of ``key``, including null, that have too many rows to sort in one task.

    A key is heavy if its row count reaches ``spark.tillhouse.heavyKeyRows`` and exceeds that of an
    average shuffle partition.

    The result only affects how work is distributed, never query output. It is therefore estimated from a
    small sample of this column, and may come from any cheap table with the same skew. At most ``MAX_HEAVY_KEYS``
    values are returned; any key beyond that limit holds less than ``1 / MAX_HEAVY_KEYS`` of the rows.
    """
    threshold = _get_heavy_key_threshold(rows.sparkSession)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / threshold)
    sample = rows.select(key).sample(fraction, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("_rows"), F.grouping(key).alias("_is_total")
    )
    frequent = counts.filter(F.col("_rows") >= threshold * fraction).orderBy(
        F.desc("_is_total"), F.desc("_rows")
    )
    total_and_key_counts = frequent.limit(1 + MAX_HEAVY_KEYS).collect()
    avg_partition_rows = (
        total_and_key_counts[0]["_rows"] / num_partitions if total_and_key_counts else 0
    )
    return frozenset(
        row[key]
        for row in total_and_key_counts[1:]
        if row["_rows"] > avg_partition_rows
    )


def may_contain_heavy_keys(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a Parquet table of this size is large enough to be worth checking for heavy keys."""
    return size_in_bytes >= _get_heavy_key_threshold(spark) * _STORED_BYTES_PER_ROW


def is_heavy(key: str, heavy: HeavyKeys) -> Column:
    """Return a non-null boolean column that is true when the row's ``key`` is in ``heavy``."""
    matches_non_null_key = F.col(key).isNotNull() & F.col(key).isin(
        [value for value in heavy if value is not None]
    )
    return (
        matches_non_null_key | F.col(key).isNull()
        if None in heavy
        else matches_non_null_key
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution (AQE) splits
    skewed partitions of ``rows``, even if the lookup was just deduplicated on the join key.
    """
    return rows.join(
        forget_partitioning(lookup), on if isinstance(on, str) else list(on), how
    )


def forget_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``rows`` from the planner without moving any data.

    AQE splits a skewed join only if both sides come directly from a shuffle, and by default only if no
    downstream operator relies on the join's partitioning. A no-op ``coalesce`` satisfies both conditions.
    """
    return rows.coalesce(_UNLIMITED_PARTITIONS)


def _get_heavy_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(DEFAULT_HEAVY_KEY_ROWS)))
