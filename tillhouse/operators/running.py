"""Skew-tolerant running aggregates over each key's ordered rows; no key has to fit in a single task.

Row numbers, lead/lag values and as-of matches are all a count, minimum or maximum over the preceding
or following rows, so they can be built from partial aggregates. Non-skewed keys use a plain window. A
heavy key's rows are range-partitioned into consecutive slices, each slice is windowed separately, and
one summary row per slice propagates the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.frames import materialize
from tillhouse.operators.skew import HeavyKeys, find_heavy_keys, is_heavy


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over either the preceding or the following rows, excluding the current row."""

    over_rows: Column
    over_slices: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        # Reverse the sort order to look ahead: Spark evaluates growing window frames in linear time,
        # but shrinking ones in quadratic time.
        direction = F.desc if self.looks_ahead else F.asc
        window_spec = Window.partitionBy(*partition_by).orderBy(
            *map(direction, order_by)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return RunningAggregate(
        F.count("*"),
        F.sum,
        lambda local_count, offset: local_count + F.coalesce(offset, F.lit(0)),
    )


def count_after() -> RunningAggregate:
    """Count the following rows."""
    return replace(count_before(), looks_ahead=True)


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null ``value`` of the preceding rows."""
    return RunningAggregate(F.min(value), F.min, F.least)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum non-null ``value`` of the preceding rows; this is the previous value if values are ascending."""
    return RunningAggregate(F.max(value), F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null ``value`` of the following rows; this is the next value if values are ascending."""
    return RunningAggregate(F.min(value), F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``keys`` and sorted by ``order_by`` (ascending, nulls first).

    ``order_by`` should be unique within a key. ``heavy`` holds the skewed values of the first key column; if
    omitted, detecting them costs an extra pass over ``df``. Rows with heavy keys are materialized to shared
    storage with all their columns, so pass only the columns that are needed.
    """
    if heavy is None:
        heavy = find_heavy_keys(df, keys[0])
    if not heavy:
        return _aggregate_over_windows(df, keys, order_by, aggregates)
    has_heavy_key = is_heavy(keys[0], heavy)
    non_skewed_rows = df.filter(~has_heavy_key)
    skewed_rows = materialize(df.filter(has_heavy_key), "keys")
    return _aggregate_over_windows(
        non_skewed_rows, keys, order_by, aggregates
    ).unionByName(_aggregate_over_slices(skewed_rows, keys, order_by, aggregates))


def _aggregate_over_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.over_rows.over(agg.window(partition_by, order_by))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_over_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range partitioning follows the data distribution, so slices stay balanced even for bursty data.
    # The bounds are sampled, so materialize the result to give both consumers the same slice boundaries.
    slice_id = F.struct(
        F.struct(*keys).alias("key"), F.spark_partition_id().alias("number")
    )
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_slice", slice_id), "slices"
    )

    summaries = sliced.groupBy("_slice").agg(
        *(agg.over_rows.alias(name) for name, agg in aggregates.items())
    )
    cross_slice_exprs = [
        agg.over_slices(name)
        .over(agg.window(["_slice.key"], ["_slice.number"]))
        .alias(name)
        for name, agg in aggregates.items()
    ]
    cross_slice_results = summaries.select(
        "_slice", F.struct(*cross_slice_exprs).alias("_carried")
    )

    return (
        _aggregate_over_windows(sliced, ["_slice"], order_by, aggregates)
        .join(cross_slice_results, "_slice")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop("_slice", "_carried")
    )
