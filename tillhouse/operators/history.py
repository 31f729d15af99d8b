"""Type 2 slowly changing dimensions (SCD2): the versions of each key as half-open validity intervals.

A version is valid from ``start_at`` up to, but not including, ``end_at``. A key's intervals have no
gaps or overlaps, and its last one is open, with a null ``end_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.running import (
    count_before,
    max_before,
    min_after,
    min_before,
    with_running_aggregates,
)
from tillhouse.operators.skew import HeavyKeys, find_heavy_keys

START_AT = "start_at"
END_AT = "end_at"


def distinct_versions(
    changes: DataFrame, key: str, sequence_col: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key`` and ``sequence_col`` by ``precedence``, and set ``start_at`` to the sequence value.

    Changes with a null key or sequence value can't be ordered within a history and are dropped.
    """
    valid_changes = changes.filter(
        F.col(key).isNotNull() & F.col(sequence_col).isNotNull()
    )
    tiebreakers = [name for name in precedence if name != sequence_col]
    return get_latest_rows(valid_changes, [key, sequence_col], tiebreakers).withColumn(
        START_AT, F.col(sequence_col)
    )


def with_end_times(
    versions: DataFrame, key: str, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Set each version's ``end_at`` to the ``start_at`` of the key's next version."""
    return with_running_aggregates(
        versions.drop(END_AT), [key], [START_AT], {END_AT: min_after(START_AT)}, heavy
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(F.col(END_AT).isNull())


def versions_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the version of each key that was valid at ``timestamp``."""
    return history.filter(
        (F.col(START_AT) <= timestamp)
        & (F.col(END_AT).isNull() | (F.col(END_AT) > timestamp))
    )


def attribute_changes(
    versions: DataFrame,
    key: str,
    attribute: str,
    *,
    carry: Sequence[str] = (),
    skip_unknown: bool = False,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Return the versions whose next version has a different ``attribute``, where both values are non-null.

    The struct column ``successor`` holds the next version's start, attribute and ``carry`` columns. A change
    across a version with a null attribute is missed, unless ``skip_unknown`` filters such versions out first.
    """
    if skip_unknown:
        versions = versions.filter(F.col(attribute).isNotNull())
    successor = min_after(F.struct(START_AT, attribute, *carry))
    with_successor = with_running_aggregates(
        versions, [key], [START_AT], {"successor": successor}, heavy
    )
    return with_successor.filter(F.col(attribute) != F.col("successor")[attribute])


def collapse_unchanged_versions(
    versions: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    untracked_cols: Sequence[str] = (),
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Merge consecutive versions that match on all ``tracked_cols``, using null-safe equality.

    Each merged interval takes its ``untracked_cols`` from its last version and counts its versions in
    ``version_count``. Only these last versions enter the second pass, which derives the interval start times.
    """
    if heavy is None:
        heavy = find_heavy_keys(versions, key)
    state = F.struct(*tracked_cols)
    aggregates = {
        "_next": min_after(F.struct(START_AT, state.alias("state"))),
        "_first_start": min_before(START_AT),
        "_position": count_before(),
    }
    windowed = with_running_aggregates(
        versions.select(key, START_AT, *tracked_cols, *untracked_cols),
        [key],
        [START_AT],
        aggregates,
        heavy,
    )
    last_versions = windowed.filter(~state.eqNullSafe(F.col("_next.state"))).withColumn(
        END_AT, F.col("_next")[START_AT]
    )

    previous_interval = {"_before": max_before(F.struct("_position", END_AT))}
    return with_running_aggregates(
        last_versions.drop("_next"), [key], [START_AT], previous_interval, heavy
    ).select(
        key,
        F.coalesce(F.col("_before")[END_AT], "_first_start", START_AT).alias(START_AT),
        END_AT,
        *tracked_cols,
        *untracked_cols,
        (F.col("_position") - F.coalesce("_before._position", F.lit(-1))).alias(
            "version_count"
        ),
    )
