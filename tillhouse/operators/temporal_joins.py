"""Temporal joins: as-of and nearest-timestamp matching by key.

A plain join with a time condition compares every pair of rows within a key. These operators instead
union both sides into one timeline per key and apply window functions, which only requires a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.operators.history import START_AT
from tillhouse.operators.running import max_before, min_after, with_running_aggregates
from tillhouse.operators.skew import HeavyKeys


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    fact_time: str,
    fact_id: str,
    attributes: Sequence[str],
    backdate_first_version: bool = False,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join each fact to the version valid at ``fact_time``, adding its ``attributes`` and ``version_start_at``.

    A version is valid until the key's next one starts, so a fact exactly on the boundary matches the new one. The
    added columns are null if the fact has no timestamp or no matching version. They are also null if it precedes
    the key's first version, unless ``backdate_first_version`` extends that version to all earlier times.
    """
    markers = versions.select(
        key, F.struct(F.col(START_AT).alias("_time"), *attributes).alias("_mark")
    )
    with_markers = _with_adjacent_marks(
        facts,
        markers,
        [key],
        fact_time,
        fact_id,
        heavy,
        look_ahead=backdate_first_version,
    )
    version = F.col("_earlier")
    if backdate_first_version:
        version = F.when(F.col(fact_time).isNotNull(), F.coalesce(version, "_later"))
    return with_markers.select(
        *facts.columns,
        version["_time"].alias("version_start_at"),
        *(version[name].alias(name) for name in attributes),
    )


def nearest_join(
    events: DataFrame,
    candidates: DataFrame,
    *,
    keys: Sequence[str],
    event_time: str,
    event_id: str,
    candidate_time: str,
    candidate_id: str,
    tolerance: timedelta,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join each event on ``keys`` to the candidate nearest in time, adding that candidate's id and timestamp.

    Candidates further away than ``tolerance`` are ignored, ties are broken by the smallest id, and nulls never
    match. Both added columns are null for unmatched events. Candidates outside the events' time range,
    extended by ``tolerance``, are filtered out before the union.
    """
    tolerance_interval = F.make_dt_interval(secs=F.lit(tolerance.total_seconds()))
    time_range = events.select(
        F.array(
            F.min(event_time) - tolerance_interval,
            F.max(event_time) + tolerance_interval,
        )
    ).scalar()
    candidates_in_range = candidates.filter(
        F.col(candidate_time).between(time_range[0], time_range[1])
    )
    grouped = candidates_in_range.groupBy(*keys, F.col(candidate_time).alias("_time"))
    deduplicated = grouped.agg(F.min(candidate_id).alias("_id"))
    markers = deduplicated.select(*keys, F.struct("_time", "_id").alias("_mark"))
    with_markers = _with_adjacent_marks(
        events, markers, keys, event_time, event_id, heavy, look_ahead=True
    )

    def build_sort_key(marker: Column) -> Column:
        distance = F.abs(marker["_time"] - F.col(event_time))
        sort_key = F.struct(
            distance.alias("distance"),
            marker["_id"].alias("id"),
            marker["_time"].alias("time"),
        )
        return F.when(distance <= tolerance_interval, sort_key)

    matched = with_markers.withColumn(
        "_nearest",
        F.least(build_sort_key(F.col("_earlier")), build_sort_key(F.col("_later"))),
    )
    return matched.select(
        *events.columns,
        F.col("_nearest.id").alias(candidate_id),
        F.col("_nearest.time").alias(candidate_time),
    )


def _with_adjacent_marks(
    df: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    heavy: HeavyKeys | None,
    look_ahead: bool,
) -> DataFrame:
    """Add the key's latest ``_mark`` at or before each row (``_earlier``) and, if ``look_ahead``, the next one (``_later``).

    ``_mark`` is a struct whose first field is ``_time``. ``id_col`` gives a total ordering, so that a heavy key's
    rows can be range-partitioned even when they share a timestamp. It also salts the rows with a null join key,
    which can never match.
    """
    valid_markers = markers.withColumn("_time", F.col("_mark._time")).dropna(
        subset=[*keys, "_time"]
    )
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    timeline_cols = {
        "_time": F.col(time_col),
        "_is_row": F.lit(True),
        "_scatter": F.when(has_null_key, F.hash(id_col)),
    }
    timeline = union_all(
        [
            df.withColumns(timeline_cols),
            valid_markers.withColumn("_is_row", F.lit(False)),
        ]
    )

    aggregates = {"_earlier": max_before("_mark")}
    if look_ahead:
        aggregates["_later"] = min_after("_mark")
    return with_running_aggregates(
        timeline, [*keys, "_scatter"], ["_time", "_is_row", id_col], aggregates, heavy
    ).filter("_is_row")
