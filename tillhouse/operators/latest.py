"""Deduplication: select the latest version of each record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import materialize, quoted
from tillhouse.operators.pruning import build_pushdown_filter

BROADCAST_KEYS_SETTING = "spark.tillhouse.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 2_000_000


def get_latest_rows(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the highest-ranked row per ``key`` by the ``precedence`` columns (nulls lowest, strings by code point).

    The result has the key, the precedence columns, and any ``aggregates`` over all rows of the key. Because
    the precedence covers every returned column, tied rows are identical and input order doesn't matter.

    Rows are partially aggregated before the shuffle, so even a heavily duplicated record shuffles only one
    row per task. If the caller selects only the keys, the optimizer reduces this to a plain ``distinct``.
    """
    latest_row = F.expr(f"max(struct({', '.join(map(quoted, precedence))})) AS _winner")
    grouped = rows.groupBy(*key).agg(
        latest_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*key, "_winner.*", *aggregates)


def get_latest_for_keys(
    keys: DataFrame,
    change_log: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``deduplicate(change_log)`` restricted to ``keys``.

    ``keys`` holds distinct ids and timestamps that ``deduplicate`` groups by. It should be cached; the count
    populates the cache.

    If the keys are few enough to broadcast, they filter the log during the scan and only matching rows are
    shuffled. Otherwise the log is deduplicated first, so that heavily duplicated records can't skew the join.
    """
    broadcast_threshold = int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    if keys.count() <= broadcast_threshold:
        pruned_log = change_log.filter(
            build_pushdown_filter(keys.select(keys.columns[0]))
        )
        return deduplicate(
            pruned_log.join(F.broadcast(keys), keys.columns, "left_semi")
        )
    return deduplicate(change_log).join(keys, keys.columns, "left_semi")


def get_latest_without_column(
    rows: DataFrame, key: str, precedence: Sequence[str], large_col: str
) -> DataFrame:
    """Return ``get_latest_rows`` for a non-null ``key``, omitting ``large_col``, a precedence column used only to break ties.

    Versions are ranked by the other columns first. The large column is read only for keys whose top versions
    tie on all columns before it in ``precedence`` and differ on those after it, compared by a 64-bit hash.
    """
    index = precedence.index(large_col)
    leading_cols = precedence[:index]
    trailing_cols = precedence[index + 1 :]
    # xxhash64 skips nulls, so include null flags to distinguish which column is null.
    trailing_hash = F.xxhash64(
        F.lit(0), *(part for name in trailing_cols for part in (F.isnull(name), name))
    )
    max_hash, max_inverted_hash = (
        F.max(F.struct(*leading_cols, value.alias("_rest")))["_rest"]
        for value in (trailing_hash, F.bitwise_not(trailing_hash))
    )
    ranked = materialize(
        get_latest_rows(
            rows,
            [key],
            [*leading_cols, *trailing_cols],
            _is_tied=max_hash != F.bitwise_not(max_inverted_hash),
        ),
        "latest",
    )
    resolved_ties = get_latest_for_keys(
        ranked.filter("_is_tied").select(key),
        rows,
        lambda df: get_latest_rows(df, [key], precedence),
    )
    return (
        ranked.filter("NOT _is_tied")
        .drop("_is_tied")
        .unionByName(resolved_ties.drop(large_col))
    )
