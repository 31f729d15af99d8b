"""Referential integrity checks: drop orphaned child rows or label them with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join

NULL_KEY = "null_key"
UNKNOWN_PARENT = "unknown_parent"
PARENT_DROPPED = "parent_dropped"


def drop_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose ``key`` exists in ``parents``.

    Duplicate parent keys never duplicate a child row, but they are shuffled to a single task, so pass distinct keys.
    """
    return lookup_join(children, parents.select(key), key, "left_semi").to(
        children.schema
    )


def with_orphan_reason(
    children: DataFrame, parents: DataFrame, key: str, reason_col: str
) -> DataFrame:
    """Add ``reason_col`` with the reason a child row is orphaned, or null if it has a valid parent.

    ``parents`` has one row for every ``key`` ever ingested, with an ``is_kept`` flag. This distinguishes
    a parent that was dropped from one that the source never sent.
    """
    orphan_reason = (
        F.when(F.col(key).isNull(), NULL_KEY)
        .when(F.col("is_kept").isNull(), UNKNOWN_PARENT)
        .when(~F.col("is_kept"), PARENT_DROPPED)
    )
    joined = lookup_join(children, parents.select(key, "is_kept"), key, "left")
    return joined.select(*children.columns, orphan_reason.alias(reason_col))
