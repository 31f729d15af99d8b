"""Change data capture (CDC): row-level change sets between two states of a keyed table.

A change set has the table's columns plus ``change_type``. An update produces two rows, the post-image (``update``)
and the pre-image (``superseded``), so that downstream aggregates can retract the old values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
SUPERSEDED = "superseded"


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the change set from ``old_df`` to ``new_df``. Keys must be unique; value comparison is null-safe."""
    joined_df = _join_old_and_new(old_df, new_df, key_cols, "full")
    return _to_change_set(joined_df.filter(~F.col("_old").eqNullSafe(F.col("_new"))))


def upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    precedence_cols: Sequence[str],
) -> DataFrame:
    """Return the change set that inserts new keys and updates existing ones only if the source has higher precedence."""

    def precedence_key(side: str) -> Column:
        return F.struct(*(F.col(side)[name].alias(name) for name in precedence_cols))

    joined_df = _join_old_and_new(target_df, source_df, key_cols, "right")
    return _to_change_set(
        joined_df.filter(
            F.col("_old").isNull() | (precedence_key("_new") > precedence_key("_old"))
        )
    )


def change_sign() -> Column:
    """Return +1 for insert and update rows, and -1 for delete and superseded rows."""
    return F.when(F.col(CHANGE_TYPE).isin(INSERT, UPDATE), 1).otherwise(-1)


def _join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    row_struct = F.struct(*old_df.columns)
    return old_df.select(*key_cols, row_struct.alias("_old")).join(
        new_df.select(*key_cols, row_struct.alias("_new")), list(key_cols), how
    )


def _to_change_set(joined_df: DataFrame) -> DataFrame:
    old, new = F.col("_old"), F.col("_new")
    post_image = F.struct(
        F.when(old.isNull(), INSERT).otherwise(UPDATE).alias(CHANGE_TYPE),
        new.alias("_row"),
    )
    pre_image = F.struct(
        F.when(new.isNull(), DELETE).otherwise(SUPERSEDED).alias(CHANGE_TYPE),
        old.alias("_row"),
    )
    images = joined_df.select(F.inline(F.array(post_image, pre_image))).filter(
        F.col("_row").isNotNull()
    )
    return images.select("_row.*", CHANGE_TYPE)
