"""Bitmap pre-filtering for selective joins, so that only the candidate rows of a large table are shuffled.

The lookup side's join keys are recorded in a fixed-size bitmap, which is always safe to broadcast. A row whose bit
is unset has no match. A saturated bitmap only adds false positives to the join input; it never changes the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import forget_partitioning, lookup_join

# Number of 64-bit slots per bitmap (4 MB). Prime, so that ids with a regular stride spread across all slots.
BITMAP_SLOTS = 524_287


def split_by_presence(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` may be in ``lookup`` and rows whose key is definitely absent."""
    with_bitmap = df.join(
        F.broadcast(_build_bitmap(lookup, key)), _slot(key) == F.col("_slot"), "left"
    )
    is_bit_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(key)) != 0
    return with_bitmap.filter(is_bit_set).select(df.columns), with_bitmap.filter(
        ~is_bit_set
    ).select(df.columns)


def bitmap_filtered_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, semi, anti or left join, shuffling only ``df`` rows whose first join key may be in ``lookup``.

    ``lookup`` is read twice, so it should be materialised. Skewed partitions are split.
    """
    candidates, unmatched = split_by_presence(df, lookup, on[0])
    joined = forget_partitioning(lookup_join(candidates, lookup, on, how))
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def collect_bitmap(df: DataFrame, key: str) -> np.ndarray:
    """Collect the bitmap of ``key`` into a NumPy array, for use with ``may_contain`` inside tasks."""
    slots = _build_bitmap(df, key).toArrow()
    bitmap = np.zeros(BITMAP_SLOTS, np.int64)
    bitmap[slots["_slot"].to_numpy()] = slots["_bits"].to_numpy()
    return bitmap


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return whether the bit for each of the signed 64-bit ``keys`` is set."""
    return ((bitmap[(keys >> 6) % BITMAP_SLOTS] >> (keys & 63)) & 1).astype(bool)


def _build_bitmap(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(_slot(key).alias("_slot")).agg(
        F.bit_or(_bit_mask(key)).alias("_bits")
    )


def _slot(key: str) -> Column:
    return F.pmod(F.shiftright(_key_as_long(key), 6), F.lit(BITMAP_SLOTS))


def _bit_mask(key: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), _key_as_long(key).bitwiseAND(63).cast("int")
    )


def _key_as_long(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(0))
