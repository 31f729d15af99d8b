"""Mergeable, bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashing first to support all types and empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), LOG2_REGISTERS
    )
