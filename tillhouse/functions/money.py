"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.entities import TOTAL

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = Decimal("0.01")


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null total with zero."""
    return F.coalesce(amount, F.lit(0).cast(TOTAL))


def beyond_tolerance(difference: Column) -> Column:
    """Check whether a difference exceeds the rounding tolerance. Returns false for null."""
    return F.coalesce(F.abs(difference) > F.lit(TOLERANCE), F.lit(False))


def void_if_negative(price: Column) -> Column:
    """Replace a negative price with null: it is a data entry error, and the true price can't be inferred."""
    return F.when(price >= 0, price)
