"""Predicate pushdown filters that prune a scan to a small batch of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import quoted

_MAX_PUSHDOWN_VALUES = 500


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a filter that matches at least the ids or strings in ``keys``, whose only column names the filter column.

    The filter is pushed down to Parquet, which skips pages that can't match. Small sets become individual equality
    predicates, because a pushed-down ``IN`` would only be checked by its range. Larger sets use only the min/max range.
    """
    (column,) = keys.columns
    distinct_values = [
        row[0]
        for row in keys.dropna().distinct().limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    ]
    if len(distinct_values) > _MAX_PUSHDOWN_VALUES:
        return F.col(column).between(*keys.select(F.min(column), F.max(column)).first())
    return F.expr(
        _build_balanced_or(
            [
                f"{quoted(column)} = {_to_sql_literal(value)}"
                for value in distinct_values
            ]
        )
    )


def _to_sql_literal(value: int | str) -> str:
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
    )


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine ``conditions`` into a balanced OR tree; a chain of hundreds would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:middle])} OR {_build_balanced_or(conditions[middle:])})"
