"""Named row-level data quality rules, which either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

RuleCounts = dict[str, dict[str, int]]
ZERO_COUNTS = {"passed": 0, "failed": 0}


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that every row should meet. A null result counts as a violation."""

    name: str
    condition: str
    on_violation: Literal["drop", "warn"] = "warn"

    def is_met(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(False))


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true when the row passes every drop rule."""
    return reduce(
        and_,
        (rule.is_met() for rule in rules if rule.on_violation == "drop"),
        F.lit(True),
    )


def get_drop_rule_columns(rules: Sequence[Rule], columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` whose name appears in the condition of a drop rule."""
    return [
        name
        for name in columns
        if any(name in rule.condition for rule in rules if rule.on_violation == "drop")
    ]


def apply_drop_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every drop rule. Each condition is a separate filter to allow predicate pushdown."""
    for rule in rules:
        if rule.on_violation == "drop":
            rows = rows.filter(rule.condition)
    return rows


def count_outcomes(rows: DataFrame, rules: Sequence[Rule]) -> RuleCounts:
    """Count the passed and failed rows for each rule independently, in a single pass."""
    return _to_rule_counts(
        rows.agg(*_rule_count_aggregates(rules)).first().asDict(), rules, {}
    )


class CheckedRows:
    """Validated rows to write to a table. Writing ``kept`` also collects per-rule counts through an ``Observation``."""

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]):
        self._rules = rules
        self._observation = Observation()
        self.kept = (
            apply_drop_rules(
                rows.observe(self._observation, *_rule_count_aggregates(rules)), rules
            )
            if rules
            else rows
        )

    def counts(self, earlier: RuleCounts | None = None) -> RuleCounts:
        """Return passed and failed counts per rule, added to any ``earlier`` counts. Call this after writing ``kept``."""
        return (
            _to_rule_counts(self._observation.get, self._rules, earlier or {})
            if self._rules
            else {}
        )


def _rule_count_aggregates(rules: Sequence[Rule]) -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        *(F.count_if(F.expr(rule.condition)).alias(rule.name) for rule in rules),
    ]


def _to_rule_counts(
    metrics: Mapping[str, int], rules: Sequence[Rule], earlier: RuleCounts
) -> RuleCounts:
    counts = {}
    for rule in rules:
        previous_counts = earlier.get(rule.name, ZERO_COUNTS)
        passed = metrics[rule.name]
        counts[rule.name] = {
            "passed": previous_counts["passed"] + passed,
            "failed": previous_counts["failed"] + metrics["_rows"] - passed,
        }
    return counts
