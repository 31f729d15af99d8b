"""Tests for the generic operators against small worked examples and brute-force implementations."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import at, create_df
from tillhouse.operators import history
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.changes import diff_snapshots, upsert_changes
from tillhouse.operators.components import connected_components
from tillhouse.operators.integrity import drop_orphans, with_orphan_reason
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.rules import CheckedRows, Rule, count_outcomes
from tillhouse.operators.running import (
    count_before,
    max_before,
    min_after,
    min_before,
    with_running_aggregates,
)
from tillhouse.operators.temporal_joins import as_of_join, nearest_join

RULES = [Rule("has_id", "id IS NOT NULL", "drop"), Rule("positive", "amount > 0")]


@pytest.fixture(params=[frozenset(), frozenset({1, None})], ids=["plain", "sliced"])
def heavy(request):
    """Return the keys to treat as skewed. Skew handling must never change a result."""
    return request.param


def test_get_latest_rows_ranks_nulls_lowest_and_strings_by_code_point(spark):
    rows = [
        (1, None, "z"),
        (1, 1, None),
        (1, 1, "a"),
        (1, 1, "Z"),
        (2, 5, "～"),
        (2, 5, "😀"),
        (3, None, None),
    ]
    latest_df = get_latest_rows(
        create_df(spark, "id int, load int, text string", rows),
        ["id"],
        ["load", "text"],
        rows=F.count("*"),
    )
    assert_same_rows(latest_df, [(1, 1, "a", 4), (2, 5, "😀", 2), (3, None, None, 1)])


def test_running_aggregates_match_brute_force(spark, heavy):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 2, 3, None]), index, rng.choice([None, *range(99)]))
        for index in range(300)
    ]
    aggregates = {
        "n": count_before(),
        "low": min_before("value"),
        "high": max_before("value"),
        "next": min_after("value"),
    }
    actual = with_running_aggregates(
        create_df(spark, "key int, place int, value int", rows),
        ["key"],
        ["place"],
        aggregates,
        heavy,
    )

    def compute_expected_row(key, index, value):
        preceding, following = (
            [row[2] for row in frame if row[0] == key]
            for frame in (rows[:index], rows[index + 1 :])
        )
        non_null_preceding, non_null_following = (
            [value for value in values if value is not None]
            for values in (preceding, following)
        )
        extremes = (
            min(non_null_preceding, default=None),
            max(non_null_preceding, default=None),
            min(non_null_following, default=None),
        )
        return key, index, value, len(preceding), *extremes

    assert_same_rows(actual, [compute_expected_row(*row) for row in rows])


def test_history_orders_late_arriving_changes_and_deduplicates_versions(spark, heavy):
    changes = [
        (1, 1, 1, "a"),
        (1, 3, 1, "c"),
        (1, 2, 2, "b"),
        (1, 3, 2, None),
        (1, None, 3, "x"),
        (None, 1, 1, "x"),
    ]
    change_log = create_df(spark, "key int, seq int, load int, value string", changes)
    versions = history.with_end_times(
        history.distinct_versions(change_log, "key", "seq", ["load", "value"]),
        "key",
        heavy,
    )
    assert_same_rows(
        versions.select("value", "start_at", "end_at"),
        [("a", 1, 2), ("b", 2, 3), (None, 3, None)],
    )
    assert_same_rows(history.current_versions(versions).select("start_at"), [(3,)])
    assert_same_rows(
        history.versions_as_of(versions, F.lit(2)).select("value"), [("b",)]
    )


@pytest.mark.parametrize(
    ("skip_unknown", "expected"),
    [(False, [("b", "a")]), (True, [("a", "b"), ("b", "a")])],
)
def test_change_across_null_is_detected_only_with_skip_unknown(
    spark, skip_unknown, expected
):
    rows = [(1, start, value) for start, value in enumerate(["a", None, "b", "b", "a"])]
    versions = create_df(spark, "key int, start_at int, value string", rows)
    changes = history.attribute_changes(
        versions, "key", "value", skip_unknown=skip_unknown
    )
    assert_same_rows(changes.select("value", "successor.value"), expected)


def test_only_consecutive_unchanged_versions_are_collapsed(spark, heavy):
    rows = [
        (1, start, value, f"note {start}")
        for start, value in enumerate(["a", "a", None, None, "a", None])
    ]
    versions = create_df(
        spark,
        "key int, start_at int, value string, note string",
        [*rows, (2, 9, None, None)],
    )
    assert_same_rows(
        history.collapse_unchanged_versions(
            versions, "key", ["value"], ["note"], heavy
        ),
        [
            (1, 0, 2, "a", "note 1", 2),
            (1, 2, 4, None, "note 3", 2),
            (1, 4, 5, "a", "note 4", 1),
            (1, 5, None, None, "note 5", 1),
            (2, 9, None, None, None, 1),
        ],
    )


@pytest.mark.parametrize("backdate", [False, True])
def test_as_of_join_matches_version_valid_at_fact_time(spark, heavy, backdate):
    versions = create_df(
        spark,
        "key int, start_at int, value string",
        [(1, 10, "a"), (1, 20, None), (None, 0, "x")],
    )
    facts = [
        (1, 1, 5),
        (2, 1, 10),
        (3, 1, 19),
        (4, 1, 20),
        (5, 1, None),
        (6, 2, 15),
        (7, None, 15),
    ]
    joined = as_of_join(
        create_df(spark, "id int, key int, time int", facts),
        versions,
        key="key",
        fact_time="time",
        fact_id="id",
        attributes=["value"],
        backdate_first_version=backdate,
        heavy=heavy,
    )
    early_fact = (1, 10, "a") if backdate else (1, None, None)
    unmatched = [(fact_id, None, None) for fact_id in (5, 6, 7)]
    assert_same_rows(
        joined.drop("key", "time"),
        [early_fact, (2, 10, "a"), (3, 10, "a"), (4, 20, None), *unmatched],
    )


def test_nearest_join_matches_brute_force(spark, heavy):
    rng = random.Random(0)
    tolerance = timedelta(hours=2)
    times = [None, *(at(1, hour) for hour in range(80))]
    events, candidates = (
        [(n, rng.choice([1, 2, None]), rng.choice(times)) for n in range(90)]
        for _ in range(2)
    )
    actual = nearest_join(
        create_df(spark, "event int, key int, time timestamp_ntz", events),
        create_df(spark, "candidate int, key int, offered timestamp_ntz", candidates),
        keys=["key"],
        event_time="time",
        event_id="event",
        candidate_time="offered",
        candidate_id="candidate",
        tolerance=tolerance,
        heavy=heavy,
    )

    def find_nearest(key, event_time):
        matches = [
            (n, ts)
            for n, candidate_key, ts in candidates
            if key and event_time and ts and candidate_key == key
        ]
        distances = [(abs(ts - event_time), n, ts) for n, ts in matches]
        return min(
            (entry for entry in distances if entry[0] <= tolerance), default=(None,) * 3
        )[1:]

    assert_same_rows(
        actual,
        [
            (event_id, key, time, *find_nearest(key, time))
            for event_id, key, time in events
        ],
    )


def test_child_rows_are_kept_once_or_assigned_orphan_reason(spark):
    children = create_df(
        spark, "id int, parent int", [(1, 10), (2, 20), (3, 30), (4, None)]
    )
    source_parents = create_df(
        spark, "parent int, is_kept boolean", [(10, True), (20, False), (None, True)]
    )
    valid_parents = create_df(spark, "parent int", [(10,), (10,), (None,)])
    assert_same_rows(drop_orphans(children, valid_parents, "parent"), [(1, 10)])
    assert_same_rows(
        with_orphan_reason(children, source_parents, "parent", "why").drop("parent"),
        [(1, None), (2, "parent_dropped"), (3, "unknown_parent"), (4, "null_key")],
    )


def test_change_sets_include_update_preimage_and_postimage(spark):
    old = create_df(spark, "id int, value int", [(1, None), (2, 5), (3, 5), (4, 5)])
    new = create_df(spark, "id int, value int", [(1, None), (2, None), (3, 6), (5, 5)])
    upserts = [(3, 6, "update"), (3, 5, "superseded"), (5, 5, "insert")]
    diff_only_changes = [(2, None, "update"), (2, 5, "superseded"), (4, 5, "delete")]
    assert_same_rows(diff_snapshots(old, new, ["id"]), upserts + diff_only_changes)
    assert_same_rows(upsert_changes(old, new, ["id"], ["value"]), upserts)


def test_rules_are_counted_independently_and_only_drop_rules_filter_rows(spark):
    df = create_df(
        spark, "id int, amount int", [(1, 1), (2, -1), (3, None), (None, -1)]
    )
    assert count_outcomes(df, RULES) == {
        "has_id": {"passed": 3, "failed": 1},
        "positive": {"passed": 1, "failed": 3},
    }

    checked = CheckedRows(df, RULES)
    assert_same_rows(checked.kept, [(1, 1), (2, -1), (3, None)])
    counts = checked.counts(earlier={"has_id": {"passed": 10, "failed": 20}})
    assert counts == {
        "has_id": {"passed": 13, "failed": 21},
        "positive": {"passed": 1, "failed": 3},
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, node) for node in range(1000, 1100)),
        (2000, 2001),
        (3000, 3000),
    ]
    members = {}
    for node, component in connected_components(
        create_df(spark, "a long, b long", edges), "a", "b"
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(200)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_date_spine_has_no_gaps_and_is_empty_for_all_null_input(spark):
    timestamps = create_df(
        spark, "time timestamp_ntz", [(at(0, 23),), (None,), (at(2),)]
    )
    expected = [(date(2026, 2, 28),), (date(2026, 3, 1),), (date(2026, 3, 2),)]
    assert_same_rows(build_date_spine(timestamps, F.col("time")), expected)
    assert build_date_spine(timestamps.filter("time IS NULL"), F.col("time")).isEmpty()
