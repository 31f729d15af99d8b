"""Tests for suffix automata and repeated-span detection against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tillhouse.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tillhouse.llm.suffix_automaton import build_automaton, matching_statistics


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_matching_suffix_lengths(reference, text):
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in reference)
        for end in range(1, len(text) + 1)
    ]
    assert matching_statistics(build_automaton(reference), text) == expected


def brute_force_repeats(texts, min_words):
    seen, repeated = set(), {}
    for doc_id, words in enumerate(texts):
        windows = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        if covered := {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(min_words)
        }:
            repeated[doc_id] = covered
        seen.update(windows)
    return repeated


@pytest.mark.parametrize(
    ("min_words", "shard_words", "broadcast_shards"),
    [(50, 1000, 128), (9, 7, 5), (12, 40, 0)],
)
def test_spans_cover_exactly_the_windows_seen_in_earlier_documents(
    spark, min_words, shard_words, broadcast_shards
):
    rng = random.Random(min_words)
    passages = [
        generate_words(rng, 3 * min_words, vocab_size)
        for vocab_size in (1, 2, 2, 3, 5000, 5000)
    ]
    excerpts = [
        apply_random_edits(rng, passage[rng.randrange(3 * min_words) :], 2, 3)
        for passage in rng.choices(passages, k=240)
    ]
    texts = [
        excerpts[i] + excerpts[i + 1] + excerpts[i + 2]
        for i in range(0, len(excerpts), 3)
    ]
    documents = create_df(spark, enumerate(map(" ".join, texts)))
    rows = find_repeated_spans(
        documents, min_words, shard_words, broadcast_shards
    ).collect()

    covered = {
        row.doc_id: {pos for span in row.spans for pos in range(*span)} for row in rows
    }
    assert covered == brute_force_repeats(texts, min_words)
    assert all(
        span.end < next_span.start
        for row in rows
        for span, next_span in zip(row.spans, row.spans[1:])
    )


@pytest.mark.parametrize("openings", [[(0, 50), (1, 50)], [(0, 49), (0, 50), (1, 50)]])
def test_periodic_text_does_not_materialize_a_row_per_window(
    spark, stored_rows, openings
):
    periodic_words = ["tick", "tock"] * 400
    texts = [
        [f"a{n}", *periodic_words[start : start + length], f"z{n}"]
        for n, (start, length) in enumerate(openings)
    ]
    texts += [[f"own{n}", *periodic_words[n:]] for n in range(20)]
    rows = find_repeated_spans(
        create_df(spark, enumerate(map(" ".join, texts)))
    ).collect()

    assert {
        row.doc_id: {pos for span in row.spans for pos in range(*span)} for row in rows
    } == brute_force_repeats(texts, 50)
    assert max(stored_rows) <= 5 * len(texts)


def test_removes_repeated_spans_and_preserves_other_text_and_columns(spark):
    cases = [
        (1, "a b c  a b c", "a b c  a b c", 0),
        (1, "same id a b c", "same id a b c", 0),
        (2, " é\n\na\tb c y\n", " é\n\ny\n", 3),
        (2, " é\n\na\tb c y\n", " é\n\ny\n", 3),
        (3, "x  a b c\n", "x", 3),
        (4, " b c a", "", 3),
        (5, "A b c", "A b c", 0),
        (6, None, None, 0),
        (None, "a b c", "a b c", 0),
    ]
    documents = with_conflicting_columns(create_df(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text, *["extra"] * len(CONFLICTING_COLUMN_NAMES), n_removed)
        for doc_id, _, text, n_removed in cases
    ]
    assert_same_rows(remove_repeated_spans(documents, min_words=3), expected)
