"""Tests that the prefix-filtered join matches a brute-force comparison of every window at every position."""

from __future__ import annotations

import math
import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(words, items, window_words, shingle_words, containment):
    hit_positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        window_len = min(window_words, len(item))
        shingle_len = min(shingle_words, window_len)
        offsets = range(window_len - shingle_len + 1)
        for item_start in range(len(item) - window_len + 1):
            for doc_start in range(len(words) - window_len + 1):
                overlap = sum(
                    words[doc_start + i :][:shingle_len]
                    == item[item_start + i :][:shingle_len]
                    for i in offsets
                )
                if overlap >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_len))
                    item_ids.add(str(item_id))
    return hit_positions, sorted(item_ids)


@pytest.mark.parametrize("settings", [(10, 4, 1.0), (8, 2, 0.5)])
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(3)
    items = [
        generate_words(rng, size, vocabulary=9)
        for size in (2, 3, 5, 9, 10, 11, 14, 14, 20, 20, 25)
    ]
    excerpts = [
        apply_random_edits(rng, item[rng.randrange(3) :], 2, vocabulary=9)
        for item in rng.choices(items, k=120)
    ]
    texts = [
        generate_words(rng, rng.randrange(8), 9)
        + excerpt
        + generate_words(rng, rng.randrange(3), 9)
        for excerpt in excerpts
    ]
    documents = create_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    rows = find_contamination(documents, benchmark, *settings).collect()

    assert len(rows) == len(texts) and 20 < sum(row.n_hit > 0 for row in rows) < len(
        texts
    )
    for row in rows:
        hit_positions = {position for span in row.spans for position in range(*span)}
        assert (hit_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items, *settings
        ) and row.n_hit == len(hit_positions)


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    clean_rows = [
        (1, "What is the answer"),
        (None, "clean"),
        (2, None),
        (3, "x"),
        (3, "x"),
    ]
    documents = with_conflicting_columns(
        create_df(spark, [*clean_rows, (1, "So: WHAT is-it?"), (None, "what is it")])
    )
    decontaminated_df = drop_contaminated(
        documents, create_df(spark, [(1, "What is it")], BENCHMARK_SCHEMA)
    )
    assert decontaminated_df.columns == documents.columns
    assert_same_rows(
        decontaminated_df, with_conflicting_columns(create_df(spark, clean_rows))
    )
