"""Tests that the pigeonhole similarity join finds the same groups as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tillhouse.llm import jaccard_links
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from tillhouse.llm.segment_index import SegmentIndex
from tillhouse.llm.segments import SegmentScheme


def brute_force_similarity_groups(texts, shingle_words, threshold, count_links=False):
    def get_shingles(text):
        return {
            tuple(text[i : i + shingle_words])
            for i in range(max(len(text) - shingle_words + 1, 1))
        } - {()}

    sets = list(map(get_shingles, texts))
    component_ids, link_counts = list(range(len(texts))), Counter()
    for left, right in combinations(range(len(texts)), 2):
        if sets[left] and len(sets[left] & sets[right]) >= Fraction(
            str(threshold)
        ) * len(sets[left] | sets[right]):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
            link_counts.update((left, right))
    rows = [
        (doc_id, len(sets[doc_id]), label, component_ids.count(label))
        for doc_id, label in enumerate(component_ids)
    ]
    return [(*row, link_counts[row[0]]) for row in rows] if count_links else rows


def generate_near_duplicate_clusters(rng):
    """Generate star- and chain-shaped clusters with similarities above and below the thresholds, plus short texts."""
    texts = [generate_words(rng, rng.randrange(9), vocabulary=3) for _ in range(60)]
    for size in (12, 30, 45, 70, 100, 160):
        base = mutated = generate_words(rng, size)
        for _ in range(20):
            mutated = apply_random_edits(rng, mutated, 1 + size // 40)
            texts += [
                mutated,
                apply_random_edits(rng, base, rng.randrange(2 + size // 12)),
            ]
        texts += [base[: size * percent // 100] for percent in (60, 78, 86)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("shingle_words", "threshold", "tile_shingles"),
    [(5, 0.8, 9999), (4, 0.85, 500), (1, 0.6, 9999)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, shingle_words, threshold, tile_shingles
):
    monkeypatch.setattr(jaccard_links, "TILE_SHINGLES", tile_shingles)
    texts = generate_near_duplicate_clusters(random.Random(shingle_words))
    groups = find_similarity_groups(
        create_df(spark, enumerate(map(" ".join, texts))), shingle_words, threshold
    )
    assert_same_rows(
        groups, brute_force_similarity_groups(texts, shingle_words, threshold)
    )


@pytest.mark.parametrize(
    ("shingle_words", "threshold", "tile_shingles"), [(5, 0.8, 500), (1, 0.6, 9999)]
)
def test_link_counts_match_brute_force(
    spark, monkeypatch, shingle_words, threshold, tile_shingles
):
    monkeypatch.setattr(jaccard_links, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(shingle_words)
    texts = generate_near_duplicate_clusters(rng)
    texts += rng.choices(texts, k=150)
    documents = create_df(spark, enumerate(map(" ".join, texts)))
    groups = find_similarity_groups(
        documents, shingle_words, threshold, count_links=True
    )
    assert_same_rows(
        groups,
        brute_force_similarity_groups(
            texts, shingle_words, threshold, count_links=True
        ),
    )


def test_link_counts_include_duplicate_rows_and_null_ids_but_not_blank_texts(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "A  b"), (2, None), (3, ""), (3, "")]
    groups = find_similarity_groups(
        with_conflicting_columns(create_df(spark, rows)), count_links=True
    )
    assert_same_rows(
        groups.select("doc_id", "n_links"),
        [(1, 2), (1, 2), (None, 2), (2, 0), (3, 0), (3, 0)],
    )
    assert find_similarity_groups(create_df(spark, []), count_links=True).isEmpty()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_similar_pairs_share_band_and_satisfy_pigeonhole_bound(threshold):
    rng = random.Random(5)
    scheme = SegmentScheme.of(1, threshold)
    n_checked = 0
    for _ in range(600):
        words = generate_words(rng, rng.randrange(1, 120))
        texts = words, apply_random_edits(rng, words, rng.randrange(20))
        left, right = (scheme.shingles(" ".join(text).encode()) for text in texts)
        if len(np.setxor1d(left, right)) > scheme.most_differences(
            len(left), len(right)
        ):
            continue
        band = scheme.bands(min(len(left), len(right)))[-1]
        subset_sigs = [
            scheme.subset_signatures(shingles, band) for shingles in (left, right)
        ]
        (segments, left_sigs), (_, right_sigs) = (
            scheme.deletion_signatures(shingles, band) for shingles in (left, right)
        )
        n_mismatches = (
            np.sum(subset_sigs[0] != subset_sigs[1])
            + len(subset_sigs[0])
            - len(set(segments[np.isin(left_sigs, right_sigs)]))
        )
        assert band in scheme.bands(max(len(left), len(right)))
        assert all(
            n_mismatches
            < scheme.chances_needed(len(shingles), band)
            <= len(subset_sigs[0])
            for shingles in (left, right)
        )
        n_checked += 1
    assert n_checked > 20


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(5, 0.8), (4, 0.85), (1, 0.6), (2, 1.0)]
)
def test_segment_index_matches_brute_force(shingle_words, threshold):
    scheme = SegmentScheme.of(shingle_words, threshold)
    arrays = [
        scheme.shingles(" ".join(text).encode())
        for text in generate_near_duplicate_clusters(random.Random(9))
        if text
    ]
    index = SegmentIndex(scheme, arrays)
    sets = [set(shingles.tolist()) for shingles in arrays]
    for shingles, query in zip(arrays, sets):
        is_match = [
            Fraction(len(query & candidate), len(query | candidate))
            >= Fraction(str(threshold))
            for candidate in sets
        ]
        assert index.partners(shingles).tolist() == np.flatnonzero(is_match).tolist()


def test_short_text_does_not_collide_with_longer_shingle():
    scheme = SegmentScheme.of(4, 0.85)
    assert scheme.shingles(b"a b c") != scheme.shingles(b"a b b c")


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(1), 80))
    expected_rows = [
        (2, text),
        (2, "another text"),
        (7, None),
        (8, ""),
        (8, ""),
        (None, "no id"),
    ]
    duplicate_rows = [
        (2, text),
        (5, text.upper() + " more"),
        (None, text),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(
        create_df(spark, expected_rows + duplicate_rows)
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert_same_rows(
        deduped_df, with_conflicting_columns(create_df(spark, expected_rows))
    )
