"""Tests for lattice marginals, checked against brute-force enumeration of segmentations, and document scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df
from tillhouse.llm.language_model import END_TOKEN, SubwordModel, score_documents
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.llm.queries import read_table

MODEL = SubwordModel.from_scores(
    {b"a": -1, b"b": -2, b"ab": -1.5, b" a": -2, b"bab": -3, "é".encode(): -2, b"z": -9}
)


def enumerate_segmentations(string):
    """Yield the probability and piece IDs of every segmentation of ``string``."""
    if not string:
        yield 1.0, []
    for piece_id, piece in enumerate(MODEL.pieces):
        if string.startswith(piece):
            for probability, suffix_ids in enumerate_segmentations(
                string[len(piece) :]
            ):
                yield probability * math.exp(MODEL.log_probabilities[piece_id]), [
                    piece_id,
                    *suffix_ids,
                ]


def marginal_probability(string):
    return sum(probability for probability, _ in enumerate_segmentations(string))


def test_forward_backward_matches_brute_force():
    rng = random.Random(1)
    strings = [
        "".join(rng.choices("aab é\0", k=rng.randint(1, 9))).encode() for _ in range(60)
    ]
    lattice = Lattice(PieceTrie(MODEL.pieces), strings)
    expected_counts = np.zeros(len(MODEL.pieces))
    for frequency, string in enumerate(strings):
        marginal = marginal_probability(string)
        for probability, piece_ids in enumerate_segmentations(string):
            for piece_id, count in Counter(piece_ids).items():
                expected_counts[piece_id] += frequency * count * probability / marginal

    assert lattice.log_marginals(MODEL.log_probabilities) == pytest.approx(
        [math.log(marginal_probability(s)) for s in strings]
    )
    assert lattice.expected_counts(
        MODEL.log_probabilities, np.arange(len(strings))
    ) == pytest.approx(expected_counts)


def test_very_long_word_does_not_underflow():
    (score,) = Lattice(PieceTrie(MODEL.pieces), [b"z" * 70_000]).log_marginals(
        MODEL.log_probabilities
    )
    assert score == pytest.approx(70_000 * math.log(marginal_probability(b"z")))


@pytest.mark.parametrize("broadcast_words", [0, 2, 100])
def test_score_equals_document_log_marginal_for_any_broadcast_size(
    spark, broadcast_words
):
    normalized_texts = {
        "AB\tbab ab": " ab bab ab",
        "é Éa ab": " é Éa ab",
        "": "",
        None: "",
    }
    scores = score_documents(
        create_df(spark, enumerate(normalized_texts)),
        MODEL,
        em_steps=0,
        broadcast_words=broadcast_words,
    )
    expected = [
        math.log10(marginal_probability(text.encode() + END_TOKEN))
        for text in normalized_texts.values()
    ]
    assert [row.score for row in scores.orderBy("doc_id").collect()] == pytest.approx(
        expected
    )


def test_em_adaptation_improves_held_out_scores_without_leakage(spark, sample_data):
    documents = read_table(spark, str(sample_data / "sf0.001"), "documents")
    model = SubwordModel.from_sentencepiece()
    is_held_out = F.col("doc_id") % 5 == 0

    def sum_scores(df, em_steps):
        scores = score_documents(df, model, is_held_out, em_steps)
        return scores.filter("doc_id % 10 = 0").agg(F.sum("score")).first()[0]

    adapted_score = sum_scores(documents, 2)
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    assert sum_scores(documents, 0) < 1.2 * adapted_score
    assert sum_scores(documents.filter("doc_id % 10 != 5"), 2) == pytest.approx(
        adapted_score, rel=1e-9
    )
