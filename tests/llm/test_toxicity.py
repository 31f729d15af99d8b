"""Tests for FTRL-Proximal and the toxicity classifier built on it. The insults are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import INSULTS, create_df, with_conflicting_columns
from tillhouse.llm.ftrl import Ftrl
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.toxicity import (
    BIAS_SLOT,
    ToxicityModel,
    drop_toxic,
    feature_slots,
    fit_toxicity,
    score_toxicity,
)


def test_ftrl_update_matches_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.6, l2=0)
    state = np.zeros((2, 3))
    optimizer.learn(state, [(np.array([0, 2]), np.array([1.0, 4.0]), 1)])
    assert state.tolist() == [[-0.5, 0, -2], [0.25, 0, 4]]
    assert optimizer.weights(state) == pytest.approx([0, 0, (2 - 0.6) / (1 + 2)])


def test_features_ignore_case_and_punctuation_but_capture_order_and_skip_grams():
    def extract_features(text):
        return set(feature_slots(text).tolist())

    assert extract_features(b"") == {BIAS_SLOT}
    assert (
        extract_features(b"You, FOOL!")
        == extract_features(b"you fool")
        != extract_features(b"fool you")
    )
    assert (
        extract_features(b"you old fool") & extract_features(b"you big fool")
    ) - extract_features(b"you fool")


def test_held_out_recall_and_precision_exceed_thresholds(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    held_out = toxicity_scores(spark, folder).filter("held_out")
    rows = held_out.join(read_table(spark, folder, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.8 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.95 * sum(row.predicted for row in rows)


def test_reloaded_model_is_sparse_and_detects_insult_at_end_of_long_text(
    spark, odd_folder, tmp_path
):
    documents, labels = (
        read_table(spark, str(odd_folder), name) for name in ("documents", "labels")
    )
    fit_toxicity(documents, labels).save(spark, str(tmp_path / "model"))
    model = ToxicityModel.load(spark, str(tmp_path / "model"))
    clean = [(1, "kind words " * 50_000), (2, None), (2, None), (None, "")]
    toxic = [(1, "kind words " * 50_000 + INSULTS[0]), (None, INSULTS[1].upper())]

    assert len(model.slots) < 100
    filtered_df = drop_toxic(
        with_conflicting_columns(create_df(spark, clean + toxic)), model
    )
    assert_same_rows(filtered_df, with_conflicting_columns(create_df(spark, clean)))


@pytest.mark.parametrize(
    ("labels", "highest"),
    [([(1, None), (None, 1)], 0.5), ([(n, 0) for n in range(30)], 0.1)],
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels, highest):
    documents = create_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)])
    model = fit_toxicity(documents, create_df(spark, labels, "doc_id long, toxic int"))
    assert (
        max(row.score for row in score_toxicity(documents, model).collect()) <= highest
    )
