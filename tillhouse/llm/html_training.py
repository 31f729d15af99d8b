"""Train the ``html_extraction`` block classifier on pages labelled with their main text.

Executors parse the pages, and Spark aggregates content and boilerplate block counts per feature combination. Rounding
link density to whole percentages limits this to 103,424 combinations regardless of the number of pages, and these
counts are sufficient statistics for logistic regression.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import parse_blocks
from tillhouse.llm.html_extraction import (
    BlockFeatures,
    BlockModel,
    extract_block_features,
)
from tillhouse.llm.tasks import Rows, map_rows

_MOST_NEWTON_STEPS, _SMALLEST_STEP = 100, 1e-7


def fit_block_model(
    pages: DataFrame, prior: BlockModel = BlockModel(), prior_strength: float = 0.1
) -> BlockModel:
    """Fit the classifier weights on all ``pages``, using their ``html`` and expected ``text`` (one block per line).

    An L2 penalty of ``prior_strength`` regularises the weights towards ``prior``, so a feature absent from the
    training data keeps its prior weight. Edge weights are copied unchanged.

    Pages with null HTML or text are ignored; empty text labels all blocks as boilerplate. Pages are neither
    deduplicated nor truncated, and other columns are ignored. If there are no blocks, the result equals ``prior``.
    """
    if prior_strength <= 0:
        raise ValueError("prior_strength must be positive.")
    counts = _count_blocks_by_features(pages).toArrow()
    features = np.column_stack(
        [counts[name].to_numpy() for name in BlockFeatures._fields]
    )
    block_counts, content_counts = (
        counts[name].to_numpy() for name in ("blocks", "content")
    )
    weights = _fit_logistic_regression(
        features,
        block_counts,
        content_counts,
        np.array(prior.weights, float),
        prior_strength,
    )
    return replace(prior, **dict(zip(BlockFeatures._fields, weights.tolist())))


def _count_blocks_by_features(pages: DataFrame) -> DataFrame:
    """Count total ``blocks`` and ``content`` blocks for each feature combination."""

    def label_partition(rows: Rows) -> Rows:
        for html, text in rows:
            content_lines = {
                " ".join(line.split())
                for line in text.decode(errors="replace").split("\n")
            }
            blocks, elements = parse_blocks(html.decode(errors="replace"))
            for block, features in zip(
                blocks, extract_block_features(blocks, elements)
            ):
                yield *map(float, features), block.text in content_lines

    valid_pages = pages.select(
        *(F.col(name).cast("string").cast("binary") for name in ("html", "text"))
    ).dropna()
    schema = ", ".join(f"{name} double" for name in BlockFeatures._fields)
    labelled = map_rows(valid_pages, label_partition, f"{schema}, is_content boolean")
    by_features = labelled.withColumn("link_share", F.round("link_share", 2)).groupBy(
        *BlockFeatures._fields
    )
    return by_features.agg(
        F.count("*").alias("blocks"), F.count_if("is_content").alias("content")
    )


def _fit_logistic_regression(
    features: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the L2-regularised loss by Newton's method with step halving, starting from ``prior``."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            trials @ np.logaddexp(0, log_odds)
            - successes @ log_odds
            + l2_penalty / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior
    for _ in range(_MOST_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (trials * probs - successes) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (trials * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= _SMALLEST_STEP
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        if np.abs(step).max() < _SMALLEST_STEP:
            break
        weights = weights - step
    return weights
