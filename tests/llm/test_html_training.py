"""Tests that train the block classifier on synthetic pages and evaluate it on held-out pages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_words
from tests.made_up import create_df
from tillhouse.llm.html_extraction import (
    BlockModel,
    extract_main_text,
    extract_page_text,
)
from tillhouse.llm.html_training import fit_block_model

TRAINING_SCHEMA = "html string, text string"


def generate_link_heavy_page(rng):
    """Return the HTML and expected text of a link-heavy article that the default weights misclassify as a menu."""
    title, *links = (
        " ".join(generate_words(rng, rng.randint(2, 5)))
        for _ in range(rng.randint(6, 12))
    )
    introduction, boilerplate = (
        " ".join(generate_words(rng, size)) + "." for size in (30, 12)
    )
    items = "".join(f"<li><a href='/read'>{link}</a>" for link in links)
    article = f"<article><h1>{title}</h1><p>{introduction}<ul>{items}</ul></article>"
    return (
        f"<div><a href='/'>Home</a></div>{article}<div>{boilerplate}</div>",
        "\n".join([title, introduction, *links]),
    )


def test_fitted_model_extracts_held_out_pages_that_default_model_truncates(spark):
    rng = random.Random(1)
    training, held_out = (
        [generate_link_heavy_page(rng) for _ in range(30)] for _ in range(2)
    )
    model = fit_block_model(create_df(spark, TRAINING_SCHEMA, training))
    assert not any(extract_page_text(html) == text for html, text in held_out)
    pages = create_df(spark, TRAINING_SCHEMA, held_out).withColumns(
        {"page_id": F.lit(1), "url": F.col("text")}
    )
    assert [
        row.text == row.url for row in extract_main_text(pages, model).collect()
    ] == [True] * 30
    assert (
        model.in_furniture == BlockModel().in_furniture
    ), "no page has furniture, so its weight must stay"


def test_fit_is_unaffected_by_nulls_extra_columns_and_partitioning(spark):
    pages = [generate_link_heavy_page(random.Random(seed)) for seed in (1, 1, 2)] + [
        ("<p>Nothing but a notice." * 5000, "")
    ]
    edge_case_df = create_df(
        spark,
        TRAINING_SCHEMA,
        [*pages, (None, "text"), ("<p>Unlabelled.", None), ("", "")],
    ).repartition(5)
    edge_case_df = edge_case_df.withColumns(
        dict.fromkeys(["bias", "blocks", "is_content"], F.lit("clash"))
    )
    assert fit_block_model(edge_case_df).weights == pytest.approx(
        fit_block_model(create_df(spark, TRAINING_SCHEMA, pages)).weights, 1e-4
    )


def test_empty_training_set_returns_prior(spark):
    prior = BlockModel(bias=1.0, kinship=0.5)
    assert fit_block_model(create_df(spark, TRAINING_SCHEMA, []), prior) == prior
