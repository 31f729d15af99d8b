"""Table-level tests for every operator on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_matches_sql, connect_duckdb, run_checks
from tests.llm.corpus import SQL
from tillhouse.llm import queries


def count_ids(folder: Path, table: str, column: str) -> Counter:
    with connect_duckdb(folder) as connection:
        return Counter(
            row[0] for row in connection.sql(f"SELECT {column} FROM {table}").fetchall()
        )


def make_sql_check(name: str):
    return lambda spark, folder: assert_matches_sql(
        getattr(queries, name)(spark, str(folder)), SQL[name], folder
    )


def chat_digests_match_their_sql(spark: SparkSession, folder: Path) -> None:
    digests = queries.chat_example_digests(
        queries.read_table(spark, str(folder), "conversations")
    )
    assert_matches_sql(
        digests,
        SQL["chat_example_digests"].replace("FROM turns", "FROM conversations"),
        folder,
    )


def statistics_match_their_sql(spark: SparkSession, folder: Path) -> None:
    quality_df = queries.quality_verdicts(spark, str(folder))
    assert_matches_sql(quality_df.drop("kept"), SQL["text_statistics"], folder)
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def token_baseline_matches_its_sql(spark: SparkSession, folder: Path) -> None:
    actual = sorted(
        queries.document_likelihoods(spark, str(folder)).collect(),
        key=lambda row: str(row[:5]),
    )
    with connect_duckdb(folder) as connection:
        expected = sorted(
            connection.sql(SQL["token_baseline"]).fetchall(),
            key=lambda row: str(row[:5]),
        )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(float("-inf") < row.score < 0 for row in actual)


def every_page_gets_a_text(spark: SparkSession, folder: Path) -> None:
    rows = queries.page_texts(spark, str(folder)).collect()
    assert Counter(row.page_id for row in rows) == count_ids(folder, "pages", "page_id")
    assert all(row.n_chars == len(row.text) for row in rows)


def every_document_gets_a_toxicity(spark: SparkSession, folder: Path) -> None:
    rows = queries.toxicity_scores(spark, str(folder)).collect()
    assert Counter(row.doc_id for row in rows) == count_ids(
        folder, "documents", "doc_id"
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def every_document_is_packed(spark: SparkSession, folder: Path) -> None:
    rows = queries.packed_sequences(spark, str(folder)).collect()
    assert Counter(row.doc_id for row in rows if row.token_start == 0) == count_ids(
        folder, "documents", "doc_id"
    )


CHECKS = {
    "chat_example_digests": chat_digests_match_their_sql,
    "archived_pages": make_sql_check("archived_pages"),
    "benchmark_overlap": make_sql_check("benchmark_overlap"),
    "near_duplicate_groups": make_sql_check("near_duplicate_groups"),
    "repeated_passages": make_sql_check("repeated_passages"),
    "packed_sequences": every_document_is_packed,
    "page_texts": every_page_gets_a_text,
    "document_likelihoods": token_baseline_matches_its_sql,
    "quality_verdicts": statistics_match_their_sql,
    "toxicity_scores": every_document_gets_a_toxicity,
}


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder", "empty_folder"])
def outcomes(request, spark):
    folder = request.getfixturevalue(request.param)
    return run_checks(lambda name: CHECKS[name](spark, folder), CHECKS)


@pytest.mark.parametrize("name", CHECKS)
def test_query_returns_expected_results(outcomes, name):
    outcomes[name].result()


def test_chat_formatting_and_line_cleaning_use_no_python_udfs(spark, odd_folder):
    digests = queries.chat_example_digests(
        queries.read_table(spark, str(odd_folder), "conversations")
    )
    quality_df = queries.quality_verdicts(spark, str(odd_folder))
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (digests, quality_df)
    ]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
    assert "Exchange" not in plans[1]
