"""Fixtures for corpus data directories and for tracking the row counts of intermediate tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import odd_corpus
from tillhouse.llm.scratch import ScratchDirectory


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, table in odd_corpus().items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, table in odd_corpus().items():
        pq.write_table(table.slice(0, 0), data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="session")
def sample_folder(sample_data: Path) -> Path:
    return sample_data / "sf0.01"


@pytest.fixture
def stored_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each intermediate table materialized during the test."""
    row_counts = []
    original_step = ScratchDirectory.step

    def step_and_count(scratch: ScratchDirectory, df: DataFrame) -> DataFrame:
        materialized_df = original_step(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchDirectory, "step", step_and_count)
    return row_counts
