"""Shared fixtures for the Spark session, test data and fault injection."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_edge_case_tables, write_tables
from tillhouse.session import build_session
from tillhouse.storage.location import Location
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # These queries would otherwise spend much of their time formatting plans and renaming local checkpoint files.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and orphan records."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def crash(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str, str], AbstractContextManager[None]]:
    """Inject a crash: ``with crash("after", "orders")`` expects its block to fail just after publishing that table."""
    original_rename_to = Location.rename_to

    @contextmanager
    def inject_crash(when: str, table: str) -> Iterator[None]:
        def failing_rename_to(staging: Location, target: Location) -> None:
            is_target_table = f"/{table}/" in target.path
            if when == "after" or not is_target_table:
                original_rename_to(staging, target)
            if is_target_table:
                raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Location, "rename_to", failing_rename_to)
            yield

    return inject_crash
