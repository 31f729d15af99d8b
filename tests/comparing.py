"""Helpers for comparing query results by schema and rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.latest import BROADCAST_KEYS_SETTING
from tillhouse.operators.skew import HEAVY_KEY_ROWS_SETTING
from tillhouse.queries.definitions import compose_query, load_definitions

DEFINITIONS = load_definitions()
DUCKDB_TYPE_NAMES = {
    "string": "varchar",
    "int": "integer",
    "timestamp_ntz": "timestamp",
}


def to_row_multiset(rows) -> Counter:
    """Count the occurrences of each row, rounding doubles to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = [
            (name, str(dtype).lower().replace(" ", ""))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        actual_schema = [
            (name, DUCKDB_TYPE_NAMES.get(dtype, dtype)) for name, dtype in actual.dtypes
        ]
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} instead of {expected_schema}"
        assert_same_rows(actual, expected.fetchall())


def assert_matches_definition(
    actual: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Check ``actual`` against the SQL definition ``name``, run over the tables in ``data_dir``."""
    assert_matches_sql(actual, compose_query(name, DEFINITIONS), data_dir)


def run_reference_sql(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may select from the SQL definitions."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            compose_query("asked", {**DEFINITIONS, "asked": sql})
        ).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_checks(check: Callable[[str], None], names: Iterable[str]) -> dict[str, Future]:
    """Run ``check`` for each name concurrently, since a tiny query uses only one core."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in names}


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-table code paths: no broadcasts, and a skewed-key threshold of ten rows.

    Its time zone has a daylight saving gap at midnight, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS_SETTING, "10")
    session.conf.set(BROADCAST_KEYS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session
