"""Reference implementations of the queries in DuckDB SQL.

The files in ``sql`` are executable documentation: they favour clarity over scalability, and the tests
compare the Spark jobs against them. One definition can select from another by using its file stem as a table name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load every SQL file under ``sql_dir``, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(sql_dir.rglob("*.sql"))
    }


def compose_query(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single SQL statement for the definition ``name``, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
