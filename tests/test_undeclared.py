"""Tests for ingesting entities with no declared schema. All files, including malformed values, are synthetic."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, write_landing_file
from tillhouse.queries.ingestion import undeclared_entity_ingest
from tillhouse.sources.undeclared import inferred_table


def ingest(warehouse):
    return undeclared_entity_ingest(warehouse.spark, warehouse.root.path)


def read_inferred_table(warehouse, entity):
    return inferred_table(warehouse.root / "bronze", entity).read()


def test_schema_evolution_adds_columns_keeps_types_and_rescues_mismatched_values(
    warehouse,
):
    write_landing_file(warehouse, "stores.csv", "id,opened,note", "1,2026-03-01,")
    write_landing_file(warehouse, "stores_1.csv", "opened,id", "2026-03-02 00:00:00,2")
    ingest(warehouse)
    initial_files = set(read_inferred_table(warehouse, "stores").inputFiles())

    write_landing_file(
        warehouse, "stores_2.csv", "area,id,note,opened", "1.5,3000000000,7,soon"
    )
    columns = [
        ("id", "int", 1, 2, 1, 1),
        ("opened", "timestamp", 1, 2, 1, 1),
        ("note", "string", 1, 1, 2, 0),
    ]
    expected = [
        ("stores", *column) for column in (*columns, ("area", "double", 2, 1, 2, 0))
    ]
    for _ in range(2):
        assert_same_rows(ingest(warehouse), expected)
    stores_df = read_inferred_table(warehouse, "stores")
    rescued = '{"id":"3000000000","opened":"soon"}'
    assert_same_rows(
        stores_df.filter("ingested_at IS NOT NULL").select(
            "id", "opened", "note", "area", "rescued_data"
        ),
        [
            (1, at(1), None, None, None),
            (2, at(2), None, None, None),
            (None, None, "7", 1.5, rescued),
        ],
    )
    assert initial_files < set(stores_df.inputFiles())


def test_preserves_entity_and_column_names_verbatim(warehouse):
    assert ingest(warehouse).isEmpty()
    entities = {
        "a_b_1_x.csv": "a_b",
        "a_2.csv": "a",
        "A.csv": "A",
        "a b+%.csv": "a b+%",
        "a,[b]_3.csv": "a,[b]",
    }
    for name in (*entities, "a_4.csv.tmp"):
        write_landing_file(warehouse, name, "x.y,X.Y,rescued_data,fields", "1,2,3,4")
    write_landing_file(warehouse, "headless.csv", "", "1")
    columns = ("x.y", "X.Y", "rescued_data", "fields")
    assert_same_rows(
        ingest(warehouse),
        [(e, name, "int", 2, 1, 0, 0) for e in entities.values() for name in columns],
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_retry_after_crash_reuses_run_number_and_ingests_exactly_once(
    warehouse, crash, when
):
    for entity in ("stores", "vans"):
        write_landing_file(warehouse, f"{entity}_1.csv", "id", "1")
    with crash(when, "inferred_stores"):
        ingest(warehouse)
    assert_same_rows(
        ingest(warehouse),
        [(entity, "id", "int", 1, 1, 0, 0) for entity in ("stores", "vans")],
    )
