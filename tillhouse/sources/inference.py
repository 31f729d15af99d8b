"""Infer column types from a full scan of the landed CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    COUNT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    Entity,
    schema_of,
)
from tillhouse.functions.parsing import TIME_PATTERN, DATE_PATTERN, parse_as
from tillhouse.sources.csv_records import CsvRecords, is_entity_file, split_records
from tillhouse.storage.location import Location
from tillhouse.storage.tables import Table

INFERRED_SCHEMA = schema_of(
    entity=TEXT, column_name=TEXT, position=INT, inferred_type=TEXT, value_count=COUNT
)

# Candidate types, narrowest first, and the narrower types that can be widened to each.
TYPES = {
    "int": INT,
    "bigint": COUNT,
    "double": DOUBLE,
    "date": DATE,
    "timestamp": TIMESTAMP,
    "string": TEXT,
}
WIDENS_FROM = {
    "int": [],
    "bigint": ["int"],
    "double": ["int", "bigint"],
    "date": [],
    "timestamp": ["date"],
}

_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPES)}


def infer_types(
    lines: DataFrame, entities: Sequence[Entity], schema_location: Location
) -> DataFrame:
    """Infer and store the narrowest type that fits all values of each column, per entity.

    There is no sampling, so a single value can widen the type. Columns with no values default to string.
    """
    entity = F.coalesce(
        *(F.when(is_entity_file(entity), entity.name) for entity in entities)
    ).alias("entity")
    table = Table(schema_location, INFERRED_SCHEMA)
    with split_records(lines.filter(entity.isNotNull())) as records:
        values = records.rows.select(
            entity, "layout", F.posexplode("fields").alias("position", "value")
        )
        observed_types = (
            values.filter(F.col("value").isNotNull())
            .groupBy("entity", "layout", "position")
            .agg(
                F.count("*").alias("value_count"),
                F.bit_or(_narrowest_type_bit(F.col("value"))).alias("types"),
            )
        )
        header_fields = records.header_fields.select(
            entity, "layout", "position", "column_name"
        ).distinct()
        table.replace(
            header_fields.join(observed_types, ["entity", "layout", "position"], "left")
            .groupBy("entity", "column_name")
            .agg(
                F.min("position").alias("position"),
                _common_type(F.bit_or("types")).alias("inferred_type"),
                F.coalesce(F.sum("value_count"), F.lit(0)).alias("value_count"),
            )
        )
    return table.read()


def inferred_entity(schema_location: Location, name: str) -> Entity:
    """Build an entity from the schema stored by ``infer_types``, to ingest files with no declared schema."""
    columns = (
        Table(schema_location, INFERRED_SCHEMA)
        .read()
        .filter(F.col("entity") == name)
        .orderBy("position", "column_name")
    )
    types = {
        column.column_name: TYPES[column.inferred_type] for column in columns.collect()
    }
    if not types:
        raise LookupError(f"No schema has been inferred for {name}.")
    return Entity(name, schema_of(**types))


def infer_columns(records: CsvRecords, names: Sequence[str]) -> dict[str, str]:
    """Map each column in ``names`` to the narrowest type in ``TYPES`` that fits all its values in ``records``."""
    if not names:
        return {}
    values = records.rows.select(
        F.posexplode(F.array(*map(records.field, names))).alias("number", "value")
    ).dropna()
    inferred_types = dict(
        values.groupBy("number")
        .agg(_common_type(F.bit_or(_narrowest_type_bit(F.col("value")))))
        .collect()
    )
    return {
        name: inferred_types.get(index, "string") for index, name in enumerate(names)
    }


def parse_inferred(text: Column, type_name: str) -> Column:
    """Parse ``text`` as ``TYPES[type_name]``, returning null on failure. Date-only values are valid timestamps."""
    return parse_as(
        text,
        TYPES[type_name],
        f"{DATE_PATTERN}( {TIME_PATTERN})?" if type_name == "timestamp" else None,
    )


def _narrowest_type_bit(value: Column) -> Column:
    return F.coalesce(
        *(
            F.when(parse_as(value, TYPES[name]).isNotNull(), bit)
            for name, bit in _TYPE_BITS.items()
        )
    )


def _common_type(type_bits: Column) -> Column:
    def can_widen_to(name: str) -> Column:
        compatible_mask = sum(
            _TYPE_BITS[source_type] for source_type in (name, *WIDENS_FROM[name])
        )
        return type_bits.bitwiseAND(compatible_mask) == type_bits

    return F.coalesce(
        *(F.when(can_widen_to(name), name) for name in WIDENS_FROM), F.lit("string")
    )
