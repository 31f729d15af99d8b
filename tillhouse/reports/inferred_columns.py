"""Column profiles for entities ingested with an inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import COUNT, INT, RESCUED_DATA, TEXT, schema_of
from tillhouse.frames import create_empty_df, quoted, union_all
from tillhouse.sources.landing import HEADER_NAME
from tillhouse.sources.undeclared import (
    ADDED_IN_RUN,
    COLUMN_TYPE,
    ENTITY,
    inferred_tables,
)
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable

COLUMN_REPORT_SCHEMA = schema_of(
    entity=TEXT,
    column_name=TEXT,
    column_type=TEXT,
    added_in_run=INT,
    filled_count=COUNT,
    null_count=COUNT,
    rescued_count=COUNT,
)


def inferred_columns(bronze: Location) -> DataFrame:
    """Report each entity's source columns: type, the run that added them, and non-null, null and rescued counts."""
    return union_all(
        [
            create_empty_df(bronze.spark, COLUMN_REPORT_SCHEMA),
            *map(_profile_columns, inferred_tables(bronze)),
        ]
    )


def _profile_columns(table: AppendTable) -> DataFrame:
    version = table.version()
    column_stats = [
        F.struct(
            F.lit(version.properties[ENTITY]).alias("entity"),
            F.lit(field.metadata[HEADER_NAME]).alias("column_name"),
            F.lit(field.metadata[COLUMN_TYPE]).alias("column_type"),
            F.lit(field.metadata[ADDED_IN_RUN]).alias("added_in_run"),
            F.count(quoted(field.name)).alias("filled_count"),
            F.count_if(F.isnull(quoted(field.name))).alias("null_count"),
            F.count_if(
                F.array_contains(RESCUED_DATA, field.metadata[HEADER_NAME])
            ).alias("rescued_count"),
        )
        for field in version.schema
        if HEADER_NAME in field.metadata
    ]
    if not column_stats:
        return create_empty_df(table.spark, COLUMN_REPORT_SCHEMA)
    df = table.read(version).withColumn(RESCUED_DATA, F.json_object_keys(RESCUED_DATA))
    return df.select(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
