"""Parse lines from multiple CSV files using each file's own header.

Spark's CSV source assumes the same column order for all files in a read. Landed files gain columns over time,
not always at the end, so this module reads them as text lines and resolves fields by name.

Each input row has ``file_name``, ``line_no`` (the lowest in a file is its header), ``landed_at`` and
``line_text``. Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import COUNT, RESCUED_DATA, TEXT, TIMESTAMP, Entity, schema_of
from tillhouse.frames import cached, collection_literal
from tillhouse.functions.parsing import parse_as
from tillhouse.operators.skew import lookup_join

LINE_SCHEMA = schema_of(
    file_name=TEXT, line_no=COUNT, landed_at=TIMESTAMP, line_text=TEXT
)

# Embedded quotes are escaped by doubling them. Backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Maps source column names to their declared names.
Aliases = Mapping[str, str] | None


def is_entity_file(entity: Entity) -> Column:
    """Return whether ``file_name`` matches the entity's CSV extracts."""
    return F.col("file_name").startswith(entity.name) & F.col("file_name").endswith(
        ".csv"
    )


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV records and the column ``names`` from all headers, including header-only files.

    ``rows`` has ``file_name``, ``landed_at``, ``fields`` (a string array), ``positions`` (the index in ``fields`` of
    each of ``names``) and ``layout`` (a hash of the header). ``header_fields`` has one row per ``file_name``
    and ``column_name``, with the column's ``position`` and the file's ``layout``.
    """

    rows: DataFrame
    header_fields: DataFrame
    names: Sequence[str]

    def field(self, name: str) -> Column:
        """Return the raw value of column ``name``, or null if it is empty or missing from the row or file."""
        if name not in self.names:
            return F.lit(None).cast(TEXT)
        return F.expr(f"get(fields, positions[{self.names.index(name)}])")


def file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, the header's line number (``header_line``) and ``landed_at``."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        F.min_by("line_text", "line_no").alias("header"),
        F.max("landed_at").alias("landed_at"),
    )
    return headers.coalesce(lines.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def split_records(
    lines: DataFrame, aliases: Aliases = None, headers: DataFrame | None = None
) -> Iterator[CsvRecords]:
    """Parse each non-empty line after a file's header into fields. Use the result within the ``with`` block.

    Headers are joined to lines without grouping lines by file, so large files stay distributed. Headers are also
    parsed on executors, and only distinct column names are collected. Duplicate names resolve to the first
    occurrence. Pass ``headers`` to reuse an existing ``file_headers`` result.
    """
    headers = file_headers(lines) if headers is None else headers
    with cached(headers):
        max_fields = (
            headers.select(F.max(F.size(F.split("header", ",")))).first()[0] or 1
        )
        parsed_headers = _with_fields(
            headers, F.nullif("header", F.lit("")), max_fields
        ).withColumn("layout", F.xxhash64("header"))
        if aliases:
            alias_map = collection_literal(dict(aliases), "map<string,string>")
            renamed = F.transform(
                "fields",
                lambda name: F.coalesce(F.try_element_at(alias_map, name), name),
            )
            parsed_headers = parsed_headers.withColumn("fields", renamed)

        def get_position(name: Column) -> Column:
            return (F.array_position("fields", name) - 1).cast("int")

        header_fields = parsed_headers.withColumn(
            "column_name", F.explode(F.array_distinct(F.array_compact("fields")))
        )
        header_fields = header_fields.select(
            "file_name",
            "layout",
            "column_name",
            get_position(F.col("column_name")).alias("position"),
        )
        min_positions = header_fields.groupBy("column_name").min("position").collect()
        names = [
            name for name, _ in sorted(min_positions, key=lambda row: (row[1], row[0]))
        ]

        positions = F.transform(
            collection_literal(names, "array<string>"), get_position
        ).alias("positions")
        layouts = parsed_headers.select(
            "file_name", "landed_at", "header_line", "layout", positions
        )
        records = lookup_join(
            lines.drop("landed_at").filter(F.col("line_text") != ""),
            layouts,
            "file_name",
        )
        rows = _with_fields(
            records.filter(F.col("line_no") != F.col("header_line")),
            F.col("line_text"),
            max_fields,
        )
        yield CsvRecords(
            rows.select("file_name", "landed_at", "layout", "positions", "fields"),
            header_fields,
            names,
        )


def apply_types(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's string columns to their declared types and add ``rescued_data``.

    A value that fails to parse becomes null, and its raw string is stored in the ``rescued_data`` JSON
    object under the column name. ``rescued_data`` is null if all of a record's values parse.
    """
    typed_fields = [field for field in entity.schema if field.dataType != TEXT]
    parsed_df = raw_df.withColumns(
        {
            f"_typed_{field.name}": parse_as(F.col(field.name), field.dataType)
            for field in typed_fields
        }
    )
    malformed_values = {
        field.name: F.when(F.col(f"_typed_{field.name}").isNull(), F.col(field.name))
        for field in typed_fields
    }
    rescued = rescued_json(malformed_values)
    return parsed_df.withColumns(
        {
            RESCUED_DATA: rescued,
            **{name: F.col(f"_typed_{name}") for name in malformed_values},
        }
    ).drop(*(f"_typed_{name}" for name in malformed_values))


def rescued_json(malformed_values: Mapping[str, Column]) -> Column:
    """Return the non-null ``malformed_values`` as a JSON object, or null if there are none."""
    has_malformed = F.coalesce(
        *malformed_values.values(), F.lit(None).cast(TEXT)
    ).isNotNull()
    return F.when(
        has_malformed,
        F.to_json(
            F.struct(*(value.alias(name) for name, value in malformed_values.items()))
        ),
    )


def _with_fields(df: DataFrame, line: Column, num_fields: int) -> DataFrame:
    """Add a ``fields`` array of the first ``num_fields`` values in ``line``. Empty or missing values are null."""
    field_names = [f"at_{position}" for position in range(num_fields)]
    parsed = F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), CSV_DIALECT
    )
    return df.withColumn("fields", parsed).withColumn(
        "fields", F.array(*(f"fields.{name}" for name in field_names))
    )
