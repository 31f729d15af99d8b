"""Bronze ingestion reports: source files, rescued values, and schema drift in columns and event fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    BUSINESS_ENTITIES,
    INGESTED_AT,
    RESCUED_DATA,
    SOURCE_FILE,
    TEXT,
    Entity,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.csv_records import is_entity_file
from tillhouse.sources.landing import HEADER_NAME, get_extract_name


def landed_extracts(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Compute control totals for each landed extract: row count, rescued rows, null values and text length."""
    null_count = sum(F.col(name).isNull().cast("int") for name in entity.columns)
    lengths = [
        F.coalesce(F.length(field.name), F.lit(0))
        for field in entity.schema
        if field.dataType == TEXT
    ]
    totals = {
        "row_count": F.count("*"),
        "rescued_rows": F.count(RESCUED_DATA),
        "null_values": F.sum(null_count),
        "text_length": F.sum(sum(lengths, F.lit(0))),
    }
    file_totals = (
        _filter_landed_rows(bronze)
        .groupBy(SOURCE_FILE)
        .agg(*(expr.alias(name) for name, expr in totals.items()))
    )
    return file_totals.groupBy(
        get_extract_name(F.col(SOURCE_FILE), entity).alias("file_name")
    ).agg(
        F.lit(entity.name).alias("entity"),
        *(F.sum(name).alias(name) for name in totals),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Return ingested files that duplicate an earlier file, ignoring line order, with the original file's name.

    Empty lines, files matching no entity and files without records add nothing to Bronze and are ignored. Files are
    compared by the sums of two 64-bit hashes of their lines, which avoids collecting a whole file on one node.
    """
    entity_name = F.coalesce(
        *(F.when(is_entity_file(entity), entity.name) for entity in BUSINESS_ENTITIES)
    )
    ingested = lines.withColumn("entity", entity_name).filter(
        F.col("entity").isNotNull() & (F.col("line_text") != "")
    )
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "line_text").cast("decimal(20,0)"))
        for seed in range(2)
    ]
    file_checksums = ingested.groupBy("entity", "file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.array(*hash_sums).alias("content"),
    )
    first_file_name = F.min_by("file_name", F.struct("landed_at", "file_name")).alias(
        "first_file_name"
    )
    originals = (
        file_checksums.filter(F.col("line_count") > 1)
        .groupBy("entity", "content")
        .agg(first_file_name)
    )
    return (
        lookup_join(file_checksums, originals, ["entity", "content"])
        .filter(F.col("file_name") != F.col("first_file_name"))
        .select("file_name", "landed_at", "line_count", "first_file_name")
    )


def rescued_values(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return each value rescued because of a type mismatch, with its source file and record ID."""
    return (
        _filter_landed_rows(bronze)
        .filter(F.col(RESCUED_DATA).isNotNull())
        .select(
            F.lit(entity.name).alias("entity"),
            get_extract_name(F.col(SOURCE_FILE), entity).alias("file_name"),
            F.col(entity.id).alias("record_id"),
            F.explode(F.from_json(RESCUED_DATA, "map<string,string>")).alias(
                "column_name", "raw_value"
            ),
        )
    )


def column_fill(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count non-null and null values per source column, flagging columns added by schema evolution."""
    stats = []
    for position, field in enumerate(bronze.schema):
        is_new = HEADER_NAME in field.metadata
        if is_new or field.name in entity.columns:
            non_null_count = F.count(f"column_{position}")
            stats.append(
                F.struct(
                    F.lit(field.metadata.get(HEADER_NAME, field.name)).alias(
                        "column_name"
                    ),
                    F.lit(is_new).alias("is_new"),
                    non_null_count.alias("filled_count"),
                    (F.count("*") - non_null_count).alias("null_count"),
                )
            )
    # Added columns can have any name, including dots and backticks, so reference all columns by position.
    by_position = bronze.toDF(
        *(f"column_{position}" for position in range(len(bronze.columns)))
    )
    return by_position.agg(F.array(*stats).alias("fills")).select(
        F.lit(entity.name).alias("entity"), F.inline("fills")
    )


def new_event_fields(bronze_events: DataFrame) -> DataFrame:
    """Report each event field added by an app release, with its first ingestion time and non-null and null counts."""
    field_names = F.array_distinct(F.map_keys("new_fields"))
    exploded_fields = bronze_events.select(
        INGESTED_AT, "new_fields", F.explode(field_names).alias("field_name")
    )
    field_stats = exploded_fields.groupBy("field_name").agg(
        F.min(INGESTED_AT).alias("first_received_at"),
        F.count(F.try_element_at("new_fields", F.col("field_name"))).alias(
            "filled_count"
        ),
    )
    message_count = bronze_events.select(F.count("*")).scalar()
    return field_stats.withColumn("null_count", message_count - F.col("filled_count"))


def archive_contents(archive: DataFrame) -> DataFrame:
    """Summarize message counts, offset ranges and payload sizes per archive date and topic partition."""
    return archive.groupBy("archive_date", "topic_partition").agg(
        F.count("*").alias("message_count"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
    )


def _filter_landed_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(F.col(SOURCE_FILE).isNotNull())
