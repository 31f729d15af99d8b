"""Read the app event topic, decode its JSON messages into Bronze, and archive the raw messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tillhouse.entities import (
    APP_EVENTS,
    DATE,
    BOOLEAN,
    ID,
    INGESTED_AT,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from tillhouse.frames import ensure_min_partitions
from tillhouse.functions.dates import from_instant
from tillhouse.functions.parsing import parse_json_object, parse_as, parse_utc_instant
from tillhouse.storage.file_streams import parquet_table_stream
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable
from tillhouse.streaming.feeds import AVAILABLE_NOW, MicroBatch, Pace, run_stream

MESSAGE_SCHEMA = schema_of(
    topic_partition=ID,
    topic_offset=ID,
    received_at=TIMESTAMP,
    message_key=TEXT,
    payload=TEXT,
)

# Fields of the JSON event payload, grouped by target type.
TEXT_MEMBERS = ["event_id", "event_type", "session_id", "channel"]
INTEGER_MEMBERS = ["customer_id", "product_id"]
TIME_MEMBER = "timestamp"

# ``new_fields`` captures undeclared payload fields. Using a map avoids a stream restart when an app release
# adds a field, and prevents a faulty client from growing the schema without bound.
BRONZE_EVENT_SCHEMA = extend_schema(
    APP_EVENTS.schema,
    ingested_at=TIMESTAMP,
    topic_partition=ID,
    topic_offset=ID,
    is_malformed=BOOLEAN,
    malformed_payload=TEXT,
    new_fields=MapType(TEXT, TEXT),
)


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a message stream. Requires the Spark Kafka connector on the classpath."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Messages are keyed by session, so partitions can be heavily skewed. Split them by offset range.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**{**default_options, **(options or {})})
        .load()
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        F.col("partition").cast(ID).alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        from_instant(F.col("timestamp")).alias("received_at"),
        F.col("key").cast(TEXT).alias("message_key"),
        F.col("value").cast(TEXT).alias("payload"),
    )


def stored_messages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Parquet table, for replays or environments without a broker."""
    return parquet_table_stream(Location(spark, path), MESSAGE_SCHEMA, files_per_batch)


def decode_events(messages_df: DataFrame) -> DataFrame:
    """Decode each message into a Bronze row, using ``received_at`` as the ingestion time.

    Payloads that are not a single JSON object are flagged as malformed and preserved as is. In valid payloads,
    a missing or mistyped field nulls only its own column. For duplicate keys, the first value is used.
    """
    payload = F.col("payload")
    field_map = F.col("members")
    is_malformed = field_map.isNull()
    fields = {
        name: F.try_element_at(field_map, F.lit(name))
        for name in (*TEXT_MEMBERS, *INTEGER_MEMBERS, TIME_MEMBER)
    }
    numeric_fields = {
        name: F.when(fields[name]["is_number"], fields[name]["text"])
        for name in INTEGER_MEMBERS
    }
    undeclared_fields = F.map_filter(field_map, lambda name, _: ~name.isin(*fields))
    return (
        messages_df.withColumn("members", parse_json_object(payload))
        .select(
            *(fields[name]["text"].alias(name) for name in TEXT_MEMBERS),
            *(
                parse_as(raw_value, ID).alias(name)
                for name, raw_value in numeric_fields.items()
            ),
            parse_utc_instant(fields[TIME_MEMBER]["text"]).alias("event_time"),
            F.col("received_at").alias(INGESTED_AT),
            "topic_partition",
            "topic_offset",
            is_malformed.alias("is_malformed"),
            F.when(is_malformed, payload).alias("malformed_payload"),
            F.transform_values(undeclared_fields, lambda _, value: value["text"]).alias(
                "new_fields"
            ),
        )
        .select(BRONZE_EVENT_SCHEMA.fieldNames())
    )


def ingest_topic(
    messages_df: DataFrame, bronze: AppendTable, trigger: Pace = AVAILABLE_NOW
) -> None:
    """Append each message to the Bronze event table exactly once, including malformed messages."""

    def process_batch(batch: MicroBatch) -> None:
        bronze.append(decode_events(ensure_min_partitions(batch.rows)), batch.progress)

    run_stream(messages_df, bronze, "topic", process_batch, trigger)


def with_new_fields(events_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Promote the given ``new_fields`` entries of Bronze events to string columns, null where absent."""
    return events_df.withColumns(
        {name: F.try_element_at("new_fields", F.lit(name)) for name in field_names}
    )


def archive_topic(
    messages_df: DataFrame, archive: Location, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append raw messages to an archive partitioned by date received, and return the archive."""
    data_dir = archive / "messages"
    trigger.run(
        messages_df.withColumn("archive_date", F.col("received_at").cast(DATE))
        .writeStream.format("parquet")
        .partitionBy("archive_date")
        .options(path=data_dir.path, checkpointLocation=(archive / "checkpoint").path)
    )
    return archive.spark.read.schema(
        extend_schema(MESSAGE_SCHEMA, archive_date=DATE)
    ).parquet(data_dir.path)
