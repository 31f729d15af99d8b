"""Tests for the app event pipeline from topic to funnel. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    to_row_multiset,
    run_reference_sql,
)
from tests.made_up import (
    at,
    append_to_bronze,
    create_df,
    split_randomly,
    generate_edge_case_tables,
    write_parquet,
)
from tillhouse.entities import APP_EVENTS
from tillhouse.jobs.app_funnel import run_app_funnel
from tillhouse.queries.app import app_event_delays, app_events_bounded_dedup
from tillhouse.sources import topic
from tillhouse.streaming.deduplication import deduplicate_stream, get_dedup_state_table

# Events that must appear exactly once after deduplication: no occurrence is late, and all fall within 24 hours.
ON_TIME_EVENTS_SQL = """
    SELECT event_id
    FROM (
        SELECT *, max(event_time) OVER (ORDER BY ingested_at) AS clock
        FROM raw_app_events
        WHERE event_id IS NOT NULL AND event_time IS NOT NULL
    )
    GROUP BY event_id
    HAVING bool_and(event_time > clock - INTERVAL 24 HOUR) AND max(event_time) < min(event_time) + INTERVAL 24 HOUR
"""


def send_message(folder, offset, payload, day=1):
    """Append a message to a file-backed fake topic and return the topic as a stream."""
    message = {
        "topic_partition": 0,
        "topic_offset": offset,
        "received_at": at(day),
        "payload": payload,
    }
    write_parquet(
        Path(folder.path, "topic", f"{offset}.parquet"), topic.MESSAGE_SCHEMA, [message]
    )
    return topic.stored_messages(folder.spark, (folder / "topic").path)


def make_event(event_id, event_time):
    return {
        "event_id": event_id,
        "event_type": "Add To Cart",
        "event_time": event_time,
        "ingested_at": at(1),
    }


def test_type_mismatch_nulls_only_the_affected_column(spark):
    valid = {
        "event_id": "e",
        "customer_id": 1,
        "product_id": 2,
        "timestamp": "2026-03-01T00:00:00.5Z",
    }
    mistyped = {
        "event_id": 5,
        "customer_id": "1",
        "product_id": 2,
        "timestamp": 1772323200,
        "Channel": "app",
    }
    payloads = [json.dumps(valid), json.dumps(mistyped), json.dumps(valid)[:-1], None]
    events = topic.decode_events(
        create_df(spark, topic.MESSAGE_SCHEMA, [{"payload": text} for text in payloads])
    )
    assert_same_rows(
        events.select(
            "event_id",
            "customer_id",
            "product_id",
            "event_time",
            "is_malformed",
            "malformed_payload",
        ),
        [
            ("e", 1, 2, datetime(2026, 3, 1, microsecond=500000), False, None),
            ("5", None, 2, None, False, None),
            (None, None, None, None, True, payloads[2]),
            (None, None, None, None, True, None),
        ],
    )


def test_converts_kafka_records_to_message_schema(spark):
    metadata_sql = (
        "1 AS partition, 7L AS offset, TIMESTAMP '2026-03-01T02:00:00Z' AS timestamp"
    )
    messages = topic.from_kafka_records(
        spark.sql(f"SELECT {metadata_sql}, X'6B' AS key, X'C3B1' AS value")
    )
    assert messages.schema.simpleString() == topic.MESSAGE_SCHEMA.simpleString()
    assert_same_rows(messages, [(1, 7, at(1, 2), "k", "ñ")])


def test_ingestion_is_exactly_once_and_new_field_is_null_in_older_rows(
    folder, warehouse, crash
):
    bronze = warehouse.bronze(APP_EVENTS)
    with crash("after", "raw_app_events"):
        topic.ingest_topic(send_message(folder, 1, '{"event_id": "a"}'), bronze)
    topic.ingest_topic(
        send_message(folder, 2, '{"event_id": "a", "coupon": "SALE"}'), bronze
    )
    events = topic.with_new_fields(bronze.read(), ["coupon"])
    assert_same_rows(events.select("topic_offset", "coupon"), [(1, None), (2, "SALE")])


def test_archive_stores_raw_messages_partitioned_by_date(folder):
    topic.archive_topic(send_message(folder, 1, '{"cut', day=1), folder / "archive")
    archived = topic.archive_topic(
        send_message(folder, 2, None, day=2), folder / "archive"
    )
    assert_same_rows(
        archived.select("topic_offset", "payload"), [(1, '{"cut'), (2, None)]
    )
    partitions = {Path(path).parent.name for path in archived.inputFiles()}
    assert partitions == {"archive_date=2026-03-01", "archive_date=2026-03-02"}


def test_dedup_state_survives_restarts_and_expires_after_watermark_delay(
    folder, warehouse
):
    def process_batch(*events):
        append_to_bronze(warehouse, APP_EVENTS, events)
        deduplicated = deduplicate_stream(
            warehouse.bronze(APP_EVENTS).stream(), folder / "kept", timedelta(hours=24)
        )
        return deduplicated.filter("event_type = 'add_to_cart'").select(
            "event_id", "event_time"
        )

    process_batch(
        make_event("a", at(1)),
        make_event("a", at(1)),
        make_event(None, at(1)),
        make_event("no time", None),
    )
    assert_same_rows(
        process_batch(make_event("a", at(1, 23)), make_event("b", at(9))),
        [("a", at(1)), ("b", at(9))],
    )
    assert_same_rows(
        process_batch(make_event("a", at(9)), make_event("late", at(2))),
        [("a", at(1)), ("b", at(9)), ("a", at(9))],
    )


@pytest.mark.parametrize("loads_per_run", [7, 3])
def test_dedup_keeps_first_occurrence_and_expires_state_regardless_of_batching(
    spark, warehouse, crash, loads_per_run
):
    epoch = datetime(1970, 1, 1)
    events = [
        ("first", epoch),
        ("a", at(1)),
        ("b", at(2, 22)),
        ("a", at(1, 23)),
        ("late", at(1)),
        ("a", at(22)),
    ]
    events += [("a", at(22, 1))]
    loads = [
        {**make_event(*event), "ingested_at": at(30, hour)}
        for hour, event in enumerate(events)
    ]
    for start in range(0, len(loads), loads_per_run):
        append_to_bronze(warehouse, APP_EVENTS, loads[start : start + loads_per_run])
        if start == 3:
            with crash("before", "memory"):
                app_events_bounded_dedup(spark, warehouse.root.path)
        deduplicated = app_events_bounded_dedup(spark, warehouse.root.path)

    assert_same_rows(
        deduplicated.select("event_id", "event_time"),
        [events[0], events[1], events[2], events[5]],
    )
    assert_same_rows(
        get_dedup_state_table(warehouse.root / "silver" / "first_app_events").read(),
        [("a", at(22, 1))],
    )


def test_constant_ingestion_lag_does_not_mark_events_late(spark, warehouse):
    events = [
        ("a", 1, 3),
        ("a", 1, 3),
        ("b", 2, 4),
        ("c", 5, 7),
        ("straggler", 4, 8),
        ("b", 6, 8),
    ]
    append_to_bronze(
        warehouse,
        APP_EVENTS,
        [
            {**make_event(event_id, at(event_day)), "ingested_at": at(load_day)}
            for event_id, event_day, load_day in events
        ],
    )
    assert_same_rows(
        app_event_delays(spark, warehouse.root.path, (24, 72)),
        [(24, 4, 1, 1), (72, 4, 0, 1)],
    )


def test_decoding_preserves_numeric_literals_and_uses_first_duplicate_key(spark):
    payload = '{"event_id": 1.50, "event_id": 2, "customer_id": 3, "customer_id": 4, "product_id": 5.0, "price": 1e3}'
    events = topic.decode_events(
        create_df(spark, topic.MESSAGE_SCHEMA, [{"payload": payload}])
    )
    row = events.select("event_id", "customer_id", "product_id", "new_fields").first()
    assert tuple(row) == ("1.50", 3, None, {"price": "1e3"})


def test_backlog_dedup_keeps_one_source_row_per_on_time_event(
    spark, sample_data, empty_data
):
    data = sample_data / "sf0.01"
    deduplicated = app_events_bounded_dedup(spark, str(data))
    id_counts = to_row_multiset(deduplicated.select("event_id"))
    on_time_ids = run_reference_sql(ON_TIME_EVENTS_SQL, data)
    assert {id_counts[event_id] for event_id in on_time_ids} == {1}
    assert to_row_multiset(deduplicated.drop("event_type")) <= to_row_multiset(
        run_reference_sql("SELECT * EXCLUDE (event_type) FROM raw_app_events", data)
    )
    assert app_events_bounded_dedup(spark, str(empty_data)).isEmpty()


def test_funnel_matches_reference_regardless_of_batching_and_crashes(
    folder, warehouse, odd_data, crash
):
    def run_job():
        return run_app_funnel(
            warehouse, topic.stored_messages(warehouse.spark, (folder / "topic").path)
        )

    tables = generate_edge_case_tables(seed=1)
    crash_points = ["daily_funnel", "silver_app_events", "app_sessions"]
    for crash_point, events, messages in zip(
        crash_points,
        split_randomly(tables["raw_app_events"], 3),
        split_randomly(tables["app_topic"], 3),
    ):
        append_to_bronze(warehouse, APP_EVENTS, events)
        write_parquet(
            Path(folder.path, "topic", f"{crash_point}.parquet"),
            topic.MESSAGE_SCHEMA,
            messages,
        )
        with crash("after", crash_point):
            run_job()
    assert_matches_definition(run_job(), "app_funnel_job", odd_data)
    assert_matches_definition(run_job(), "app_funnel_job", odd_data)
