"""Deduplicate an unbounded stream of app events using bounded state.

Spark's built-in watermark advances only between batches, so state eviction depends on how a backlog is split, and
Spark shuffles all duplicates of an event to one task. Here the watermark advances with every load, even within a
batch. The result is independent of batch boundaries, and only recent events are kept in state between batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import APP_EVENTS, INGESTED_AT, TEXT, TIMESTAMP, schema_of
from tillhouse.frames import cached
from tillhouse.operators.feed_clock import with_clock
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.running import max_before, with_running_aggregates
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.silver import clean
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable, Table
from tillhouse.streaming.feeds import AVAILABLE_NOW, MicroBatch, Pace, run_stream
from tillhouse.warehouse import Warehouse

DEFAULT_WATERMARK_DELAY = timedelta(hours=24)
EVENT_SCHEMA = APP_EVENTS.delivered_schema
DEDUP_STATE_SCHEMA = schema_of(event_id=TEXT, last_time=TIMESTAMP)


def deduplicate_events(
    warehouse: Warehouse,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate new Bronze events into ``silver/first_app_events`` and return that table."""
    events = warehouse.bronze(APP_EVENTS).stream(trigger.files_per_batch)
    return deduplicate_stream(
        events, warehouse.root / "silver" / "first_app_events", delay, trigger
    )


def deduplicate_stream(
    events: DataFrame,
    target: Location,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the first occurrence of each event to the table at ``target`` and return that table.

    A row is dropped if its id or event time is null, if it is ``delay`` or more behind the stream's event-time clock,
    or if its event time is less than ``delay`` after that of an earlier occurrence. State persists across restarts.
    """
    output_table = AppendTable(target, EVENT_SCHEMA)
    state_table = get_dedup_state_table(target)

    def process_batch(batch: MicroBatch) -> None:
        state = state_table.read()
        with cached(_drop_late_events(batch.rows, state, delay)) as on_time_events:
            batch.set_aside(
                clean(_drop_duplicate_events(on_time_events, state, delay), APP_EVENTS),
                output_table,
            )
            state_table.replace(
                _evict_expired_state(on_time_events, state, delay), batch.progress
            )

    valid_events = events.select(EVENT_SCHEMA.fieldNames()).dropna(
        subset=["event_id", "event_time"]
    )
    run_stream(valid_events, state_table, "events", process_batch, trigger)
    return output_table.read()


def get_dedup_state_table(target: Location) -> Table:
    """Return the state table for ``target``, which holds the latest event time of each recent event id."""
    return Table(target / "memory", DEDUP_STATE_SCHEMA)


def _drop_late_events(
    events: DataFrame, state: DataFrame, delay: timedelta
) -> DataFrame:
    """Drop late rows. Duplicates with the same load and event time are combined before the shuffle."""
    max_event_time = F.greatest("clock", state.select(F.max("last_time")).scalar())
    dedup_key = ["event_id", INGESTED_AT, "event_time"]
    on_time_events = with_clock(events).filter(
        F.col("event_time") > max_event_time - F.lit(delay)
    )
    return get_latest_rows(
        on_time_events,
        dedup_key,
        [name for name in events.columns if name not in dedup_key],
    )


def _drop_duplicate_events(
    events: DataFrame, state: DataFrame, delay: timedelta
) -> DataFrame:
    with_previous_max = with_running_aggregates(
        events,
        ["event_id"],
        [INGESTED_AT, "event_time"],
        {"earlier": max_before("event_time")},
    )
    last_seen = F.greatest("earlier", "last_time")
    is_new = last_seen.isNull() | (F.col("event_time") >= last_seen + F.lit(delay))
    return (
        lookup_join(with_previous_max, state, "event_id", "left")
        .filter(is_new)
        .select(EVENT_SCHEMA.fieldNames())
    )


def _evict_expired_state(
    events: DataFrame, state: DataFrame, delay: timedelta
) -> DataFrame:
    """Add ``events`` to the state and evict each entry once any duplicate within ``delay`` of it would be late."""
    combined = state.union(events.select("event_id", "event_time"))
    unexpired = combined.filter(
        F.col("last_time")
        > combined.select(F.max("last_time")).scalar() - F.lit(2 * delay)
    )
    return unexpired.groupBy("event_id").agg(F.max("last_time").alias("last_time"))
