"""End-to-end app event pipeline: Kafka topic, Bronze, Silver, sessions and the daily funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import APP_EVENTS, COUNT, DATE, schema_of
from tillhouse.frames import cached
from tillhouse.operators.changes import diff_snapshots
from tillhouse.plans import funnels
from tillhouse.plans.catalog import TABLES
from tillhouse.plans.current_state import EVENT_STATE
from tillhouse.sources.topic import ingest_topic
from tillhouse.storage.tables import Table
from tillhouse.streaming.feeds import Pace
from tillhouse.streaming.totals import ROW_COUNT, SIGN, count_where, update_totals
from tillhouse.streaming.upserts import upsert_new_rows
from tillhouse.warehouse import Warehouse

SESSIONS = TABLES["app_sessions"]
DAILY_FUNNEL_SCHEMA = schema_of(
    view_date=DATE, row_count=COUNT, carted=COUNT, purchased=COUNT
)


def run_app_funnel(
    warehouse: Warehouse, messages: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the available ``messages`` into Bronze, then update and return the funnel."""
    ingest_topic(messages, warehouse.bronze(APP_EVENTS))
    return update_funnel(warehouse, files_per_batch)


def update_funnel(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Process new Bronze events and return the funnel grouped by the date of each session's first view.

    Each stage processes only upstream changes, and late-arriving events are always counted.
    """
    upsert_new_rows(warehouse, EVENT_STATE, Pace(files_per_batch))
    update_sessions(warehouse)

    def compute_count_deltas(session_changes: DataFrame) -> DataFrame:
        return session_changes.filter(F.col("viewed_at").isNotNull()).select(
            F.col("viewed_at").cast(DATE).alias("view_date"),
            F.col(SIGN).alias(ROW_COUNT),
            count_where(F.col("carted_at").isNotNull()).alias("carted"),
            count_where(F.col("purchased_at").isNotNull()).alias("purchased"),
        )

    daily_funnel = Table(warehouse.root / "gold" / "daily_funnel", DAILY_FUNNEL_SCHEMA)
    update_totals(
        daily_funnel,
        warehouse.table(SESSIONS.name),
        ["view_date"],
        compute_count_deltas,
    )
    return funnels.with_conversion(
        daily_funnel.read().withColumnRenamed(ROW_COUNT, "viewed")
    )


def update_sessions(warehouse: Warehouse) -> None:
    """Recompute sessions whose events changed, or rebuild all sessions if Silver was rewritten."""
    events = warehouse.table(EVENT_STATE.table)
    sessions = warehouse.table(SESSIONS.name)
    version = events.version()
    last_processed_version = sessions.properties().get("source_version")
    if version is None or version.number == last_processed_version:
        return
    properties = {"description": SESSIONS.description, "source_version": version.number}
    skewed_keys = warehouse.heavy_keys("session_id", APP_EVENTS)
    changes = (
        events.changes_after(last_processed_version, version)
        if last_processed_version
        else None
    )
    if changes is None:
        sessions.replace(
            funnels.sessions(events.read(version), skewed_keys), properties
        )
        return
    with cached(changes.select("session_id").distinct()) as affected_session_ids:
        recomputed = funnels.sessions(
            events.rows_with(affected_session_ids, version), skewed_keys
        )
        sessions.patch(
            diff_snapshots(
                sessions.rows_with(affected_session_ids), recomputed, sessions.key
            ),
            properties,
        )
