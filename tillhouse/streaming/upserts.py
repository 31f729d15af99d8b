"""Streaming upserts from Bronze into current-state tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.frames import cached
from tillhouse.operators.changes import upsert_changes
from tillhouse.plans.catalog import TABLES
from tillhouse.plans.current_state import CurrentState
from tillhouse.storage.tables import KeyedTable
from tillhouse.streaming.feeds import AVAILABLE_NOW, MicroBatch, Pace, run_stream
from tillhouse.warehouse import Warehouse

ROWS_WITHOUT_ID = "rows_without_id"


def upsert_new_rows(
    warehouse: Warehouse,
    state: CurrentState,
    trigger: Pace = AVAILABLE_NOW,
    after_batch: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Upsert each batch of new Bronze rows into ``state.table`` and return that table.

    An existing row is replaced only by a version with higher precedence, so the result is independent of
    arrival order and there is no cutoff for late data. A batch writes only the rows it changes. Rows with
    a null id are dropped and counted in the table's ``rows_without_id`` property.
    """
    entity = state.entity
    table = warehouse.table(state.table)

    def upsert_batch(batch: MicroBatch) -> None:
        write = _write_initial_batch if batch.is_first else _merge_batch
        write(batch, state, table)
        after_batch()

    stream = (
        warehouse.bronze(entity)
        .stream(trigger.files_per_batch)
        .to(entity.delivered_schema)
    )
    run_stream(stream, table, "bronze", upsert_batch, trigger)
    return table.read().select(state.public_columns)


def _write_initial_batch(
    batch: MicroBatch, state: CurrentState, table: KeyedTable
) -> None:
    """Write the first batch and count its null ids in a single pass, since it may contain all of Bronze."""
    observation = Observation()
    records = state.records(batch.rows).observe(
        observation, _count_rows_without_id(state)
    )
    properties = {**batch.progress, "description": TABLES[state.table].description}
    table.replace(state.as_stored(records), lambda: {**properties, **observation.get})


def _merge_batch(batch: MicroBatch, state: CurrentState, table: KeyedTable) -> None:
    with cached(state.records(batch.rows)) as records:
        null_id_count = (
            table.properties()[ROWS_WITHOUT_ID]
            + records.agg(_count_rows_without_id(state)).first()[0]
        )
        incoming = state.as_stored(records)
        existing = table.rows_with(incoming.select(table.key))
        changes = upsert_changes(existing, incoming, table.key, state.stored_precedence)
        table.patch(changes, {**batch.progress, ROWS_WITHOUT_ID: null_id_count})


def _count_rows_without_id(state: CurrentState) -> Column:
    null_id_deliveries = F.when(F.col(state.entity.id).isNull(), F.col("deliveries"))
    return F.zeroifnull(F.sum(null_id_deliveries)).alias(ROWS_WITHOUT_ID)
