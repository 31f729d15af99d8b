"""Incrementally maintained aggregates over current-state tables.

A streaming aggregation can't retract rows, and with a watermark it evicts old groups. These aggregates
instead consume the change sets of a keyed table, so a replaced version's contribution is retracted and
late data is always counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import COUNT, CUSTOMERS, INT, TEXT, TIMESTAMP, TOTAL, schema_of
from tillhouse.frames import create_empty_df, materialize, union_all
from tillhouse.functions.dates import date_key, hour_start
from tillhouse.operators.changes import change_sign
from tillhouse.operators.integrity import drop_orphans
from tillhouse.operators.pruning import build_pushdown_filter
from tillhouse.plans.current_state import EVENT_STATE, ORDER_STATE
from tillhouse.storage.tables import AppendTable, KeyedTable, Table, TableVersion
from tillhouse.streaming.feeds import AVAILABLE_NOW, Pace
from tillhouse.streaming.upserts import upsert_new_rows
from tillhouse.warehouse import Warehouse

SIGN = "sign"
ROW_COUNT = "row_count"

HOURLY_EVENTS_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    row_count=COUNT,
    view_count=COUNT,
    cart_count=COUNT,
    purchase_count=COUNT,
    other_count=COUNT,
)
DAILY_REVENUE_SCHEMA = schema_of(
    order_date_sk=INT, channel=TEXT, row_count=COUNT, priced_orders=COUNT, revenue=TOTAL
)


def count_where(condition: Column) -> Column:
    """Return a row's signed contribution to the count of rows that meet ``condition``."""
    return F.when(condition, F.col(SIGN)).otherwise(0)


@dataclass(frozen=True)
class ParentReference:
    """A foreign key reference: the append-only parent table ``log`` and the join column ``key``."""

    log: AppendTable
    key: str


def update_totals(
    totals: Table,
    source: KeyedTable,
    group_cols: Sequence[str],
    compute_deltas: Callable[[DataFrame], DataFrame],
    parent: ParentReference | None = None,
) -> None:
    """Idempotently update ``totals`` to the current version of ``source``.

    ``compute_deltas`` takes source rows with a ``sign`` (+1 added, -1 retracted) and returns their
    ``group_cols`` and signed measures, including ``row_count``. Empty groups are removed. With ``parent``, a row
    is counted only once its parent record has arrived. The totals are fully recomputed if the source was rewritten.
    """
    source_version = source.version()
    parent_version = parent and parent.log.version()
    if source_version is None:
        return
    processed_versions = totals.properties()
    latest_versions = {
        "source_version": source_version.number,
        "lookup_version": parent_version and parent_version.number,
    }
    if processed_versions == latest_versions:
        return
    signed_changes = (
        _get_signed_changes(
            source, processed_versions["source_version"], source_version
        )
        if processed_versions
        else None
    )
    if signed_changes is None:
        snapshot = source.read(source_version).withColumn(SIGN, F.lit(1))
        if parent:
            snapshot = drop_orphans(
                snapshot,
                parent.log.read(parent_version).select(parent.key).distinct(),
                parent.key,
            )
        contributions = compute_deltas(snapshot)
    else:
        if parent:
            existing_parents, incoming_parents = parent.log.split_at(
                processed_versions["lookup_version"], parent_version
            )
            signed_changes = drop_orphans(
                signed_changes,
                _read_candidate_keys(
                    existing_parents, signed_changes.select(parent.key)
                ),
                parent.key,
            )
            if (
                processed_versions["lookup_version"]
                != latest_versions["lookup_version"]
            ):
                incoming_keys = incoming_parents.select(parent.key).distinct()
                new_keys = materialize(
                    incoming_keys.join(
                        _read_candidate_keys(existing_parents, incoming_keys),
                        parent.key,
                        "left_anti",
                    ),
                    "parents",
                )
                signed_changes = union_all(
                    [
                        signed_changes,
                        source.rows_with(new_keys, source_version).withColumn(
                            SIGN, F.lit(1)
                        ),
                    ]
                )
        contributions = compute_deltas(signed_changes).unionByName(totals.read())
    aggregated = contributions.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in contributions.columns
            if name not in group_cols
        )
    )
    totals.replace(aggregated.filter(F.col(ROW_COUNT) > 0), latest_versions)


def update_hourly_events(
    warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the hourly counts of views, cart additions, purchases and other events, counting each event once."""
    hourly_totals = Table(
        warehouse.root / "gold" / "hourly_event_counts", HOURLY_EVENTS_SCHEMA
    )
    event_type_by_column = {
        "view_count": "product_view",
        "cart_count": "add_to_cart",
        "purchase_count": "purchase",
        "other_count": None,
    }

    def compute_deltas(events: DataFrame) -> DataFrame:
        return events.filter(F.col("event_time").isNotNull()).select(
            hour_start(F.col("event_time")).alias("hour_start"),
            F.col(SIGN).alias(ROW_COUNT),
            *(
                count_where(F.col("event_type").eqNullSafe(event_type)).alias(name)
                for name, event_type in event_type_by_column.items()
            ),
        )

    def refresh_totals() -> None:
        update_totals(
            hourly_totals,
            warehouse.table(EVENT_STATE.table),
            ["hour_start"],
            compute_deltas,
        )

    refresh_totals()
    upsert_new_rows(warehouse, EVENT_STATE, trigger, after_batch=refresh_totals)
    return hourly_totals.read().drop(ROW_COUNT)


def update_daily_revenue(
    warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the count and revenue of clean orders per day and channel as new order versions arrive."""
    daily_totals = Table(
        warehouse.root / "gold" / "daily_revenue", DAILY_REVENUE_SCHEMA
    )
    customer_ref = ParentReference(warehouse.bronze(CUSTOMERS), CUSTOMERS.id)

    def compute_deltas(orders: DataFrame) -> DataFrame:
        return orders.select(
            date_key(F.col("order_date")).alias("order_date_sk"),
            "channel",
            F.col(SIGN).alias(ROW_COUNT),
            count_where(F.col("total_amount").isNotNull()).alias("priced_orders"),
            (F.col("total_amount") * F.col(SIGN)).alias("revenue"),
        )

    def refresh_totals() -> None:
        update_totals(
            daily_totals,
            warehouse.table(ORDER_STATE.table),
            ["order_date_sk", "channel"],
            compute_deltas,
            customer_ref,
        )

    refresh_totals()
    upsert_new_rows(warehouse, ORDER_STATE, trigger, after_batch=refresh_totals)
    # Amounts that were added and then retracted sum to zero, but a group with no amounts must report null.
    revenue = F.when(F.col("priced_orders") > 0, F.col("revenue")).alias("revenue")
    return daily_totals.read().select(
        "order_date_sk", "channel", F.col(ROW_COUNT).alias("order_count"), revenue
    )


def _get_signed_changes(
    source: KeyedTable, from_version: int, to_version: TableVersion
) -> DataFrame | None:
    """Return the signed changes after ``from_version`` up to ``to_version``, or None if no longer available."""
    if from_version == to_version.number:
        return create_empty_df(source.spark, to_version.schema).withColumn(
            SIGN, F.lit(1)
        )
    changes = source.changes_after(from_version, to_version)
    return None if changes is None else changes.withColumn(SIGN, change_sign())


def _read_candidate_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return distinct keys of ``df`` that may match ``lookup_keys``, using predicate pushdown to skip other pages."""
    return (
        df.filter(build_pushdown_filter(lookup_keys))
        .select(lookup_keys.columns)
        .distinct()
    )
