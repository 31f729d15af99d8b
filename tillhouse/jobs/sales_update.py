"""Incrementally update the sales fact table by recomputing only the order lines that new Bronze rows can affect."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    CUSTOMERS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.frames import cached, union_all
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.changes import CHANGE_TYPE, SUPERSEDED, diff_snapshots
from tillhouse.operators.integrity import drop_orphans
from tillhouse.operators.latest import get_latest_for_keys
from tillhouse.operators.pruning import build_pushdown_filter
from tillhouse.plans import facts, silver
from tillhouse.plans.catalog import TABLES
from tillhouse.warehouse import Warehouse

FACT = TABLES["fact_orders"]
# Source entities of the fact table, parents before children.
SOURCES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
# Fact table property that tracks the last processed version of each Bronze table.
APPLIED_LOADS = "applied_loads"

Bronze = Mapping[Entity, DataFrame]
# Each Bronze table split into (rows already applied to the fact table, new rows).
SplitBronze = Mapping[Entity, tuple[DataFrame, DataFrame]]


def store_sales_as_of(warehouse: Warehouse, cutoff: datetime) -> None:
    """Rebuild the sales fact table using only the Bronze rows ingested before ``cutoff``."""
    bronze_as_of = {
        entity: df.filter(~_ingested_since(cutoff))
        for entity, df in _read_bronze(warehouse).items()
    }
    warehouse.table(FACT.name).replace(
        _build_sales_fact(bronze_as_of), {"description": FACT.description}
    )


def update_sales(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Apply loads ingested at or after ``since`` to the sales fact table and return the changed rows.

    The table must already include all earlier loads; the result then matches a full refresh. Each changed row has a
    ``change_type`` and its new values, or its old values if it was deleted. Reapplying a load is a no-op.

    Only the first update after a rebuild scans Bronze using ``since``. Later updates read only the loads appended
    after the previous update, regardless of their ingestion timestamp.
    """
    fact_table = warehouse.table(FACT.name)
    bronze_tables = {entity: warehouse.bronze(entity) for entity in SOURCES}
    applied_versions = fact_table.properties().get(APPLIED_LOADS)
    versions = {entity: bronze_tables[entity].version() for entity in SOURCES}
    bronze = {
        entity: bronze_tables[entity].read(versions[entity]) for entity in SOURCES
    }
    properties = {
        APPLIED_LOADS: {
            entity.name: version and version.number
            for entity, version in versions.items()
        }
    }

    def split_bronze(entity: Entity) -> tuple[DataFrame, DataFrame]:
        if applied_versions:
            return bronze_tables[entity].split_at(
                applied_versions[entity.name], versions[entity]
            )
        return bronze[entity].filter(~_ingested_since(since)), bronze[entity].filter(
            _ingested_since(since)
        )

    def get_latest_records(entity: Entity, ids: DataFrame) -> DataFrame:
        return get_latest_for_keys(
            ids, bronze[entity], lambda df: silver.latest_records(df, entity)
        )

    with (
        _find_affected_lines(
            bronze, {entity: split_bronze(entity) for entity in SOURCES}
        ) as line_ids,
        cached(get_latest_records(ORDER_ITEMS, line_ids)) as lines_df,
        cached(
            get_latest_records(ORDERS, silver.distinct_ids(lines_df, ORDERS))
        ) as orders_df,
    ):
        customers_df = bronze[CUSTOMERS].filter(
            build_pushdown_filter(orders_df.select(CUSTOMERS.id))
        )
        products_df = bronze[PRODUCTS].filter(
            build_pushdown_filter(lines_df.select(PRODUCTS.id))
        )
        recomputed_df = _build_sales_fact(
            {
                CUSTOMERS: customers_df,
                PRODUCTS: products_df,
                ORDER_ITEMS: lines_df,
                ORDERS: orders_df,
            }
        )
        fact_table.patch(
            diff_snapshots(
                fact_table.rows_with(line_ids), recomputed_df, fact_table.key
            ),
            properties,
        )
    version = fact_table.version()
    changes_df = fact_table.changes_after(version.number - 1, version).filter(
        F.col(CHANGE_TYPE) != SUPERSEDED
    )
    return changes_df.select(*FACT.schema.fieldNames(), CHANGE_TYPE)


@contextmanager
def _find_affected_lines(bronze: Bronze, parts: SplitBronze) -> Iterator[DataFrame]:
    """Yield the ids of order lines that have a new version, belong to an affected order or reference a new product.

    An order is affected if it has a new version or references a new customer. Each set of ids is cached so that
    a small set can be pushed down as a filter on the child table scan.
    """
    affected_ids: dict[Entity, DataFrame] = {}
    with ExitStack() as cache_stack:
        for entity in SOURCES:
            processed_df, new_df = parts[entity]
            if entity.parents:
                child_dfs = [
                    _find_children(bronze[entity], entity, affected_ids[parent])
                    for parent in entity.parents
                ]
                ids = union_all(
                    df.select(entity.id) for df in (new_df, *child_dfs)
                ).distinct()
            else:
                incoming_ids = silver.distinct_ids(new_df, entity).dropna()
                ids = incoming_ids.join(
                    silver.distinct_ids(
                        processed_df.filter(build_pushdown_filter(incoming_ids)), entity
                    ),
                    entity.id,
                    "anti",
                )
            affected_ids[entity] = cache_stack.enter_context(cached(ids))
        yield affected_ids[ORDER_ITEMS]


def _find_children(
    bronze_df: DataFrame, entity: Entity, parent_ids: DataFrame
) -> DataFrame:
    (foreign_key,) = parent_ids.columns
    key_pairs_df = (
        bronze_df.filter(build_pushdown_filter(parent_ids))
        .select(entity.id, foreign_key)
        .distinct()
    )
    return drop_orphans(key_pairs_df, parent_ids, foreign_key)


def _build_sales_fact(bronze: Bronze) -> DataFrame:
    product_ids, customer_ids = (
        silver.distinct_ids(bronze[entity], entity) for entity in (PRODUCTS, CUSTOMERS)
    )
    lines_df = silver.sellable_lines(
        bronze[ORDER_ITEMS], product_ids, ["order_id", "unit_price"]
    )
    return facts.sales(lines_df, silver.orders(bronze[ORDERS], customer_ids)).to(
        FACT.schema
    )


def _read_bronze(warehouse: Warehouse) -> Bronze:
    return {entity: warehouse.read(entity.bronze_table) for entity in SOURCES}


def _ingested_since(cutoff: datetime) -> Column:
    return F.col(INGESTED_AT) >= timestamp_literal(cutoff)
