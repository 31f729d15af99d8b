"""Catalog of all Silver and Gold tables: their schemas, keys, data quality rules and build functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING, Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.entities import (
    AMOUNT,
    APP_EVENTS,
    COUNT,
    CUSTOMERS,
    DATE,
    DOUBLE,
    BOOLEAN,
    ID,
    INT,
    LINE_AMOUNT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRICE,
    PROCESSED_AT,
    PRODUCTS,
    SUPPORT_TICKETS,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from tillhouse.operators.rules import Rule
from tillhouse.plans import dimensions, facts, funnels, shortcuts, silver
from tillhouse.plans.current_state import (
    EVENT_STATE,
    ORDER_STATE,
    PAYMENT_STATE,
    PRODUCT_STATE,
    CurrentState,
)

if TYPE_CHECKING:
    from tillhouse.warehouse import SnapshotReader

Layer = Literal["silver", "gold"]


@dataclass(frozen=True, eq=False, kw_only=True)
class TableSpec:
    """A table definition. The output of ``build`` is conformed to the columns and types of ``schema``.

    A table without a ``key`` is an append-only log. If ``stamped`` is set, each row also stores a processing timestamp.
    If ``dated_by`` names a date key or timestamp column, the table is partitioned by month on that column.
    """

    name: str
    layer: Layer
    description: str
    schema: StructType
    key: Sequence[str]
    build: Callable[[SnapshotReader], DataFrame]
    rules: Sequence[Rule] = ()
    stamped: bool = False
    dated_by: str | None = None

    @property
    def stored_schema(self) -> StructType:
        return (
            extend_schema(self.schema, **{PROCESSED_AT: TIMESTAMP})
            if self.stamped
            else self.schema
        )


def _build_state_table_spec(
    state: CurrentState, layer: Layer, description: str
) -> TableSpec:
    return TableSpec(
        name=state.table,
        layer=layer,
        description=description,
        schema=state.schema,
        key=[state.entity.id],
        build=lambda read: state.winners(read(state.entity.bronze_table)),
    )


_SILVER = [
    TableSpec(
        name="silver_customers",
        layer="silver",
        description="Every delivered version of every customer, cleaned.",
        schema=CUSTOMERS.delivered_schema,
        key=[],
        build=lambda read: silver.customers(read("raw_customers")),
        rules=silver.RULES[CUSTOMERS],
        stamped=True,
    ),
    TableSpec(
        name="silver_products",
        layer="silver",
        description="The latest version of each product, cleaned.",
        schema=schema_of(
            product_id=ID,
            sku=TEXT,
            product_name=TEXT,
            category=TEXT,
            description=TEXT,
            unit_price=PRICE,
            had_invalid_price=BOOLEAN,
            status=TEXT,
            created_at=TIMESTAMP,
            updated_at=TIMESTAMP,
            ingested_at=TIMESTAMP,
        ),
        key=["product_id"],
        build=lambda read: silver.products(read("raw_products")),
        rules=silver.RULES[PRODUCTS],
        stamped=True,
    ),
    TableSpec(
        name="silver_orders",
        layer="silver",
        description="The latest version of each order of a known customer, cleaned.",
        schema=ORDERS.delivered_schema,
        key=["order_id"],
        build=lambda read: silver.orders(
            read("raw_orders"), shortcuts.customer_ids(read)
        ),
        rules=silver.RULES[ORDERS],
        stamped=True,
    ),
    TableSpec(
        name="silver_order_items",
        layer="silver",
        description="The latest version of each line with a clean order, a known product and a positive quantity.",
        schema=ORDER_ITEMS.delivered_schema,
        key=["order_item_id"],
        build=lambda read: silver.order_items(
            read("raw_order_items"),
            shortcuts.order_ids(read),
            shortcuts.product_ids(read),
        ),
        rules=silver.RULES[ORDER_ITEMS],
        stamped=True,
    ),
    TableSpec(
        name="silver_payments",
        layer="silver",
        description="The latest version of each payment of a clean order, numbered and checked against its total.",
        schema=extend_schema(
            PAYMENTS.schema,
            payment_attempt_number=INT,
            amount_mismatch_flag=BOOLEAN,
            ingested_at=TIMESTAMP,
        ),
        key=["payment_id"],
        build=lambda read: silver.payments(
            read("raw_payments"),
            read("silver_orders"),
            read.heavy_keys("order_id", PAYMENTS),
        ),
        rules=silver.RULES[PAYMENTS],
        stamped=True,
    ),
    TableSpec(
        name="silver_support_tickets",
        layer="silver",
        description="The latest version of each support ticket of a known customer, cleaned.",
        schema=SUPPORT_TICKETS.delivered_schema,
        key=["ticket_id"],
        build=lambda read: silver.support_tickets(
            read("raw_support_tickets"), shortcuts.customer_ids(read)
        ),
        rules=silver.RULES[SUPPORT_TICKETS],
        stamped=True,
    ),
    _build_state_table_spec(
        EVENT_STATE, "silver", "One row per app event, with a standard event type."
    ),
    _build_state_table_spec(
        ORDER_STATE, "silver", "The latest version of each order, orphans included."
    ),
    _build_state_table_spec(
        PAYMENT_STATE,
        "silver",
        "The state of each payment after its last change at the source.",
    ),
]

_CALENDAR_SCHEMA = schema_of(
    date_sk=INT,
    calendar_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    day=INT,
    day_of_week=INT,
    day_name=TEXT,
    is_weekend=BOOLEAN,
)

_DIMENSIONS = [
    TableSpec(
        name="dim_customer",
        layer="gold",
        description="Every version of each customer, valid from start_at until end_at (null while open).",
        schema=extend_schema(CUSTOMERS.schema, start_at=TIMESTAMP, end_at=TIMESTAMP),
        key=["customer_id", "start_at"],
        build=lambda read: dimensions.customer_history(
            read("silver_customers"), read.heavy_keys("customer_id", CUSTOMERS)
        ),
    ),
    TableSpec(
        name="dim_customer_current",
        layer="gold",
        description="The open version of each customer; the one side of a dashboard's customer relations.",
        schema=schema_of(
            customer_id=ID,
            full_name=TEXT,
            email=TEXT,
            phone=TEXT,
            city=TEXT,
            country=TEXT,
            segment=TEXT,
            signup_date=DATE,
        ),
        key=["customer_id"],
        build=shortcuts.open_customer_versions,
    ),
    TableSpec(
        name="dim_customer_tracked",
        layer="gold",
        description="The spells during which a customer kept the same segment, city and country.",
        schema=schema_of(
            customer_id=ID,
            start_at=TIMESTAMP,
            end_at=TIMESTAMP,
            segment=TEXT,
            city=TEXT,
            country=TEXT,
            full_name=TEXT,
            email=TEXT,
            phone=TEXT,
            version_count=COUNT,
        ),
        key=["customer_id", "start_at"],
        build=lambda read: dimensions.tracked_customer_history(
            shortcuts.customer_versions(read), read.heavy_keys("customer_id", CUSTOMERS)
        ),
    ),
    TableSpec(
        name="customer_segment_changes",
        layer="gold",
        description="Each move of a customer from one segment to another.",
        schema=schema_of(
            customer_id=ID,
            full_name=TEXT,
            last_segment=TEXT,
            new_segment=TEXT,
            start_date=TIMESTAMP,
            end_date=TIMESTAMP,
            change_date=TIMESTAMP,
        ),
        key=["customer_id", "start_date"],
        build=lambda read: dimensions.segment_changes(
            shortcuts.customer_versions(read), read.heavy_keys("customer_id", CUSTOMERS)
        ),
    ),
    TableSpec(
        name="dim_product",
        layer="gold",
        description="Each product with its present attributes and catalogue price; no history is kept.",
        schema=schema_of(
            product_id=ID,
            sku=TEXT,
            product_name=TEXT,
            category=TEXT,
            description=TEXT,
            current_unit_price=PRICE,
            status=TEXT,
            created_at=TIMESTAMP,
            updated_at=TIMESTAMP,
        ),
        key=["product_id"],
        build=lambda read: dimensions.products(read("silver_products")),
    ),
    _build_state_table_spec(
        PRODUCT_STATE,
        "gold",
        "The product dimension, kept current by upserts between refreshes.",
    ),
    TableSpec(
        name="dim_date",
        layer="gold",
        description="One row per day of the years 2020 to 2030.",
        schema=_CALENDAR_SCHEMA,
        key=["date_sk"],
        build=lambda read: dimensions.calendar(read.spark),
    ),
    TableSpec(
        name="dim_date_from_data",
        layer="gold",
        description="One row per day from the first to the last business date.",
        schema=_CALENDAR_SCHEMA,
        key=["date_sk"],
        build=lambda read: dimensions.business_calendar(
            read("silver_orders"),
            shortcuts.payments_of_clean_orders(read),
            shortcuts.tickets_without_bodies(read),
        ),
    ),
]

_FACTS = [
    TableSpec(
        name="fact_orders",
        layer="gold",
        description="Sales, one row per order line. order_total_amount repeats on each line of an order.",
        schema=schema_of(
            order_item_id=ID,
            order_id=ID,
            customer_id=ID,
            product_id=ID,
            order_date_sk=INT,
            order_date=TIMESTAMP,
            channel=TEXT,
            order_status=TEXT,
            quantity=INT,
            historical_unit_price=PRICE,
            line_total_amount=LINE_AMOUNT,
            order_total_amount=AMOUNT,
            created_at=TIMESTAMP,
        ),
        key=["order_item_id"],
        build=lambda read: facts.sales(
            shortcuts.lines_for_order_join(read), read("silver_orders")
        ),
        dated_by="order_date_sk",
    ),
    TableSpec(
        name="fact_order_headers",
        layer="gold",
        description="One row per order, with the segment, city and country its customer had at the time.",
        schema=schema_of(
            order_id=ID,
            customer_id=ID,
            order_date_sk=INT,
            order_date=TIMESTAMP,
            channel=TEXT,
            order_status=TEXT,
            total_amount=AMOUNT,
            version_start_at=TIMESTAMP,
            segment=TEXT,
            city=TEXT,
            country=TEXT,
        ),
        key=["order_id"],
        build=lambda read: facts.order_headers(
            read("silver_orders"),
            shortcuts.customer_versions(read),
            read.heavy_keys("customer_id", CUSTOMERS, ORDERS),
        ),
        dated_by="order_date_sk",
    ),
    TableSpec(
        name="fact_order_milestones",
        layer="gold",
        description="One row per order, with when it was first paid, shipped, completed, cancelled and refunded.",
        schema=schema_of(
            order_id=ID,
            customer_id=ID,
            channel=TEXT,
            order_date=TIMESTAMP,
            order_status=TEXT,
            paid_at=TIMESTAMP,
            shipped_at=TIMESTAMP,
            completed_at=TIMESTAMP,
            cancelled_at=TIMESTAMP,
            refunded_at=TIMESTAMP,
            hours_to_pay=DOUBLE,
            hours_to_ship=DOUBLE,
            hours_to_complete=DOUBLE,
        ),
        key=["order_id"],
        build=lambda read: facts.order_milestones(
            read("silver_orders"), read("raw_orders"), read("raw_payments")
        ),
        dated_by="order_date",
    ),
    TableSpec(
        name="fact_payments",
        layer="gold",
        description="One row per payment attempt, failed and refunded ones included.",
        schema=schema_of(
            payment_id=ID,
            order_id=ID,
            payment_date_sk=INT,
            payment_date=TIMESTAMP,
            payment_method=TEXT,
            amount=AMOUNT,
            payment_status=TEXT,
            created_at=TIMESTAMP,
        ),
        key=["payment_id"],
        build=lambda read: facts.payments(shortcuts.payments_of_clean_orders(read)),
        dated_by="payment_date_sk",
    ),
    TableSpec(
        name="fact_payment_attempts",
        layer="gold",
        description="The payments numbered within their order, to tell first attempts from retries.",
        schema=schema_of(
            payment_id=ID,
            order_id=ID,
            payment_date_sk=INT,
            payment_method=TEXT,
            amount=AMOUNT,
            payment_status=TEXT,
            payment_attempt_number=INT,
            attempt_count=COUNT,
            is_retry=BOOLEAN,
            is_last_attempt=BOOLEAN,
            previous_status=TEXT,
        ),
        key=["payment_id"],
        build=lambda read: facts.payment_attempts(
            shortcuts.payments_of_clean_orders(read),
            read.heavy_keys("order_id", PAYMENTS),
        ),
        dated_by="payment_date_sk",
    ),
    TableSpec(
        name="fact_support_tickets",
        layer="gold",
        description="One row per support ticket, with the days it took to close.",
        schema=schema_of(
            ticket_id=ID,
            customer_id=ID,
            created_date_sk=INT,
            created_at=TIMESTAMP,
            updated_at=TIMESTAMP,
            subject=TEXT,
            ticket_status=TEXT,
            priority=TEXT,
            resolution_time_days=DOUBLE,
        ),
        key=["ticket_id"],
        build=lambda read: facts.support_tickets(
            shortcuts.tickets_without_bodies(read)
        ),
        dated_by="created_date_sk",
    ),
    TableSpec(
        name="app_sessions",
        layer="gold",
        description="One row per app session, with the times at which it viewed, carted and purchased.",
        schema=schema_of(
            session_id=TEXT,
            customer_id=ID,
            event_count=COUNT,
            viewed_at=TIMESTAMP,
            carted_at=TIMESTAMP,
            purchased_at=TIMESTAMP,
            steps_reached=INT,
        ),
        key=["session_id"],
        build=lambda read: funnels.sessions(
            read("silver_app_events"), read.heavy_keys("session_id", APP_EVENTS)
        ),
    ),
]

TABLES: Mapping[str, TableSpec] = {
    spec.name: spec for spec in (*_SILVER, *_DIMENSIONS, *_FACTS)
}

# The star schema that the dashboard imports.
DASHBOARD_TABLES = (
    "dim_customer",
    "dim_customer_current",
    "dim_date",
    "dim_product",
    "fact_orders",
    "fact_payments",
    "fact_support_tickets",
    "customer_segment_changes",
)

# Star schema relationships: for each fact table, its dimensions and the foreign key to each.
STAR_SCHEMA: Mapping[str, Mapping[str, str]] = {
    "fact_orders": {
        "dim_date": "order_date_sk",
        "dim_product": "product_id",
        "dim_customer_current": "customer_id",
    },
    "fact_payments": {"dim_date": "payment_date_sk"},
    "fact_support_tickets": {
        "dim_date": "created_date_sk",
        "dim_customer_current": "customer_id",
    },
}
