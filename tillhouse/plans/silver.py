"""Silver tables: one cleaned row per source record, with orphan removal cascading from customers to child tables.

Records are deduplicated by primary key only. A shared email or SKU, or a second payment on an order,
is valid business data and is retained.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    APP_EVENTS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SUPPORT_TICKETS,
    Entity,
)
from tillhouse.functions import vocabularies
from tillhouse.functions.money import beyond_tolerance, void_if_negative
from tillhouse.functions.text import clean_email, clean_phone, title_case
from tillhouse.operators.integrity import drop_orphans
from tillhouse.operators.latest import get_latest_rows, get_latest_without_column
from tillhouse.operators.rules import Rule
from tillhouse.operators.running import count_before, with_running_aggregates
from tillhouse.operators.skew import HeavyKeys, lookup_join

CLEANERS: Mapping[Entity, Mapping[str, Callable[[Column], Column]]] = {
    CUSTOMERS: {
        "full_name": title_case,
        "email": clean_email,
        "phone": clean_phone,
        "country": vocabularies.COUNTRY,
        "segment": vocabularies.SEGMENT,
    },
    PRODUCTS: {
        "product_name": title_case,
        "category": vocabularies.CATEGORY,
        "unit_price": void_if_negative,
        "status": vocabularies.PRODUCT_STATUS,
    },
    ORDERS: {"channel": vocabularies.CHANNEL, "status": vocabularies.ORDER_STATUS},
    ORDER_ITEMS: {},
    PAYMENTS: {
        "payment_method": vocabularies.PAYMENT_METHOD,
        "status": vocabularies.PAYMENT_STATUS,
    },
    SUPPORT_TICKETS: {
        "status": vocabularies.TICKET_STATUS,
        "priority": vocabularies.TICKET_PRIORITY,
    },
    APP_EVENTS: {"event_type": vocabularies.EVENT_TYPE},
}

# Row-level data quality rules for each Silver table. They run after cleaning, so some can only
# fail if the cleaning logic itself has a bug.
RULES: Mapping[Entity, tuple[Rule, ...]] = {
    CUSTOMERS: (
        Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
        Rule("valid_email_format", "email IS NULL OR email LIKE '%@%.%'"),
    ),
    PRODUCTS: (
        Rule("valid_product_id", "product_id IS NOT NULL", "drop"),
        Rule("non_negative_price", "unit_price IS NULL OR unit_price >= 0"),
    ),
    ORDERS: (
        Rule("valid_order_id", "order_id IS NOT NULL", "drop"),
        Rule("valid_customer_reference", "customer_id IS NOT NULL"),
        Rule("non_negative_total", "total_amount IS NULL OR total_amount >= 0"),
    ),
    ORDER_ITEMS: (
        Rule("valid_order_item_id", "order_item_id IS NOT NULL", "drop"),
        Rule("valid_quantity", "quantity > 0", "drop"),
        Rule("valid_unit_price", "unit_price IS NULL OR unit_price > 0"),
    ),
    PAYMENTS: (
        Rule("valid_payment_id", "payment_id IS NOT NULL", "drop"),
        Rule("valid_amount", "amount IS NULL OR amount >= 0"),
    ),
    SUPPORT_TICKETS: (Rule("valid_ticket_id", "ticket_id IS NOT NULL", "drop"),),
}

# Sort keys for the payment attempts within an order (ascending, nulls first).
ATTEMPT_ORDER = ("created_at", "payment_id")


def clean(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's cleaners to the columns present in ``df``. Supports streaming DataFrames."""
    cleaners = {
        name: cleaner
        for name, cleaner in CLEANERS[entity].items()
        if name in df.columns
    }
    return df.withColumns(
        {name: cleaner(F.col(name)) for name, cleaner in cleaners.items()}
    )


def distinct_ids(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct IDs in the entity's change log."""
    return df.select(entity.id).distinct()


def latest_records(
    bronze: DataFrame,
    entity: Entity,
    needed: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest raw version per non-null ID, with all columns or, if given, at least the ``needed`` ones.

    Deduplication runs before any other filter, so there is no fallback to an older version if the latest is rejected.
    """
    precedence = entity.precedence if needed is None else entity.precedence_for(needed)
    return get_latest_rows(
        bronze.filter(F.col(entity.id).isNotNull()),
        [entity.id],
        precedence,
        **aggregates,
    )


def customers(bronze: DataFrame) -> DataFrame:
    """Clean every delivered version without deduplicating, because the customer history is built from them."""
    return clean(bronze.to(CUSTOMERS.delivered_schema), CUSTOMERS)


def products(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each product. Negative prices are set to null and flagged."""
    had_invalid_price = F.coalesce(F.col("unit_price") < 0, F.lit(False))
    return clean(
        latest_records(bronze, PRODUCTS).withColumn(
            "had_invalid_price", had_invalid_price
        ),
        PRODUCTS,
    )


def orders(
    bronze: DataFrame, customer_ids: DataFrame, needed: Sequence[str] = ORDERS.columns
) -> DataFrame:
    """Return the latest version of each order, if it references a known customer."""
    latest_orders = latest_records(bronze, ORDERS, ["customer_id", *needed])
    return drop_orphans(clean(latest_orders, ORDERS), customer_ids, "customer_id")


def sellable_lines(
    bronze: DataFrame,
    product_ids: DataFrame,
    needed: Sequence[str] = ORDER_ITEMS.columns,
) -> DataFrame:
    """Return the latest version of each order line, if it has a positive quantity and references a known product."""
    order_lines = latest_records(
        bronze, ORDER_ITEMS, ["product_id", "quantity", *needed]
    )
    return drop_orphans(
        order_lines.filter(F.col("quantity") > 0), product_ids, "product_id"
    )


def order_items(
    bronze: DataFrame, order_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Return the ``sellable_lines`` that belong to a valid order."""
    return drop_orphans(sellable_lines(bronze, product_ids), order_ids, "order_id")


def cleaned_payments(bronze: DataFrame) -> DataFrame:
    """Return the cleaned latest version of each payment, including orphans."""
    return clean(latest_records(bronze, PAYMENTS), PAYMENTS)


def checked_payments(bronze: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Return payments for valid orders, flagging amounts that differ from the order total beyond the tolerance."""
    attempts = lookup_join(
        cleaned_payments(bronze),
        silver_orders.select("order_id", "total_amount"),
        "order_id",
    )
    is_mismatch = beyond_tolerance(F.col("amount") - F.col("total_amount"))
    return attempts.withColumn("amount_mismatch_flag", is_mismatch).drop("total_amount")


def payments(
    bronze: DataFrame, silver_orders: DataFrame, heavy_orders: HeavyKeys | None = None
) -> DataFrame:
    """Return ``checked_payments`` with the attempts numbered chronologically within each order."""
    attempt_column = "payment_attempt_number"
    attempts = checked_payments(bronze, silver_orders)
    with_prior_counts = with_running_aggregates(
        attempts,
        ["order_id"],
        ATTEMPT_ORDER,
        {attempt_column: count_before()},
        heavy_orders,
    )
    return with_prior_counts.withColumn(
        attempt_column, (F.col(attempt_column) + 1).cast("int")
    )


def support_tickets(bronze: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, if it references a known customer."""
    tickets = clean(latest_records(bronze, SUPPORT_TICKETS), SUPPORT_TICKETS)
    return drop_orphans(tickets, customer_ids, "customer_id")


def tickets_without_bodies(bronze: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return ``support_tickets`` without ``body``, which is shuffled only to break ties between versions."""
    versions = bronze.filter(F.col(SUPPORT_TICKETS.id).isNotNull())
    tickets = get_latest_without_column(
        versions, SUPPORT_TICKETS.id, SUPPORT_TICKETS.precedence, "body"
    )
    return drop_orphans(clean(tickets, SUPPORT_TICKETS), customer_ids, "customer_id")
