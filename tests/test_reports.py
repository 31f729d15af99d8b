"""Test reports against small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, write_tables
from tillhouse.queries import app, customers, dashboard, quality, sales, support, tables


def records(columns, *rows):
    def cast_value(name, value):
        return Decimal(value) if value and name.endswith(("amount", "price")) else value

    return [
        {
            "ingested_at": at(90),
            **{
                name: cast_value(name, value)
                for name, value in zip(columns.split(), row)
            },
        }
        for row in rows
    ]


def to_decimals(*amounts):
    return [amount and Decimal(amount) for amount in amounts]


SHOP_TABLES = {
    "raw_customers": records(
        "customer_id segment country updated_at",
        (1, "regular", "Panamá", at(1)),
        (1, "vip", "Panamá", at(62)),
        (2, "vip", "panama", at(32)),
    ),
    "raw_products": records("product_id category", (1, "hogar"), (2, "moda")),
    "raw_orders": records(
        "order_id customer_id total_amount channel order_date",
        (1, 1, "10.01", "web", at(1)),
        (2, 1, "10", "web", at(1)),
        (3, 2, "10"),
        (4, 2, "10"),
        (5, 2, None),
    ),
    "raw_order_items": records(
        "order_item_id order_id product_id quantity unit_price",
        (1, 1, 1, 2, "3"),
        (2, 1, 2, 1, "4"),
        (3, 2, 1, 1, "10.02"),
        (4, 3, 1, -1, "10"),
    ),
    "raw_payments": records(
        "payment_id order_id payment_method status amount created_at",
        (2, 1, "cash", "failed", "10.01", at(1)),
        (1, 1, "paypal", "approved", "10", at(2)),
        (3, 2, "cash", "approved", "4", at(1)),
        (4, 3, "paypal", "refunded", "10", at(1)),
        (5, 4, "paypal", "approved", "11", at(1)),
    ),
    "raw_support_tickets": records(
        "ticket_id customer_id status created_at updated_at",
        (1, 1, "closed", at(1), at(3)),
        (2, 1, "open", at(1), at(9)),
        (3, 1, "closed", at(3), at(2)),
    ),
    "raw_app_events": records(
        "event_id session_id event_type event_time customer_id",
        ("1", "s", "add_to_cart", at(1)),
        ("2", "s", "product_view", at(2), 2),
        ("3", "s", "purchase", at(3)),
        ("4", "s", "add_to_cart", at(4), 1),
        ("5", "s", "purchase", at(4)),
        ("6", "t", "purchase", at(1)),
    ),
}

EXPECTED = {
    sales.order_settlement: [
        (1, Decimal("10.01"), 2, 0, *to_decimals("10", "0", "0.01"), "settled"),
        (2, 10, 1, 1, 4, 0, 6, "underpaid"),
        (3, 10, 1, 0, 0, 10, 10, "unpaid"),
        (4, 10, 1, 1, 11, 0, -1, "overpaid"),
        (5, None, 0, 0, 0, 0, None, "unknown"),
    ],
    quality.order_total_reconciliation: [
        (1, Decimal("10.01"), 2, *to_decimals("10", "0.01"), "match"),
        (2, 10, 1, *to_decimals("10.02", "-0.02"), "mismatch"),
        (3, 10, 0, None, None, "no_lines"),
        (4, 10, 0, None, None, "no_lines"),
        (5, None, 0, None, None, "no_lines"),
    ],
    sales.payment_retry_outcomes: [
        ("Cash", 2, 1, 1, 1, 2, 1.0),
        ("PayPal", 2, 0, 0, 0, 1, None),
    ],
    tables.fact_payment_attempts: [
        (2, 1, -1, "Cash", Decimal("10.01"), "Failed", 1, 2, False, False, None),
        (1, 1, -1, "PayPal", 10, "Approved", 2, 2, True, True, "Failed"),
        (3, 2, -1, "Cash", 4, "Approved", 1, 1, False, True, None),
        (4, 3, -1, "PayPal", 10, "Refunded", 1, 1, False, True, None),
        (5, 4, -1, "PayPal", 11, "Approved", 1, 1, False, True, None),
    ],
    customers.segment_month_end_counts: [
        (date(2026, 3, 1), "Regular", "Panamá", 1),
        (date(2026, 4, 1), "Regular", "Panamá", 1),
        (date(2026, 4, 1), "VIP", "Panama", 1),
        (date(2026, 5, 1), "VIP", "Panamá", 1),
        (date(2026, 5, 1), "VIP", "Panama", 1),
    ],
    dashboard.customers_by_country_folded: [("Panama", 2)],
    support.ticket_backlog_daily: [
        (at(1).date(), 2, 0, 2),
        (at(2).date(), 0, 0, 2),
        (at(3).date(), 1, 2, 1),
    ],
    dashboard.dashboard_slice_totals: [
        (
            bool(year),
            bool(channel),
            bool(category),
            year,
            channel,
            category,
            orders,
            1,
            units,
            Decimal(revenue),
        )
        for year in (2026, None)
        for channel in ("Web", None)
        for category, orders, units, revenue in (
            ("Hogar", 2, 3, "16.02"),
            ("Moda", 1, 1, "4"),
            (None, 2, 4, "20.02"),
        )
    ],
    app.session_funnel: [
        ("s", 1, 5, at(2), at(4), at(4), 3),
        ("t", None, 1, None, None, None, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES))


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, shop, report):
    assert_same_rows(report(spark, shop), EXPECTED[report])


def test_milestones_use_superseded_versions_and_attribute_payment_to_its_latest_order(
    spark, tmp_path
):
    raw_tables = {
        "raw_customers": records("customer_id", (1,)),
        "raw_orders": records(
            "order_id customer_id order_date status updated_at",
            (1, 1, at(2), "shipped", at(4)),
            (1, 1, at(2), "shipped", at(3)),
            (1, 1, at(2), "cancelled", at(5)),
            (2, 1, at(2), "completed", None),
        ),
        "raw_payments": records(
            "payment_id order_id status updated_at",
            (1, 1, "approved", at(1)),
            (1, 2, "refunded", at(6)),
        ),
    }
    assert_same_rows(
        tables.fact_order_milestones(spark, str(write_tables(tmp_path, raw_tables))),
        [
            (
                1,
                1,
                None,
                at(2),
                "Cancelled",
                None,
                at(3),
                None,
                at(5),
                None,
                None,
                24.0,
                None,
            ),
            (
                2,
                1,
                None,
                at(2),
                "Completed",
                at(1),
                None,
                None,
                None,
                at(6),
                -24.0,
                None,
                None,
            ),
        ],
    )


def test_cohort_retention_includes_month_zero_and_customers_without_orders(
    spark, tmp_path
):
    january = date(2026, 1, 1)
    april = date(2026, 4, 1)
    raw_tables = {
        "raw_customers": records(
            "customer_id signup_date updated_at",
            (1, january, at(1)),
            (1, date(2026, 4, 30), at(2)),
            (2, april, at(1)),
            (3, january, at(1)),
            (4, None, at(1)),
        ),
        "raw_orders": records(
            "order_id customer_id order_date total_amount",
            (1, 1, at(62), "5"),
            (2, 1, at(63), "-1"),
            (3, 1, at(1), None),
            (4, 4, at(1), "9"),
            (5, 3, None, "9"),
        ),
    }
    assert_same_rows(
        customers.signup_cohort_retention(
            spark, str(write_tables(tmp_path, raw_tables))
        ),
        [
            (january, 0, 1, 0, 0, 0, 0.0),
            (april, -1, 2, 1, 1, 0, 0.5),
            (april, 0, 2, 0, 0, 0, 0.0),
            (april, 1, 2, 1, 2, 4, 0.5),
        ],
    )


@pytest.fixture(scope="module")
def visits(tmp_path_factory):
    events = [
        ("early", "product_view", 1, at(2), 1),
        ("early", "add_to_cart", 1, at(2)),
        ("early", "purchase", 1, at(6)),
        ("switch", "product_view", 1, at(5), 1),
        ("switch", "add_to_cart", 9, at(6)),
        ("switch", "purchase", 1, at(7)),
        ("guest", "purchase", 9, at(1)),
        ("guest", "product_view", 9, at(2)),
        ("guest", "add_to_cart", 9, at(3)),
        ("before signup", "product_view", None, at(1), 1),
        ("stranger", "product_view", 1, at(3), 7),
        ("no view", "add_to_cart", 2, at(3), 1),
        (None, "product_view", 2, at(3), 1),
    ]
    events_with_ids = ((str(event_id), *event) for event_id, event in enumerate(events))
    raw_tables = {
        "raw_customers": records(
            "customer_id segment updated_at", (1, "regular", at(2)), (1, "vip", at(5))
        ),
        "raw_products": records(
            "product_id product_name category", (1, "lamp", "hogar"), (2, "hat", "moda")
        ),
        "raw_app_events": records(
            "event_id session_id event_type product_id event_time customer_id",
            *events_with_ids,
        ),
    }
    return str(write_tables(tmp_path_factory.mktemp("visits"), raw_tables))


def test_product_funnel_conversion_requires_view_and_cart_of_same_product(
    spark, visits
):
    assert_same_rows(
        app.product_funnel(spark, visits),
        [(1, "Lamp", "Hogar", 3, 1, 1, 0, 1 / 3), (9, None, None, 1, 1, 0, 1, 0.0)],
    )


def test_session_is_attributed_to_segment_as_of_first_view(spark, visits):
    assert_same_rows(
        app.funnel_by_segment(spark, visits),
        [
            ("Regular", 1, 1, 1, 1.0),
            ("VIP", 1, 1, 1, 1.0),
            ("anonymous", 1, 1, 0, 0.0),
            ("unknown", 2, 0, 0, 0.0),
        ],
    )
