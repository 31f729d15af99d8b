"""Tests that approximate aggregates match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import run_reference_sql
from tillhouse.entities import BUSINESS_ENTITIES
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.queries import app, dashboard, quality, support
from tillhouse.reports.estimates import most_viewed_products

EXACT_CATEGORY_COUNTS_SQL = """
    SELECT category, period, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
    FROM (SELECT *, unnest([coalesce(strftime(order_date, '%Y-%m'), 'unknown'), 'all']) AS period FROM described_lines)
    GROUP BY ALL
"""
SORTED_RESOLUTION_TIMES_SQL = """
    SELECT priority, list(resolution_time_days ORDER BY resolution_time_days)
    FROM fact_support_tickets
    WHERE resolution_time_days IS NOT NULL
    GROUP BY ALL
"""
EXACT_PROFILE_SQL = "[count(*), count(*) - count({0}), count(*) FILTER (trim({0}::TEXT, ' ') = ''), count(DISTINCT {0})]"
EXACT_VIEW_COUNTS_SQL = """
    SELECT product_id, count(*)
    FROM silver_app_events
    WHERE event_type = 'product_view' AND product_id IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request, sample_data, odd_data, empty_data):
    return str(
        {"sample": sample_data / "sf0.1", "odd": odd_data, "empty": empty_data}[
            request.param
        ]
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_reports_heavy_hitters(result_df, view_counts):
    rows = result_df.collect()
    total = sum(view_counts.values())
    assert {
        product for product, count in view_counts.items() if count >= 0.002 * total
    } <= {row.product_id for row in rows}
    for product, estimate, total_views in rows:
        assert total_views == total
        assert (
            view_counts[product]
            >= 0.001 * total
            >= abs(estimate - view_counts[product])
        )


def test_orders_and_customers_per_category(spark, data):
    estimated = {
        row[:2]: row[2:]
        for row in dashboard.approx_orders_by_category(spark, data).collect()
    }
    exact = run_reference_sql(EXACT_CATEGORY_COUNTS_SQL, data)
    assert estimated == {
        row[:2]: (row[2], approx_count(row[3]), approx_count(row[4])) for row in exact
    }


def test_column_profile(spark, data):
    expected = {}
    for entity in BUSINESS_ENTITIES:
        select_list = ", ".join(map(EXACT_PROFILE_SQL.format, entity.columns))
        (profiles,) = run_reference_sql(
            f"SELECT {select_list} FROM {entity.bronze_table}", data
        )
        expected |= {
            (entity.name, name): (*exact[:3], approx_count(exact[3]))
            for name, exact in zip(entity.columns, profiles)
        }
    assert {
        row[:2]: row[2:] for row in quality.bronze_column_profile(spark, data).collect()
    } == expected


def test_resolution_quantiles(spark, data):
    exact = dict(run_reference_sql(SORTED_RESOLUTION_TIMES_SQL, data))
    result_df = support.approx_resolution_quantiles(spark, data)
    assert dict(result_df.select("priority", "ticket_count").collect()) == {
        key: len(days) for key, days in exact.items()
    }
    for priority, count, *estimates in result_df.collect():
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            ranks = [
                rank
                for rank, days in enumerate(exact[priority], start=1)
                if days == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_most_viewed_products(spark, data):
    assert_reports_heavy_hitters(
        app.approx_top_viewed_products(spark, data),
        dict(run_reference_sql(EXACT_VIEW_COUNTS_SQL, data)),
    )


def test_most_viewed_products_when_cardinality_far_exceeds_sketch_size(spark):
    count = 400_000
    product_expr = "CASE WHEN id % 5 = 0 THEN -(id % 500) WHEN id % 5 = 1 THEN -(id % 1005) ELSE id END AS product_id"
    events = spark.range(count).selectExpr(product_expr, "'product_view' AS event_type")
    view_counts = Counter(
        {0: -(n % 500), 1: -(n % 1005)}.get(n % 5, n) for n in range(count)
    )
    assert_reports_heavy_hitters(most_viewed_products(events), view_counts)


def test_hll_sketch_of_a_million_values_stays_small(spark):
    sketch_df = spark.range(1_000_000).agg(
        distinct_sketch(F.col("id")).alias("summary")
    )
    size_bytes, estimate = sketch_df.select(
        F.length("summary"), F.hll_sketch_estimate("summary")
    ).first()
    assert size_bytes < 17_000 and estimate == approx_count(1_000_000)
