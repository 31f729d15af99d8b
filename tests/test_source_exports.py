"""Test that synthetic exports using the order system's source column names load through to Gold."""

from __future__ import annotations

from tests.comparing import assert_same_rows
from tests.made_up import write_landing_file
from tillhouse.jobs.source_exports import SOURCE_NAMES, load_source_exports


def test_source_column_names_match_exactly_and_load_is_idempotent(spark, warehouse):
    write_landing_file(
        warehouse,
        "products_1.csv",
        "ProductID,SKU,UnitPrice,CATEGORY",
        "1,a,n/d,hogar",
        "2,A,3,moda",
        "3,a,3,moda",
    )
    for _ in range(2):
        totals = load_source_exports(spark, warehouse.root.path, SOURCE_NAMES)
    column_stats = {
        (row.table_name, row.column_name): tuple(row)[2:] for row in totals.collect()
    }
    expected = {
        "product_id": (3, 0, 3),
        "sku": (3, 0, 2),
        "current_unit_price": (3, 1, 1),
        "category": (3, 3, 0),
    }
    assert {name: column_stats["dim_product", name] for name in expected} == expected
    assert column_stats["fact_orders", "quantity"] == (0, 0, 0)
    rescued = warehouse.read("raw_products").select("product_id", "rescued_data")
    assert_same_rows(rescued, [(1, '{"unit_price":"n/d"}'), (2, None), (3, None)])
