"""Refresh the dashboard's materialized measures and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.plans import shortcuts
from tillhouse.reports.dashboard import MEASURE_INPUTS, all_measures
from tillhouse.reports.estimates import monthly_category_summaries
from tillhouse.storage.tables import Table
from tillhouse.warehouse import SnapshotReader, Warehouse


def refresh_measures(warehouse: Warehouse) -> DataFrame:
    """Compute all twelve measures in one query over a consistent Gold snapshot and overwrite their table."""
    reader = warehouse.consistent_reader()
    reader.share(*MEASURE_INPUTS)
    measures = Table(warehouse.root / "gold" / "dashboard_measures")
    measures.replace(all_measures({name: reader(name) for name in MEASURE_INPUTS}))
    return measures.read()


def refresh_category_summaries(warehouse: Warehouse) -> DataFrame:
    """Overwrite the monthly sketches used to estimate distinct orders and customers for any period."""
    reader = SnapshotReader(warehouse)
    summaries = Table(warehouse.root / "gold" / "category_month_summaries")
    summaries.replace(
        monthly_category_summaries(
            reader("fact_orders"), shortcuts.product_labels(reader)
        )
    )
    return summaries.read()
