"""Registry for looking up query entry points by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    app,
    customers,
    dashboard,
    ingestion,
    quality,
    sales,
    support,
    tables,
)

MODULES = (tables, dashboard, sales, customers, support, app, quality, ingestion)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
