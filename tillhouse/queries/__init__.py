"""Query entry points. Each takes a SparkSession and a location, and returns a DataFrame.

The location is a warehouse root or a plain directory of Bronze tables (see ``Warehouse.open``).
The ``sql`` directory has DuckDB SQL reference implementations for most queries; see ``definitions``.
"""
