"""Tillhouse: a layered retail warehouse (Bronze, Silver, Gold) built from plain Spark jobs."""

__version__ = "0.1.0"
