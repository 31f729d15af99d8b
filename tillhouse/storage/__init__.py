"""Versioned Parquet tables with atomic commits on shared storage."""
