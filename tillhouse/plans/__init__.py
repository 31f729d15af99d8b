"""Transformations that define the Silver and Gold tables, as functions from DataFrames to a DataFrame."""
