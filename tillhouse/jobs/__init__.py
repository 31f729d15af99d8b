"""Scheduled batch jobs. Each reads from a warehouse and writes its results back to it."""
