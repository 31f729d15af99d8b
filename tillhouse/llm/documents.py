"""Document keys and helpers for joining operator results back to documents.

Ids may be null or duplicated, so results use a composite key of the id and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.presence import bitmap_filtered_join

KEY_COLUMNS = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash long"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's key columns and its ``text`` as bytes."""
    return documents.select(*_key_expressions(), text_bytes().alias("text"))


def join_by_document_key(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the materialized ``results_df`` (one row per key) to ``documents``, shuffling only candidate matches.

    The input columns are nested in a ``document`` struct to avoid column name collisions.
    """
    null_safe_key = {
        "has_id": F.col("doc_id").isNotNull(),
        "doc_id": F.coalesce("doc_id", F.lit(0)),
    }
    keyed_df = documents.select(
        *_key_expressions(), F.struct("*").alias("document")
    ).withColumns(null_safe_key)
    return bitmap_filtered_join(
        keyed_df, results_df.withColumns(null_safe_key), [*KEY_COLUMNS, "has_id"], how
    ).drop(*KEY_COLUMNS, "has_id")


def anti_join_by_document_key(documents: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the ``documents`` whose key isn't in the materialized ``results_df``."""
    return join_by_document_key(
        documents, results_df.select(KEY_COLUMNS), "anti"
    ).select("document.*")


def _key_expressions() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    ]
