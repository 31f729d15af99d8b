"""Helpers for applying Python functions to DataFrame partitions in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Rows = Iterable[tuple]

_DECODE_BATCH_ROWS = 512
_OUTPUT_BATCH_BYTES = 2 << 20


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of tuples. It may yield NumPy arrays for array columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _encode(transform(_decode_batches(batches)), arrow_schema),
        spark_schema,
    )


def chunk_by_bytes(rows: Rows, chunk_bytes: int) -> Iterator[list[tuple]]:
    """Group consecutive ``rows`` into chunks, yielding each once its estimated size reaches ``chunk_bytes``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _estimate_bytes(row)
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _DECODE_BATCH_ROWS).columns
                )
            )


def _encode(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(rows, _OUTPUT_BATCH_BYTES):
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*chunk), schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, (tuple, list)):
        return sum(map(_estimate_bytes, value))
    if isinstance(value, (bytes, str)):
        return 8 + len(value)
    return 8 + value.nbytes if isinstance(value, np.ndarray) else 8
