"""DataFrame helpers for unions, literals, and caching or materializing intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Return a list or dict as a single literal; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from ``records`` that can be evaluated without Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(list(records), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` only if it has fewer partitions than there are cores. Use before expensive parsing."""
    has_too_few_partitions = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if has_too_few_partitions else df


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. This truncates lineage and survives executor loss."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block.

    The cache is populated eagerly, so joins planned inside the block have accurate size statistics:
    Spark broadcasts the data if it is under the broadcast threshold and shuffles otherwise.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
