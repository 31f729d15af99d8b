"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the smallest hash among itself and its neighbours. This
shrinks each component by a constant factor in expectation, so even a long chain converges in a logarithmic
number of iterations, and fully contracted components need no further work. Each hash seed is used for two
consecutive iterations, which fully contracts a star of any size: the hub merges into the node with the smallest
hash, then the remaining nodes do the same. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import materialize
from tillhouse.operators.skew import lookup_join


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by one of the component's nodes."""
    edges = materialize(_to_undirected_edges(df, src_col, dst_col), "edges")
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_merge_targets(edges, seed=len(mappings) // 2), "merges")
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "low", mappings[-1]), "high", mappings[-1]
        )
        edges = materialize(_to_undirected_edges(contracted, "low", "high"), "edges")

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _to_undirected_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = df.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    return edges.filter(F.col("low") != F.col("high")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into. Map-side aggregation avoids skew on high-degree nodes."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("low", "high")
    ]
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.node", "offer.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if any."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    relabelled = lookup_join(df, targets, column, "left").withColumn(
        column, F.coalesce("_target", column)
    )
    return relabelled.select(df.columns)
