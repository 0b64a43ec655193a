"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond").

The iteration count grows logarithmically with the longest path, and the edge count never increases.
High-degree nodes need only a pre-aggregated minimum rather than a full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.sources.workspace import materialized


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component. Roots have no row."""
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialized(oriented_edges.filter("high != low"))
    while True:
        contracted = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, metrics = step(contracted, moved=F.count_if("moved"))
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
