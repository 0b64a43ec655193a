"""Weighted PageRank of an undirected graph, by power iteration with momentum.

An undirected graph has real eigenvalues, so each iteration can over-relax by a fixed factor (second-order
Richardson iteration; Golub and Varga, 1961). With a damping of 0.85, the error then decays by a factor of 0.56
per iteration instead of 0.85. Several iterations run as one Spark query and reuse one shuffle of the edges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.frames import union_by_name
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.sources.workspace import materialized

_ITERATIONS_PER_QUERY = 6
_MAX_QUERIES = 100


def symmetrize_edges(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """Expand each undirected edge into two directed edges with columns ``node``, ``neighbour`` and ``weight``."""
    return edges.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)",
        f"{weight} AS weight",
    )


def _propagate_scores(
    state: DataFrame, edges_with_loops: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration. Self-loops with a null weight carry each node's own state forward."""
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    self_loop_aggs = [
        F.expr(f"max(IF(weight IS NULL, {name}, NULL)) AS {name}")
        for name in ("score", "before")
    ]
    return (
        lookup(
            edges_with_loops,
            state.selectExpr("node AS neighbour", "strength", "score", "before"),
            "neighbour",
        )
        .groupBy("node")
        .agg(
            F.count("weight").alias("degree"),
            F.sum("weight").alias("strength"),
            (teleport + damping * F.expr("sum(score * weight / strength)")).alias(
                "inflow"
            ),
            *self_loop_aggs,
        )
        .withColumns(
            {
                "before": F.col("score"),
                "score": F.col("before") + relaxation * F.expr("inflow - before"),
            }
        )
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each ``node`` with its ``degree``, ``strength`` (sum of edge weights) and PageRank ``score``.

    ``edges`` is the output of ``symmetrize_edges``. The scores sum to 1, and each has a relative error of
    at most ``tolerance``: per unit of strength, the error is bounded by the largest residual between
    a score and its inflow, divided by 1 - ``damping``.
    """
    nodes, graph_stats = step(
        edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        ),
        size=F.count("*"),
        strength=F.sum("strength"),
    )
    if not graph_stats["size"]:
        return nodes.withColumn("score", F.lit(0.0))

    teleport = (1 - damping) / graph_stats["size"]
    edges_with_loops = materialized(
        union_by_name([edges, nodes.selectExpr("node", "node AS neighbour")])
    )
    state = nodes.withColumns(
        dict.fromkeys(("score", "before"), F.col("strength") / graph_stats["strength"])
    )
    for _ in range(_MAX_QUERIES):
        for _ in range(_ITERATIONS_PER_QUERY):
            state = _propagate_scores(state, edges_with_loops, teleport, damping)
        state, convergence_stats = step(
            state,
            gap=F.expr("max(abs(inflow - before) / strength)"),
            score=F.expr("min(inflow / strength)"),
        )
        if (
            convergence_stats["gap"] / (1 - damping)
            <= tolerance * convergence_stats["score"]
        ):
            return state.selectExpr("node", "degree", "strength", "inflow AS score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")
