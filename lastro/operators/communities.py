"""Community detection by greedy modularity optimization, with multiple merges per iteration.

Each community selects the neighbour with the highest merge significance (Noack and Rotta,
"Multi-level algorithms for modularity clustering"). Mutual pairs merge. A community that no other selected
merges into its target only if the gain stays positive when all other candidates for that target merge too.
Modularity therefore increases in every iteration, a hub cannot absorb the whole graph, and the graph keeps shrinking.

Under that rule, a hub with too many candidates would absorb only one per iteration. Later iterations therefore
order candidates by descending relative edge weight, and each one's gain accounts only for those before it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.frames import first_per_group
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.operators.sequences import Sequence, total_before
from lastro.session import map_concurrently
from lastro.sources.workspace import materialized

_PASSES_WITHOUT_QUEUES = 10
_SLICES_PER_QUEUE = 4096


def _find_best_neighbours(edges: DataFrame, total_weight: float) -> DataFrame:
    """Return each node's best ``neighbour`` among those whose edge weight exceeds the null-model expectation."""
    strengths = edges.groupBy("node").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    with_strengths = lookup(
        lookup(edges, strengths, "node"),
        strengths.toDF("neighbour", "host_strength"),
        "neighbour",
    )
    expected_weight = F.expr("strength * host_strength") / total_weight
    candidates = with_strengths.withColumn("chance", expected_weight).filter(
        "node != neighbour AND weight > chance"
    )
    # The tie-break is symmetric, so the globally best edge is always selected by both endpoints.
    tie_break = "xxhash64(least(node, neighbour), greatest(node, neighbour))"
    return first_per_group(
        candidates,
        ["node"],
        ["(weight - chance) / sqrt(chance) DESC", tie_break, "neighbour"],
    )


def _select_merges(
    best_neighbours: DataFrame, total_weight: float, use_queues: bool
) -> DataFrame:
    """Return the nodes to merge in this iteration, with the merge target in ``host``."""
    targets = best_neighbours.select(
        F.col("neighbour").alias("node"), F.lit(True).alias("picked")
    ).distinct()
    target_choices = best_neighbours.selectExpr(
        "node AS neighbour", "neighbour AS returned"
    )
    proposals = lookup(
        best_neighbours.join(targets, "node", "left"),
        target_choices,
        "neighbour",
        "left",
    )
    is_mutual_source = F.expr(
        "returned = node AND (strength, node) < (host_strength, neighbour)"
    )
    mutual_sources = proposals.filter(is_mutual_source).select(
        F.col("node").alias("neighbour")
    )
    candidates = lookup(
        proposals.filter(is_mutual_source | F.isnull("picked")),
        mutual_sources,
        "neighbour",
        "left_anti",
    )
    if use_queues:
        priority = F.when(is_mutual_source, -2.0).otherwise(
            -F.col("weight") / F.col("strength")
        )
        queues = Sequence(
            ["neighbour"], ["turn", "node"], F.floor(F.col("turn") * _SLICES_PER_QUEUE)
        )
        candidates = queues.scan(
            materialized(candidates.withColumn("turn", priority)),
            fellows=total_before("strength"),
        )
    else:
        strength_totals = candidates.groupBy("neighbour").agg(
            F.sum("strength").alias("crowd")
        )
        candidates = lookup(candidates, strength_totals, "neighbour").withColumn(
            "fellows", F.expr("crowd - strength")
        )
    improves_modularity = (
        F.col("weight") > F.expr("strength * (host_strength + fellows)") / total_weight
    )
    accepted = candidates.filter(is_mutual_source | improves_modularity)
    return accepted.select("node", F.col("neighbour").alias("host"))


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    targets = merges.select(F.col("node").alias(column), "host")
    return (
        lookup(df, targets, column, "left")
        .withColumn(column, F.coalesce("host", column))
        .drop("host")
    )


def communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by one of its member nodes.

    ``edges`` must contain every edge in both directions and is read several times. Iteration stops when
    no merge of two communities would increase modularity.
    """
    membership = edges.select("node").distinct().withColumn("community", F.col("node"))
    total_weight = edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return membership
    for iteration in itertools.count():
        best_neighbours = materialized(_find_best_neighbours(edges, total_weight))
        merges, metrics = step(
            _select_merges(
                best_neighbours, total_weight, iteration >= _PASSES_WITHOUT_QUEUES
            ),
            made=F.count("*"),
        )
        if not metrics["made"]:
            break
        merged = _relabel_nodes(
            _relabel_nodes(edges, "node", merges), "neighbour", merges
        )
        merged = merged.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
        edges, membership = map_concurrently(
            edges.sparkSession,
            materialized,
            [merged, _relabel_nodes(membership, "community", merges)],
        )
    return membership
