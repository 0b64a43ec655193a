"""Approximate nearest neighbours by inner product, over any number of vectors and queries.

The index is one kd-tree over projected vectors (see ``projection_index``). Its upper levels, fitted on a sample,
divide all vectors into regions, and a task builds the lower levels of one region. A query first searches the
region that it falls in. The worst neighbour found there says how far it has to look, and it then visits only
the regions that the stopping test cannot rule out.

A region that is crowded with copies, or with queries, is dealt by id into shards and blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.projection_index import (
    KdTree,
    Projection,
    ProjectionIndex,
    chi_square_quantile,
)
from lastro.llm.tasks import Batches, map_batches
from lastro.operators.frames import union_by_name, top_per_group
from lastro.operators.iteration import step
from lastro.sources.workspace import materialized

SHARD_BYTES = 32 * 2**20
BLOCK_QUERIES = 4096
MAX_SAMPLE = 2**18

_SAMPLE_PER_REGION = 256

# Queries are routed in groups that make at most so many pairs of a query and a region.
_ROUTED_PAIRS = 2**17


def _prepare_vectors(rows: DataFrame) -> tuple[DataFrame, dict]:
    """``id`` and ``vector`` of the rows that take part, stored, with their number, size and greatest length."""
    vectors = rows.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    finite = "forall(vector, part -> coalesce(abs(part) < double('inf'), false))"
    valid = vectors.filter(
        f"id IS NOT NULL AND {finite} AND exists(vector, part -> part != 0)"
    )
    return step(
        valid.groupBy("id").agg(F.max("vector").alias("vector")),
        rows=F.count("*"),
        row_bytes=F.expr("nvl(8 * max(size(vector)), 0) + 128"),
        radius=F.expr(
            "nvl(max(aggregate(vector, 0D, (length, part) -> hypot(length, part))), 1)"
        ),
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _batch_by_dimension(batches: Batches, most: int = BLOCK_QUERIES) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for alike in (batch.filter(lengths == length) for length in np.unique(lengths)):
            yield from (
                alike[start : start + most] for start in range(0, len(alike), most)
            )


@dataclass(frozen=True)
class _Regions:
    """The upper levels of the tree."""

    projection: Projection
    tree: KdTree

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        projection: Projection,
        regions: float,
        sample_share: float,
    ) -> _Regions:
        def project(batches: Batches) -> Iterator[Sequence]:
            for batch in _batch_by_dimension(batches):
                yield batch["id"], list(
                    projection.of_vectors(_to_matrix(batch["vector"]))
                )

        sample = vectors.filter(
            F.pmod(F.xxhash64("id"), F.lit(2**40)) < sample_share * 2**40
        )
        points = (
            map_batches(sample, project, "id bigint, point array<double>")
            .toArrow()
            .sort_by("id")["point"]
        )
        matrix = (
            points.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, projection.dimensions)
        )
        return cls(projection, KdTree.fit(matrix, regions))

    def filed(self, vectors: DataFrame) -> DataFrame:
        def assign(batches: Batches) -> Iterator[Sequence]:
            for batch in _batch_by_dimension(batches):
                yield *batch.columns, self.tree.leaf_of(
                    self.projection.of_vectors(_to_matrix(batch["vector"]))
                )

        return map_batches(
            vectors, assign, "id bigint, vector array<double>, region int"
        )

    def visits(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Each query with its own region, or else with every other region that may beat the query's ``floor``."""

        def route(batches: Batches) -> Iterator[Sequence]:
            for batch in _batch_by_dimension(
                batches, max(1, _ROUTED_PAIRS // len(self.tree.axes))
            ):
                matrix = _to_matrix(batch["vector"])
                reach = self.projection.reach(matrix, batch["floor"].to_numpy())
                rows, regions = self.tree.leaves_within(
                    self.projection.of_queries(matrix), -reach if at_home else reach
                )
                for start in range(
                    0 if at_home else len(batch), len(rows), BLOCK_QUERIES
                ):
                    part = slice(start, start + BLOCK_QUERIES)
                    yield *batch.take(rows[part]).columns, regions[part]

        return map_batches(
            queries, route, "id bigint, vector array<double>, floor double, region int"
        )

    def parts(self, rows: DataFrame, rows_per_part: float) -> np.ndarray:
        """Into how many parts the rows of each region have to be dealt."""
        counted = rows.groupBy("region").count().toArrow()
        counts = np.bincount(
            counted[0].to_numpy(), counted[1].to_numpy(), len(self.tree.axes)
        )
        return np.ceil(counts / rows_per_part).astype(np.int64)


def _partition_into_cells(
    vectors: DataFrame, shards: np.ndarray, visits: DataFrame, blocks: np.ndarray
) -> DataFrame:
    """A partition for each shard of a region's vectors with each block of its visitors."""
    cells = shards * blocks
    layout = {
        "region": np.arange(len(cells)),
        "shards": shards,
        "blocks": blocks,
        "first": cells.cumsum() - cells,
    }
    # A row per region, and there are no more regions than sampled points.
    layout = F.broadcast(
        vectors.sparkSession.createDataFrame(pa.table(layout)).filter(
            "shards * blocks > 0"
        )
    )

    def placed(rows: DataFrame, own: str, every: str) -> DataFrame:
        places = (
            f"pmod(hash(id), {own}s) AS {own}",
            f"explode(sequence(0, {every}s - 1)) AS {every}",
        )
        cell = "int(first + shard * blocks + block) AS cell"
        return (
            rows.join(layout, "region")
            .selectExpr("*", *places)
            .selectExpr(cell, *rows.columns)
        )

    both = union_by_name(
        [placed(vectors, "shard", "block"), placed(visits, "block", "shard")]
    )
    return both.withColumn("length", F.size("vector")).repartitionById(
        max(1, int(cells.sum())), "cell"
    )


def _search_cells(
    cells: DataFrame, projection: Projection, count: int, skip_own_id: bool
) -> DataFrame:
    def answer(cell: pa.Table) -> pa.Table:
        (cell,) = cell.sort_by("id").combine_chunks().to_batches()
        stored = cell.filter(cell["floor"].is_null())
        asked = cell.filter(cell["floor"].is_valid())
        found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(stored) and len(asked):
            index = ProjectionIndex(
                stored["id"].to_numpy(), _to_matrix(stored["vector"]), projection
            )
            query_ids = asked["id"].to_numpy()
            floors = asked["floor"].to_numpy()
            own_ids = query_ids if skip_own_id else None
            asking, ids, scores, _ = index.search(
                _to_matrix(asked["vector"]), own_ids, count, floors
            )
            found = query_ids[asking], ids, scores
        return pa.table(list(found), names=["query_id", "vec_id", "score"])

    return cells.groupBy("cell", "length").applyInArrow(
        answer, "query_id bigint, vec_id bigint, score double"
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    *,
    confidence: float = 0.97,
    projections: int = 12,
    skip_own_id: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_queries: int = BLOCK_QUERIES,
    max_sample: int = MAX_SAMPLE,
    seed: int = 0,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``count`` best finds, or of all if fewer.

    Both frames have ``vec_id`` and ``embedding``. The regions are fitted on about ``max_sample`` vectors at most,
    but every vector is indexed, and each true neighbour is found with a probability of at least ``confidence``.
    The score is the inner product in double precision, and ties go to the smaller id.

    A row takes no part if its id or vector is null, or if the vector is empty, zero, or holds null, NaN or
    infinity. Of rows that share an id, the greatest vector counts. Only vectors of equal length are compared.
    """
    if count < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "Expected count >= 1, projections >= 1 and 0 < confidence < 1."
        )
    (vectors, size), (queries, _) = _prepare_vectors(vectors), _prepare_vectors(queries)
    projection = Projection(
        projections, size["radius"], chi_square_quantile(confidence, projections), seed
    )
    shard_rows = shard_bytes / size["row_bytes"]
    to_keep_busy = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        size["rows"] / (50 * count),
    )
    wanted = min(max(1, to_keep_busy, 2 * size["rows"] / shard_rows), max_sample / 8)
    sample_share = min(_SAMPLE_PER_REGION * wanted, max_sample) / max(size["rows"], 1)
    regions = _Regions.fit(vectors, projection, wanted, sample_share)
    filed = materialized(regions.filed(vectors))
    shards = regions.parts(filed, shard_rows)

    def search(asking: DataFrame, at_home: bool) -> DataFrame:
        visits = regions.visits(asking, at_home)
        blocks = regions.parts(visits, min(block_queries, shard_rows))
        return _search_cells(
            _partition_into_cells(filed, shards, visits, blocks),
            projection,
            count,
            skip_own_id,
        )

    def best(found: DataFrame) -> DataFrame:
        return top_per_group(
            found, ["query_id"], ["score DESC", "vec_id"], count, "rank"
        )

    at_home = materialized(
        best(search(queries.withColumn("floor", F.lit(-math.inf)), at_home=True))
    )
    floors = at_home.filter(F.col("rank") == count).selectExpr(
        "query_id AS id", "score AS floor"
    )
    elsewhere = search(
        queries.join(floors, "id", "left").fillna({"floor": -math.inf}), at_home=False
    )
    return best(at_home.drop("rank").union(elsewhere)).select(
        "query_id", "rank", "vec_id", "score"
    )
