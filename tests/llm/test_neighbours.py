from __future__ import annotations

import numpy as np
import pytest

from lastro.llm.jobs import embedding_neighbours
from lastro.llm.neighbours import find_nearest_neighbours
from lastro.llm.projection_index import (
    KdTree,
    Projection,
    ProjectionIndex,
    chi_square_quantile,
)
from tests.llm.corpus import stored

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Compute recall@k against brute force, using row indices as vector IDs. Also validate scores and ordering."""
    hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        dot_products = np.where(
            np.arange(len(vectors)) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [dot_products[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-dot_products, kind="stable")[:k])
        )
    return hits / k / len(query_ids)


@pytest.mark.parametrize(
    "probability, freedom, value",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, freedom, value):
    assert chi_square_quantile(probability, freedom) == pytest.approx(value, abs=1e-3)


def test_kd_tree_radius_query_returns_all_matching_leaves_with_few_false_positives():
    points, queries = np.random.default_rng(0).normal(size=(2, 2_000, 3))
    tree = KdTree.fit(points, 64)
    leaf_ids = tree.leaf_of(points)
    candidates = set(
        zip(*tree.leaves_within(queries, np.full(2_000, 0.1)), strict=True)
    )
    query_indices, point_indices = (
        np.square(queries[:, None] - points).sum(axis=2) <= 0.1
    ).nonzero()
    assert set(
        zip(query_indices, leaf_ids[point_indices], strict=True)
    ) <= candidates and len(candidates) < 0.1 * 64 * len(queries)
    assert set(np.bincount(leaf_ids)) == {31, 32}


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 96)).repeat(80, axis=0) + rng.normal(
        0, 0.2, (8_000, 96)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = Projection(12, radius=1.0, stretch=chi_square_quantile(0.97, 12))
    queries = vectors[::80]
    index = ProjectionIndex(np.arange(8_000), vectors, projection)
    query_indices, vec_ids, _, num_verified = index.search(
        queries, None, 10, floors=np.full(100, -np.inf)
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                vec_id in ground_truth[i]
                for i, vec_id in zip(query_indices, vec_ids, strict=True)
            ]
        )
        > 0.95
    )
    assert num_verified < 0.05 * len(queries) * len(vectors)


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1_500, 16)) * rng.lognormal(0, 0.5, (1_500, 1))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        shard_bytes=2**16,
        block_queries=30,
    )
    assert recall(neighbours_df.collect(), vectors, 5) >= 0.95


def test_breaks_ties_by_lowest_id_among_many_duplicates(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 800)"), 3, shard_bytes=2**15
    ).drop("score")
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (800, 1, 0),
        (800, 2, 1),
        (800, 3, 2),
    ]


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 4.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 4)], VECTORS_SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS score")
    assert sorted(
        map(tuple, find_nearest_neighbours(vectors_df, vectors_df).collect())
    ) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 0, -2.0),
        (1, 2, 2, -2.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -2.0),
    ]
    assert (
        find_nearest_neighbours(vectors_df.limit(0), vectors_df).collect()
        == find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect()
        == []
    )


def test_recall_on_embeddings_table(spark, large_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                stored(large_dir, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert recall(embedding_neighbours(spark, large_dir).collect(), vectors, 20) >= 0.95
