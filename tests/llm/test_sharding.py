from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from lastro.llm.jobs import document_shards
from lastro.llm.sharding import (
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, stored


def assert_exact_layout(assignments: list[tuple[int, int]], num_shards: int) -> None:
    sizes = [
        len(assignments) // num_shards + (shard < len(assignments) % num_shards)
        for shard in range(num_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population_counts = np.array([3, 5, 2])
    num_trials = 6_000
    observed = Counter(
        tuple(sample_hypergeometric(rng, population_counts, 4))
        for _ in range(num_trials)
    )
    for outcome, count in observed.items():
        expected = (
            num_trials
            * math.prod(map(math.comb, population_counts, outcome))
            / math.comb(10, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)
    assert len(observed) == 11


def test_per_task_allocations_form_consistent_matrix_at_trillion_row_scale():
    source_sizes = np.array([6, 0, 1, 2, 1]) * 10**11
    target_sizes = np.full(8, 10**12 // 8)
    allocation, offsets = map(
        np.array,
        zip(
            *[
                sample_allocation_row(source_sizes, target_sizes, source, 3)
                for source in range(5)
            ],
            strict=True,
        ),
    )
    assert (allocation.sum(axis=1) == source_sizes).all() and (
        allocation.sum(axis=0) == target_sizes
    ).all()
    assert (offsets == allocation.cumsum(axis=0) - allocation).all()


def test_shards_spanning_multiple_tasks_are_balanced_and_shuffled(spark, setting):
    setting("spark.sql.shuffle.partitions", 12)
    rows = sorted(
        shuffle_into_shards(spark.range(20_002, numPartitions=5), 3).collect()
    )
    assert [row.id for row in rows] == list(range(20_002))
    assert_exact_layout([(row.shard, row.slot) for row in rows], 3)
    positions = np.array([row.slot * 3 + row.shard for row in rows])
    assert abs(np.corrcoef(np.arange(len(rows)), positions)[0, 1]) < 0.03
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
    first_shard = [
        row.id for row in sorted(rows, key=lambda row: row.slot) if row.shard == 0
    ]
    assert abs((np.diff(first_shard) > 0).mean() - 0.5) < 0.02


def test_shuffle_is_deterministic_per_seed(spark, small_dir):
    ids_df = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id")
    baseline_rows, same_seed_rows, other_seed_rows = (
        sorted(shuffle_into_shards(ids_df, 4, seed).collect()) for seed in (1, 1, 2)
    )
    assert baseline_rows == same_seed_rows != other_seed_rows


def test_layout_is_exact_when_parallelism_drops_between_count_and_shuffle(
    spark, setting, tmp_path
):
    spark.range(1_000, numPartitions=16).write.parquet(str(tmp_path / "rows"))
    sharded_df = shuffle_into_shards(spark.read.parquet(str(tmp_path / "rows")), 3)
    setting("spark.sql.leafNodeDefaultParallelism", 1)
    assert_exact_layout([row[1:] for row in sharded_df.collect()], 3)


@pytest.mark.parametrize("shards", [1, 40])
def test_handles_edge_cases_and_column_name_collisions(spark, shards):
    corpus_df = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None, *[7] * (len(EDGE_CASE_TEXTS) - 1)],
        shard="old",
        target="t",
        row="r",
    )
    sharded_df = shuffle_into_shards(corpus_df, shards)
    assert sharded_df.columns == ["doc_id", "text", "target", "row", "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter(row[:4] for row in sharded_rows) == Counter(
        map(tuple, corpus_df.drop("shard").collect())
    )
    assert_exact_layout([row[4:] for row in sharded_rows], shards)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 10), str(tmp_path / "shards"))
    assert [
        row["slot"]
        for row in spark.read.parquet(f"{tmp_path}/shards/shard=3").collect()
    ] == list(range(10))


def test_report_includes_all_documents(spark, medium_dir):
    report = index_by_id(document_shards(spark, medium_dir))
    assert_exact_layout([(row["shard"], row["slot"]) for row in report.values()], 40)
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(medium_dir, "documents")
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in report.items()
    } == {doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()}
