"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric communication matrix.

See Gustedt, "Randomized permutations in a coarse grained parallel environment". Entry (i, j) of the matrix
is the number of rows that partition i sends to target j. Sampling it with the correct marginals, then permuting
each partition before the exchange and each target after it, makes every row order equally likely.

A target is a range of slots within a shard, about as large as an input partition, so a shard may be
much larger than a task. The matrix is never materialized: each task derives its own row from the seed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.llm.tasks import Batches, map_batches, ensure_deterministic
from lastro.llm.tokens import counts_to_offsets


def compute_balanced_sizes(total: int, num_parts: int) -> np.ndarray:
    """Split ``total`` into ``num_parts`` sizes that differ by at most one, largest first."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def sample_hypergeometric(
    rng: np.random.Generator, category_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    numpy's own sampler is limited to a billion items. This one selects each item with equal probability, then
    corrects the surplus or shortfall the same way, or by sampling individual items once it is small. Every step
    treats all items alike, so the distribution is exact.
    """
    sampled = np.zeros_like(category_counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = category_counts - sampled if shortfall > 0 else sampled
        if abs(shortfall) > len(category_counts):
            adjustment = rng.binomial(pool, abs(shortfall) / pool.sum())
        else:
            indices = rng.choice(pool.sum(), abs(shortfall), replace=False)
            adjustment = np.bincount(
                pool.cumsum().searchsorted(indices, "right"),
                minlength=len(category_counts),
            )
        sampled += np.sign(shortfall) * adjustment
    return sampled


def sample_allocation_row(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row counts sent to each target by this source partition and by all preceding ones.

    The sources are bisected repeatedly. Each split has its own seed, so all tasks compute the same result for it.
    """
    low = 0
    high = len(source_sizes)
    allocation = target_sizes
    preceding_counts = np.zeros_like(target_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            allocation,
            int(source_sizes[low:middle].sum()),
        )
        if source_id < middle:
            high, allocation = middle, left_counts
        else:
            low = middle
            allocation = allocation - left_counts
            preceding_counts = preceding_counts + left_counts
    return allocation, preceding_counts


def _count_partition_rows(df: DataFrame) -> np.ndarray:
    counts = dict(df.groupBy(F.spark_partition_id()).count().collect())
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ],
        np.int64,
    )


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle the rows, adding a zero-based ``shard`` and a contiguous ``slot`` position within that shard.

    Shard sizes differ by at most one; with fewer rows than shards, the last shards are empty. Rows are assigned
    by position rather than content, so nulls, long texts and duplicates need no special handling and there is
    no key skew. The result is deterministic for the same files, partitions and seed.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = ensure_deterministic(df.drop("shard", "slot"))
    source_sizes = _count_partition_rows(df)
    num_tasks = max(
        len(source_sizes), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    targets_per_shard = -(-num_tasks // num_shards)
    layout = np.array(
        [
            compute_balanced_sizes(size, targets_per_shard)
            for size in compute_balanced_sizes(source_sizes.sum(), num_shards)
        ]
    )
    target_sizes = layout.ravel()
    first_slots = (layout.cumsum(axis=1) - layout).ravel()

    def assign_targets(batches: Batches) -> Iterator[Sequence]:
        source_id = TaskContext.get().partitionId()
        expected_rows = (
            int(source_sizes[source_id]) if source_id < len(source_sizes) else 0
        )
        allocation, preceding_counts = sample_allocation_row(
            source_sizes, target_sizes, source_id, seed
        )
        permutation = np.random.default_rng([seed, source_id, source_id]).permutation(
            expected_rows
        )
        target_offsets = counts_to_offsets(allocation)
        rows_seen = 0
        for batch in batches:
            positions = permutation[rows_seen : rows_seen + len(batch)]
            rows_seen = rows_seen + len(batch)
            if rows_seen <= expected_rows:
                target_ids = target_offsets.searchsorted(positions, "right") - 1
                yield batch["row"], target_ids, preceding_counts[
                    target_ids
                ] + positions - target_offsets[target_ids], first_slots[target_ids]
        if rows_seen != expected_rows:
            raise RuntimeError(
                f"Partition {source_id} had {expected_rows} rows when it was counted, and now has {rows_seen}."
            )

    packed_df = df.select(F.struct("*").alias("row"))
    routing_schema = StructType.fromDDL("target int, arrival bigint, first_slot bigint")
    routed_df = map_batches(
        packed_df, assign_targets, StructType([*packed_df.schema, *routing_schema])
    )
    repartitioned_df = routed_df.repartitionById(len(target_sizes), "target")
    permutation_window = Window.partitionBy("target").orderBy(
        F.xxhash64(F.lit(seed), "target", "arrival"), "arrival"
    )
    slot = F.col("first_slot") + F.row_number().over(permutation_window) - 1
    return repartitioned_df.withColumn("slot", slot).selectExpr(
        "row.*", f"int(target DIV {targets_per_shard}) AS shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories. Each file holds a sorted range of slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
