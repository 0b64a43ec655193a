"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame

# Spark's default broadcast threshold.
_SMALL_BYTES = 10 * 2**20

# Spark's default minimum split size, and the smallest partition worth a task when per-row work is expensive.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_PARTITION_BYTES = 32 * 2**10


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Repartition the result before grouping it if all inputs may be partitioned by the same key.
    Spark 4.1 can skip that shuffle and then fail to align the partitions, which splits groups.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_group(
    rows: DataFrame, keys: list[str], order: list[str], count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows of each group by the SQL sort keys, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``count`` rows from
    each input partition.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {count}"
    )


def first_per_group(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return top_per_group(rows, keys, order, 1, "_position").drop("_position")


def block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier that prevents predicate pushdown.

    A pushed-down filter inlines every expression it depends on, which is very expensive when the
    expression parses an entire document.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame. For a scan, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for a single task. Such a scan leaves most cores idle."""
    return estimated_bytes(rows) <= _SMALL_BYTES


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan too small for Spark to split across all cores, ahead of expensive per-row work."""
    size_bytes = estimated_bytes(scan)
    num_partitions = min(
        scan.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_PARTITION_BYTES,
    )
    return (
        scan.repartition(num_partitions)
        if num_partitions > max(1, size_bytes // _MIN_SPLIT_BYTES)
        else scan
    )
