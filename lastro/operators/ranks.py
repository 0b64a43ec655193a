"""Exact order statistics without sorting a whole group, or a whole table, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.joins import lookup
from lastro.operators.sequences import WindowMeasure, Sequence, total_before
from lastro.sources.workspace import materialized

_SLICES_PER_E_FOLD = 100


def compute_value_ranks(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct numeric value, with the counts that determine its rank.

    ``equal`` counts the rows with that value, ``below`` those with a smaller value and ``size`` all
    rows in the group. Equal values are aggregated before the shuffle, then sliced on a
    logarithmic scale, each slice 1% wide. The keys must not be null; wrap nullable keys in a struct.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    slice_id = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _SLICES_PER_E_FOLD
    )
    ranked_df = Sequence(keys, [value_col], slice_id).scan(
        histogram, below=total_before("equal")
    )
    return lookup(
        ranked_df, histogram.groupBy(*keys).agg(F.sum("equal").alias("size")), keys
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate the output of ``compute_value_ranks`` to the value at a 1-based position in ascending order."""
    return F.max(F.when(F.col("below") < position, F.col(value_col)))


def compute_running_measures(
    df: DataFrame,
    order_by: list[str],
    keys: list[str] | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Compute window measures in any sort order, over the whole table or per key.

    Range partitions serve as slices, so hot keys and long runs of equal values are split as well.
    They are materialized because recomputing them could produce different partition boundaries.
    """
    keys = keys or []
    sliced_df = materialized(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return (
        Sequence(keys, order_by, F.col("_range"))
        .scan(sliced_df, **measures)
        .drop("_range")
    )
