"""Key predicates that can be pushed down to skip row groups and pages in sorted Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.frames import any_of

_MAX_OUTLIER_KEYS = 32


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every non-null key in the batch.

    Keys mostly increase over time, but a single old key would widen the range to the whole table. The
    smallest keys are therefore matched individually, and the rest by a lower bound.
    """
    smallest_keys = (
        batch_df.select(key)
        .dropna()
        .orderBy(key)
        .limit(_MAX_OUTLIER_KEYS)
        .toArrow()[key]
        .to_pylist()
    )
    key_col = F.col(key)
    range_filter = (
        key_col >= smallest_keys[-1]
        if len(smallest_keys) == _MAX_OUTLIER_KEYS
        else F.lit(False)
    )
    return any_of(
        [range_filter, *[key_col == value for value in dict.fromkeys(smallest_keys)]]
    )


def in_ranges(key: str, ranges: list) -> Column:
    """Build a predicate that matches keys in any of the inclusive (lower, upper) ranges."""
    if len(ranges) <= 1:
        return F.col(key).between(*ranges[0]) if ranges else F.lit(False)
    return in_ranges(key, ranges[: len(ranges) // 2]) | in_ranges(
        key, ranges[len(ranges) // 2 :]
    )
