"""Per-key window functions (lag, lead, running totals) that handle skew by splitting hot keys.

A standard window sorts all rows of a key in one task. Here a hot key is split into consecutive
slices. Each slice is aggregated to one summary row, the window function runs over the summaries, and
the results are added to each slice as boundary rows that represent the rows outside it. The same
function then runs within every slice in parallel, giving the same result as the standard window.
"""

from __future__ import annotations

import statistics
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lastro.functions.dates import time_bucket
from lastro.functions.numbers import as_column, zero_if_null
from lastro.operators.frames import union_by_name

# Which keys to slice: all (True), none (False) or those that match a condition. Affects performance only.
SkewCondition = Column | bool

HOT_KEY_ROWS_SETTING = "spark.lastro.crowdedKeyRows"
_DEFAULT_HOT_KEY_ROWS = 500_000
_BUCKETS = 2**14
_TIME_SLICE = timedelta(minutes=10)


def detect_hot_keys(rows: DataFrame, key: str) -> SkewCondition:
    """Detect keys with too many rows for one task, in a single scan of the key column.

    Rows are counted in a fixed number of hash buckets, and buckets far above the median are flagged.
    Other keys in a flagged bucket are sliced too, which is harmless. Pass the raw table
    rather than a DataFrame that is expensive to compute.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if rows.count() <= threshold:
        return False
    bucket_sql = f"pmod(xxhash64({key}), {_BUCKETS})"
    bucket_counts = dict(rows.groupBy(F.expr(bucket_sql)).count().collect())
    median_count = statistics.median(
        bucket_counts.get(bucket_id, 0) for bucket_id in range(_BUCKETS)
    )
    hot_buckets = [
        str(bucket_id)
        for bucket_id, count in bucket_counts.items()
        if count - median_count > threshold
    ]
    return (
        F.expr(f"{bucket_sql} IN ({', '.join(hot_buckets)})") if hot_buckets else False
    )


@dataclass(frozen=True)
class WindowMeasure:
    """An input expression with its per-slice aggregate (``summarize``) and window function (``carry``)."""

    value: Column
    summarize: Callable[[str, Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    edge: int = -1


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column | str) -> WindowMeasure:
    """Return a lag measure: the previous row's value, or null in a key's first row."""
    return WindowMeasure(
        as_column(value), F.max_by, lambda name, window: F.lag(name).over(window)
    )


def following(value: Column | str) -> WindowMeasure:
    """Return a lead measure: the next row's value, or null in a key's last row."""
    return WindowMeasure(
        as_column(value),
        F.min_by,
        lambda name, window: F.lead(name).over(window),
        edge=1,
    )


def total_before(value: Column | str) -> WindowMeasure:
    """Return a running total measure: the sum of all preceding rows, or 0 in a key's first row."""
    return WindowMeasure(
        as_column(value),
        lambda name, _: F.sum(name),
        lambda name, window: zero_if_null(F.sum(name).over(_preceding_rows(window))),
    )


def last_known(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        as_column(value),
        lambda name, sort_key: F.max_by(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
    )


@dataclass(frozen=True)
class Sequence:
    """A window partitioned by ``keys`` in ascending ``order``. ``slice_of`` must be non-decreasing in that order."""

    keys: list[str]
    order: list[str]
    slice_of: Column
    crowded: SkewCondition = True

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. With slicing, ``rows`` is read twice and must be deterministic."""
        rows = rows.withColumns(
            {name: measure.value for name, measure in measures.items()}
        )

        def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
            return {
                name: measure.carry(name, window) for name, measure in measures.items()
            }

        if self.crowded is False:
            return rows.withColumns(
                build_window_exprs(Window.partitionBy(*self.keys).orderBy(*self.order))
            )

        is_hot_key = F.lit(self.crowded)
        rows = rows.withColumns(
            {"_slice": F.when(is_hot_key, self.slice_of), "_edge": F.lit(0)}
        )
        sort_key = F.struct(*self.order)
        boundary_df = (
            rows.filter(is_hot_key)
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    measure.summarize(name, sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
            .withColumns(
                build_window_exprs(Window.partitionBy(*self.keys).orderBy("_slice"))
            )
            .withColumn(
                "_edge",
                F.explode(
                    F.lit(sorted({measure.edge for measure in measures.values()}))
                ),
            )
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_edge", *self.order
        )
        result_df = (
            union_by_name([rows, boundary_df])
            .repartition(*self.keys, "_slice")
            .withColumns(build_window_exprs(slice_window))
        )
        return result_df.filter(F.col("_edge") == 0).drop("_slice", "_edge")


def timeline(
    keys: list[str], order_by: list[str], skew_condition: SkewCondition = True
) -> Sequence:
    """Build a ``Sequence`` whose first sort column is a timestamp, splitting hot keys into ten-minute slices."""
    return Sequence(
        keys, order_by, time_bucket(order_by[0], _TIME_SLICE), skew_condition
    )
