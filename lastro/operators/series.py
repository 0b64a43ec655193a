"""Daily and monthly time series. Their length is bounded by the date range, regardless of data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lastro.functions.dates import calendar_months_between


def period_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned window for a series already aggregated to one row per day or month."""
    return Window.orderBy(period_col)


def fill_missing_periods(
    df: DataFrame, period_col: str, monthly: bool = False
) -> DataFrame:
    """Add the missing days or months between the first and last period, with 0 in every other column."""
    next_period = F.lead(period_col).over(period_window(period_col))
    distance = (
        calendar_months_between(period_col, next_period)
        if monthly
        else F.datediff(next_period, period_col)
    )
    spans_df = df.withColumn("_distance", F.coalesce(distance, F.lit(1)))
    exploded_df = spans_df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_distance") - 1))
    )
    add_periods = F.add_months if monthly else F.date_add
    is_original = F.col("_step") == 0
    metrics = [
        F.when(is_original, F.col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name != period_col
    ]
    return exploded_df.select(
        add_periods(period_col, "_step").alias(period_col), *metrics
    )
