"""Broadcast a dimension based on its measured size to avoid another shuffle of a wide fact table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.numbers import zero_if_null
from lastro.operators.iteration import step

BROADCAST_BYTES_SETTING = "spark.lastro.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 512 * 2**20
_MAX_HEAP_FRACTION = 0.1

# Hash table overhead, excluding string contents.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 64, 8


class Dimension(NamedTuple):
    rows: DataFrame
    is_broadcast: bool


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    driver_heap = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    min_heap = min(driver_heap, spark._jsc.sc().executorMemory() * 2**20)
    return int(
        spark.conf.get(
            BROADCAST_BYTES_SETTING,
            str(min(_MAX_BROADCAST_BYTES, int(min_heap * _MAX_HEAP_FRACTION))),
        )
    )


def materialize_dimension(df: DataFrame) -> Dimension:
    """Materialize a DataFrame of primitive columns, with a broadcast hint if it is within the heap-based threshold."""
    string_bytes = [
        zero_if_null(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(
        string_bytes, F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    )
    materialized_df, metrics = step(df, size=F.sum(row_bytes))
    can_broadcast = (metrics["size"] or 0) <= _get_broadcast_threshold(df.sparkSession)
    return Dimension(
        F.broadcast(materialized_df) if can_broadcast else materialized_df,
        can_broadcast,
    )
