"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results do not depend on any of these; they make the jobs faster or their output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat their stages; these let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_NARROW_ROWS_PER_TASK = 500_000
_NARROW_ROW_GROWTH = 8
_TASK_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    "spark.sql.files.maxPartitionBytes",
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("lastro").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply the settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def sized_for_narrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tune partition sizes inside the block for the given number of narrow rows (mostly id columns).

    Spark sizes tasks by compressed input bytes, and narrow rows take many times that space in memory.
    """

    def get_reduced_size(name: str) -> str:
        size = getattr(
            spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes(spark.conf.get(name))
        return str(max(1, size // _NARROW_ROW_GROWTH))

    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(conf_key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {name: get_reduced_size(name) for name in _TASK_SIZE_SETTINGS}
    with temporary_settings(
        spark,
        settings
        | {conf_key: str(max(num_partitions, math.ceil(rows / _NARROW_ROWS_PER_TASK)))},
    ):
        yield


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that a small table does not leave cores idle.

    Waits for all actions before returning or raising. Actions inherit the caller's job group and context.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
