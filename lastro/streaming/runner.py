"""Run streaming queries with a ``foreachBatch`` handler."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lastro.operators.frames import estimated_bytes
from lastro.session import temporary_settings
from lastro.sources.stores import batch_name
from lastro.sources.workspace import short_lived_steps, new_temp_folder

BatchHandler = Callable[[DataFrame, str], object]

STATE_PARTITIONS_SETTING = "spark.lastro.statePartitions"

# A task holds its partition's groups in memory, where they take roughly 20x their Parquet size.
_INPUT_PER_STATE_PARTITION = 16 * 2**20

_MAINTENANCE_INTERVAL_SECONDS = 300

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition has its own write buffers, and an executor keeps many partitions open.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default a job processes all available data and returns. Setting ``every`` to a trigger interval,
    such as '1 minute', runs it until stopped. ``files_per_batch`` sets the size of a micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


CATCH_UP = Pace()


def follow(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    job_name: str,
    pace: Pace,
    between: Callable[[], object] | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and its name, propagating any exception.

    An unfinished batch is replayed with the same rows and name the next time ``job_name``
    is started on this ``output``. Handlers must therefore be idempotent.
    ``between`` is called before the first batch and then every few minutes, never during a batch.
    """
    lock = threading.Lock()

    def process_with_lock(batch_df: DataFrame, batch: str) -> None:
        with lock:
            handler(batch_df, batch)

    def run_maintenance() -> None:
        if between:
            with lock, short_lived_steps(stream_df.sparkSession):
                between()

    run_maintenance()
    _await_termination(
        _build_stream_writer(
            stream_df, process_with_lock, output, job_name, pace
        ).start(),
        run_maintenance,
    )


def run_stateful_stream(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    output: str,
    job_name: str,
    pace: Pace,
    backlog: DataFrame,
) -> None:
    """Run a stateful aggregation like ``follow``, passing the groups updated by each batch to the handler.

    The number of state partitions is fixed on the first run, and adaptive query execution (AQE) cannot
    change it. It is therefore derived from the size of ``backlog``, the currently available input.
    """
    spark = aggregated_df.sparkSession

    def process_in_parent_session(batch_df: DataFrame, batch: str) -> None:
        """Reread the batch in the parent session: the stream's session disables AQE, which skewed joins need."""
        path = new_temp_folder(spark)
        batch_df.write.parquet(path)
        handler(spark.read.schema(batch_df.schema).parquet(path), batch)

    partitions_by_size = math.ceil(
        estimated_bytes(backlog) / _INPUT_PER_STATE_PARTITION
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, partitions_by_size)
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(num_partitions)
    )
    with temporary_settings(spark, settings):
        query = (
            _build_stream_writer(
                aggregated_df, process_in_parent_session, output, job_name, pace
            )
            .outputMode("update")
            .start()
        )
    _await_termination(query)


def _build_stream_writer(
    stream_df: DataFrame, handler: BatchHandler, output: str, job_name: str, pace: Pace
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps(stream_df.sparkSession):
            handler(batch_df, batch_name(job_name, batch_id))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    checkpoint = f"{output}/_checkpoints/{job_name}"
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )


def _await_termination(
    query: StreamingQuery, run_maintenance: Callable[[], object] = lambda: None
) -> None:
    try:
        while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
            run_maintenance()
    finally:
        query.stop()
