"""Helpers for running numpy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.operators.frames import union_by_name
from lastro.session import temporary_settings
from lastro.sources import files
from lastro.sources.workspace import (
    saved,
    get_shared_folder,
    short_lived_steps,
    new_temp_folder,
)

# Bytes of text a task processes at a time. Intermediate arrays use about 20x the memory of the input text.
SLICE_BYTES = 2 * 2**20

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. An archive passed to ``--py-files`` is already available there."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = files.qualify_path(
        spark, f"{get_shared_folder(spark)}/lastro/library-{uuid.uuid4().hex}.zip"
    )
    fs, hadoop_path = files.resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def as_valid_utf8(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def make_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices by size. Only the last row of a slice can push its total over ``limit``."""
    bucket_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, numpy arrays or Arrow arrays, cast to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_results(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to slices of ``text_col`` and add the output columns declared in ``result_schema``.

    Only the text column is serialized to Python, and only once, however often the results are used downstream.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(result_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(texts: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in slices(byte_sizes(texts))
        ]
        release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_struct = F.arrow_udf(compute, spark_schema)(as_valid_utf8(text_col))
    temp_col = make_unique_column_name(df, "_results")
    results_df = df.withColumn(temp_col, F.array(result_struct)).drop(
        *spark_schema.names
    )
    # Filters are not pushed down through a generator, and Spark infers no filters from an outer generator.
    return results_df.select("*", F.inline_outer(temp_col)).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    result_schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns."""
    ship_library(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer key.

    The caller must bound the group size. Unlike ``applyInArrow``, this handles many small groups in one call.
    """

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[-1][key][-1].as_py() != keys[0]
            ):
                yield func(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield func(pa.concat_batches(buffered))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, result_schema
    )


def _is_plain_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        is_deterministic
        and plan.nodeName() == "LogicalRelation"
        and bool(df.inputFiles())
    )


def ensure_deterministic(df: DataFrame) -> DataFrame:
    """Return a DataFrame that yields the same rows in the same order on every evaluation and task retry.

    A plain file scan already does; anything else is first materialized to the shared folder. By default Spark sizes
    scan splits by the number of live cores, so the current parallelism is pinned for the session unless already set.
    """
    spark = df.sparkSession
    if not spark.conf.get(_SCAN_TASKS_SETTING, None):
        spark.conf.set(_SCAN_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    return df if _is_plain_scan(df) else saved(df, new_temp_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame | list[DataFrame]]
) -> DataFrame:
    """Materialize the result of ``build`` to the shared folder, cleaning up intermediate steps and shuffle files.

    DataFrames in a list are computed sequentially, so only one has shuffle files at a time.
    """
    path = new_temp_folder(spark)
    with short_lived_steps(spark), temporary_settings(spark, _LOW_DISK_USAGE_CONF):
        dfs = result if isinstance(result := build(), list) else [result]
        return union_by_name(
            [saved(df, f"{path}/{index}") for index, df in enumerate(dfs)]
        )
