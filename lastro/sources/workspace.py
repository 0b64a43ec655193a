"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lastro.sources import files

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lastro-")


def _is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if _is_local(spark):
        return _get_local_temp_folder()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
    )


def _generate_unique_path(spark: SparkSession, label: str) -> str:
    return f"{get_shared_folder(spark)}/lastro/{label}-{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path for a job with no configured output. It is not cleaned up."""
    folder = _generate_unique_path(spark, label)
    log.info("No output was given; writing to %s", folder)
    return folder


def new_temp_folder(spark: SparkSession) -> str:
    """Return a new temporary folder for intermediate results.

    It is deleted when the enclosing ``short_lived_steps`` block ends or, outside such a block, on application exit.
    """
    if scoped_folder := _scoped_temp_folder.get():
        return f"{scoped_folder}/{uuid.uuid4().hex}"
    folder = _generate_unique_path(spark, "step")
    fs, hadoop_path = files.resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results when it succeeds, so that streaming jobs do not accumulate them."""
    with files.scratch_folder(spark, f"{get_shared_folder(spark)}/lastro") as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


def saved(
    rows: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared folder.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate
    size statistics, so a later join broadcasts the result only if it is small.
    """
    return saved(rows, new_temp_folder(rows.sparkSession))
