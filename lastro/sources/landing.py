"""Readers that load a folder of uploaded files with the ``landing_files`` schema.

Files are read as raw bytes, without decompression or repair. Spark's file listing skips empty
files and names that start with ``_`` or ``.``. Those files are discovered by listing the file
system directly and are read on the executors through Arrow's file systems.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.sources import files
from lastro.sources.tables import batch_limit_options

_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"

_BYTES_PER_TASK, _OPENING_COST = 64 * 2**20, 2**18

# Spark's listing skips files and folders with these names, including everything under such folders.
_HIDDEN_NAME = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)

# Matches the Hadoop FileStatus string of a non-empty file and captures the file name.
_NON_EMPTY_FILE = re.compile(r"/([^/]*); isDirectory=false; length=[1-9][^/]*\Z")


def _to_landing_rows(files_df: DataFrame, folder: str) -> DataFrame:
    prefix = files.qualify_path(files_df.sparkSession, folder).rstrip("/") + "/"
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("arquivo"),
        F.col("modificationTime").alias("recebido_em"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("conteudo"),
    )


def _read_listed_files(reader, folder: str) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILES)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return _to_landing_rows(files_df, folder)


def _list_skipped_files(
    spark: SparkSession, folder: str, in_hidden_folder: bool = False
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the path, upload time in milliseconds and size of each file that Spark would skip."""
    fs, hadoop_path = files.resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    for index, status_text in enumerate(files.joined(spark, statuses)):
        non_empty_match = _NON_EMPTY_FILE.search(status_text)
        if (
            in_hidden_folder
            or not non_empty_match
            or _HIDDEN_NAME.fullmatch(non_empty_match[1])
        ):
            status = statuses[index]
            path = status.getPath().toString()
            is_hidden = (
                in_hidden_folder
                or _HIDDEN_NAME.fullmatch(path.rsplit("/", 1)[1]) is not None
            )
            if status.isDirectory():
                yield from _list_skipped_files(spark, path, is_hidden)
            elif is_hidden or not status.getLen():
                yield path, status.getModificationTime(), status.getLen()


def read_skipped_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return landing rows for the files that Spark's listing skips, or None if there are none."""

    def read_contents(paths: pa.Array) -> pa.Array:
        def read_file(path: str) -> bytes:
            fs, fs_path = FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", path), safe=":/@")
            )
            with fs.open_input_stream(fs_path, compression=None) as stream:
                return stream.readall()

        return pa.array(
            [read_file(path) if path else b"" for path in paths.to_pylist()],
            pa.binary(),
        )

    if not (skipped_files := list(_list_skipped_files(spark, folder))):
        return None
    listing_df = spark.createDataFrame(
        pa.table(list(zip(*skipped_files)), ["path", "millis", "length"])
    )
    num_tasks = (
        1
        + sum(length + _OPENING_COST for _, _, length in skipped_files)
        // _BYTES_PER_TASK
    )
    content = F.arrow_udf(read_contents, "binary")(
        F.when(F.col("length") > 0, F.col("path"))
    )
    files_df = listing_df.repartition(num_tasks).withColumns(
        {"modificationTime": F.timestamp_millis("millis"), "content": content}
    )
    return _to_landing_rows(files_df, folder)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its relative path, upload time and text (null if not valid UTF-8)."""
    listed_df = _read_listed_files(spark.read, folder)
    skipped_df = read_skipped_files(spark, folder)
    return listed_df if skipped_df is None else listed_df.union(skipped_df)


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream landing rows, excluding files that Spark skips. Each path is read once, even if it is reused later."""
    return _read_listed_files(
        spark.readStream.options(**batch_limit_options(files_per_batch)), folder
    )
