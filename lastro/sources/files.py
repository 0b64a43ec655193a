"""File system operations that Spark's readers do not provide, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as Spark reports it."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    return qualify_path(spark, one) == qualify_path(spark, other)


def joined(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings, avoiding a Py4J call per element."""
    objects = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "java.lang.Object"), len(java_array)
    )
    getattr(spark._jvm, "java.lang.System").arraycopy(
        java_array, 0, objects, 0, len(java_array)
    )
    text = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").joinWith(
        "\0", objects
    )
    return text.split("\0") if text else []


def matches(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return (
        joined(
            spark,
            getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
        )
        if statuses
        else []
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, source), (_, destination) = resolve(spark, path), resolve(spark, target)
    if not fs.exists(destination.getParent()):
        fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")


def count_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path under ``parent``. The folder is deleted on success and kept on failure."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    yield folder
    fs, hadoop_path = resolve(spark, folder)
    fs.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small metadata file. If it tracks an in-progress operation, empty text marks completion."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a metadata file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
