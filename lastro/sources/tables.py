"""Batch and streaming readers for the input tables, always using their declared schemas.

A table called NAME is stored at ``<location>/NAME.parquet``, as a single file or a folder of files.
The Bronze layer uses the same layout, so any job accepts either the Bronze location or the
lakehouse root above it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.schemas import FRAUD_CONFIRMATIONS, LANDING_FILES, UPLOAD_EVENTS, Entity
from lastro.sources import files

# Layer folder names under the lakehouse root.
BRONZE = "bronze"
SILVER = "silver"
GOLD = "analytics"

# Limits how much data a failed micro-batch must reprocess when a stream catches up on a backlog.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}


def table_path(location: str, name: str) -> str:
    return f"{location}/{name}.parquet"


def bronze_path(location: str, entity: Entity) -> str:
    return table_path(location, f"bronze_{entity.name}")


def resolve_bronze_path(spark: SparkSession, location: str, entity: Entity) -> str:
    """Return the entity's Bronze table path, given either the Bronze location or the lakehouse root."""
    lakehouse_path = bronze_path(f"{location}/{BRONZE}", entity)
    return (
        lakehouse_path
        if files.exists(spark, lakehouse_path)
        else bronze_path(location, entity)
    )


def load_promoted_columns(spark: SparkSession, location: str, entity: Entity) -> Entity:
    """Return the entity extended with the columns promoted in the layer at ``location``."""
    paths = json.loads(
        files.read_metadata_file(spark, f"{location}/_colunas/{entity.name}") or "{}"
    )
    return entity.with_promoted(
        {name: path for name, path in paths.items() if name not in entity.columns}
    )


def save_promoted_columns(spark: SparkSession, location: str, entity: Entity) -> None:
    files.write_note(
        spark, f"{location}/_colunas/{entity.name}", json.dumps(dict(entity.promoted))
    )


def create_empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_bronze(spark: SparkSession, location: str, entity: Entity) -> DataFrame:
    return _read(
        spark, resolve_bronze_path(spark, location, entity), entity.bronze_schema
    )


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    return _read(spark, table_path(location, "landing_files"), LANDING_FILES)


def read_upload_events(spark: SparkSession, location: str) -> DataFrame:
    return _read(spark, table_path(location, "upload_events"), UPLOAD_EVENTS)


def read_fraud_confirmations(spark: SparkSession, location: str) -> DataFrame:
    return _read(
        spark, table_path(location, "fraud_confirmations"), FRAUD_CONFIRMATIONS
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, str]:
    return (
        {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )


def _read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    # The streaming file source rejects a single-file path but accepts a glob pattern that matches it.
    folder, name = path.rsplit("/", 1)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **batch_limit_options(files_per_batch)
    )
    return reader.parquet(f"{folder}/{{{name}}}")


def stream_bronze(
    spark: SparkSession,
    location: str,
    entity: Entity,
    files_per_batch: int | None = None,
) -> DataFrame:
    return _read_stream(
        spark,
        resolve_bronze_path(spark, location, entity),
        entity.bronze_schema,
        files_per_batch,
    )


def stream_landing(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    return _read_stream(
        spark, table_path(location, "landing_files"), LANDING_FILES, files_per_batch
    )


def stream_upload_events(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    return _read_stream(
        spark, table_path(location, "upload_events"), UPLOAD_EVENTS, files_per_batch
    )
