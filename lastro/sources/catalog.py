"""Catalog schemas containing views that expose the lakehouse layers to SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lastro.session import map_concurrently
from lastro.sources.files import qualify_path


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def folder_sql(spark: SparkSession, path: str, file_format: str = "parquet") -> str:
    """Return a SQL table reference for a folder. Spark lists its files again on every query."""
    return f"{file_format}.{quoted(qualify_path(spark, path))}"


@dataclass(frozen=True)
class ViewSchema:
    """A catalog schema of views. The views persist across sessions if the catalog is persistent."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        location = (
            qualify_path(self.spark, self.location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION '{location}'"
        )

    def define(self, queries: dict[str, str]) -> None:
        """Create or replace a view for each query."""
        self.create()
        statements = [
            f"CREATE OR REPLACE VIEW {quoted(self.name)}.{view} AS {sql}"
            for view, sql in queries.items()
        ]
        map_concurrently(self.spark, self.spark.sql, statements)

    def read(self, view: str) -> DataFrame:
        return self.spark.table(f"{quoted(self.name)}.{view}")
