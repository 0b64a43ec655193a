"""Two plain Parquet table layouts: partitioned by appended batch, and partitioned by date period.

Writes are idempotent and can be retried after an interruption at any point. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.schemas import DATE, optional
from lastro.session import map_concurrently
from lastro.sources import files
from lastro.sources.catalog import folder_sql
from lastro.sources.tables import create_empty_frame

_PARTITION_COLUMNS = {"year": "ano", "month": "mes", "day": "dia"}

# An empty table keeps a zero-row file in this partition so that readers can still infer its schema.
_PLACEHOLDER_DATE = date(1970, 1, 1)

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _build_overwrite_writer(
    df: DataFrame, overwrite_mode: str = "static"
) -> DataFrameWriter:
    options = {
        "partitionOverwriteMode": overwrite_mode,
        _SUCCESS_MARKER_SETTING: "true",
    }
    return df.write.mode("overwrite").options(**options)


def batch_name(writer: str, number: int) -> str:
    return f"{writer}-{number:09d}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``lote=NAME`` partition per batch.

    Rewriting a batch overwrites its partition, so replays never create duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Initialize the table so that any Parquet reader can read it before its first batch."""
        if not self.exists():
            self.write("esquema", create_empty_frame(self.spark, self.schema))

    def write(self, batch: str, df: DataFrame) -> DataFrame:
        """Write the batch and read it back."""
        _build_overwrite_writer(df.selectExpr(*self.schema.names)).parquet(
            f"{self.path}/lote={batch}"
        )
        return self.read_batch(batch)

    def start_over(self, batch: str, df: DataFrame) -> None:
        """Truncate the table and write the given batch."""
        _build_overwrite_writer(
            create_empty_frame(self.spark, self._with_batch)
        ).partitionBy("lote").parquet(self.path)
        self.write(batch, df)

    def batches_written(self, writer: str) -> int:
        return files.count_matches(self.spark, f"{self.path}/lote={writer}-*/_SUCCESS")

    def progress(self) -> dict[str, int]:
        """Return the number of committed batches per writer."""
        markers = files.matches(self.spark, f"{self.path}/lote=*-*/_SUCCESS")
        return dict(
            Counter(
                marker.rsplit("/lote=", 1)[1].rsplit("-", 1)[0] for marker in markers
            )
        )

    def next_batch(self, writer: str) -> str:
        """Return the batch name after the writer's last commit, so an interrupted batch is rewritten."""
        return batch_name(writer, self.batches_written(writer))

    def has_batch(self, batch: str) -> bool:
        return files.exists(self.spark, f"{self.path}/lote={batch}")

    def read_batch(self, *batches: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/lote={batch}" for batch in batches]
        )

    def read_by_batch(self) -> DataFrame:
        """Read all rows, including the batch name column ``lote``."""
        if not self.exists():
            return create_empty_frame(self.spark, self._with_batch)
        return self.spark.read.schema(self._with_batch).parquet(self.path)

    def read(self, without: str | None = None) -> DataFrame:
        """Read all rows except batch ``without``, which lets a replayed batch exclude its own output."""
        df = self.read_by_batch()
        return (df.filter(F.col("lote") != without) if without else df).drop("lote")

    def amend(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the batches listed in ``affected_df.lote`` with ``transform``, replacing all their files.

        The result is staged first because Spark deletes a partition before moving in its replacement. Call
        ``finish_amendment`` before reading the affected rows.
        """
        if batches := [
            row.lote for row in affected_df.select("lote").distinct().collect()
        ]:
            amended_df = transform(
                self.read_by_batch().filter(F.col("lote").isin(batches))
            )
            _build_overwrite_writer(amended_df.select(self._with_batch.names)).parquet(
                f"{self.path}/_amended/rows"
            )
            files.write_note(
                self.spark, f"{self.path}/_amended/note", json.dumps(batches)
            )
            self.finish_amendment()

    def finish_amendment(self) -> None:
        """Commit the staged amendment, if any, and clear the staged data."""
        staging_path = f"{self.path}/_amended/rows"
        manifest_path = f"{self.path}/_amended/note"
        if manifest := files.read_metadata_file(self.spark, manifest_path):
            staged_df = self.spark.read.schema(self._with_batch).parquet(staging_path)
            _build_overwrite_writer(staged_df, "dynamic").partitionBy("lote").parquet(
                self.path
            )
            for batch in json.loads(manifest):
                files.write_note(self.spark, f"{self.path}/lote={batch}/_SUCCESS", "")
            files.write_note(self.spark, manifest_path, "")
        if files.exists(self.spark, staging_path):
            _build_overwrite_writer(
                create_empty_frame(self.spark, self._with_batch)
            ).parquet(staging_path)

    @property
    def _with_batch(self) -> StructType:
        return StructType([*self.schema, optional("lote")])


class CommittedBatchLog(BatchLog):
    """A batch log for views. SQL cannot see ``_SUCCESS`` files, so each batch gets a separate commit marker."""

    @property
    def _receipts(self) -> str:
        return f"{self.path}/_receipts/batches"

    def exists(self) -> bool:
        return files.exists(self.spark, self._receipts)

    def write(self, batch: str, df: DataFrame) -> DataFrame:
        written_df = super().write(batch, df)
        files.write_note(self.spark, f"{self._receipts}/{batch}", batch)
        return written_df

    def batches_written(self, writer: str) -> int:
        return files.count_matches(self.spark, f"{self._receipts}/{writer}-*")

    def sql(self) -> str:
        """Return a query that selects the rows of all committed batches. Assumes a single writer."""
        last_commit_sql = (
            f"SELECT max(value) FROM {folder_sql(self.spark, self._receipts, 'text')}"
        )
        return f"SELECT * FROM {folder_sql(self.spark, self.path)} WHERE lote <= ({last_commit_sql})"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column name and the date expression that computes its value."""

    name: str
    value: Column


def partition_by_period(
    date_col: Column, grain: str, name: str | None = None
) -> Partitioning:
    """Partition by 'day', 'month' or 'year', using the first day of the period as the partition value."""
    return Partitioning(
        name or _PARTITION_COLUMNS[grain],
        date_col if grain == "day" else F.trunc(date_col, grain),
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A date-partitioned table with files sorted by ``order``. Partition lists are bounded by the date range."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning
    order: tuple[str, ...] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def has_folders(self) -> bool:
        """Return whether any partitions exist for this partition column."""
        return files.count_matches(self.spark, self._folder("*")) > 0

    def read(self, partitions: list[date] | None = None) -> DataFrame:
        """Read the given partitions (all by default). The result is empty if the table does not exist."""
        return self.read_filed(partitions).selectExpr(*self.schema.names)

    def read_filed(self, partitions: list[date] | None = None) -> DataFrame:
        """Like ``read``, but include the partition column to allow partition pruning."""
        if not self.exists():
            return self.filed(create_empty_frame(self.spark, self.schema))
        column = self.partitioning.name
        read_schema = StructType(
            [
                *[field for field in self.schema if field.name != column],
                optional(column, DATE),
            ]
        )
        df = self.spark.read.schema(read_schema).parquet(self.path)
        return df if partitions is None else df.filter(F.col(column).isin(partitions))

    def filed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and add the partition column."""
        return df.selectExpr(*self.schema.names).withColumn(
            self.partitioning.name, self.partitioning.value
        )

    def periods_of(self, df: DataFrame) -> list[date]:
        return [
            row[0] for row in df.select(self.partitioning.value).distinct().collect()
        ]

    def overwrite(self, df: DataFrame, is_gathered: bool = False) -> None:
        """Overwrite the whole table. Small partitions get one file each; large ones are split across tasks.

        Set ``is_gathered`` if ``df`` is already rebalanced by the partition column.
        """
        column = self.partitioning.name
        output_df = self.filed(df)
        sorted_df = (
            output_df if is_gathered else output_df.hint("rebalance", column)
        ).sortWithinPartitions(column, *self.order)
        _build_overwrite_writer(sorted_df).partitionBy(column).parquet(self.path)
        if not self.has_folders():
            self._write_folder(
                _PLACEHOLDER_DATE, create_empty_frame(self.spark, self.schema)
            )

    def overwrite_through(self, staging_path: str, df: DataFrame) -> None:
        """Like ``overwrite``, but keep the old data until the write to ``staging_path`` (outside the table) completes.

        Partitions are then moved into place with one rename each. ``exists`` returns False during the move.
        """
        staged_table = replace(self, path=staging_path)
        staged_table.overwrite(df)
        truncate_writer = _build_overwrite_writer(
            self.filed(create_empty_frame(self.spark, self.schema))
        ).option(_SUCCESS_MARKER_SETTING, "false")
        truncate_writer.partitionBy(self.partitioning.name).parquet(self.path)
        for folder in files.matches(self.spark, staged_table._folder("*")):
            files.move(self.spark, folder, f"{self.path}/{folder.rsplit('/', 1)[1]}")
        files.write_note(self.spark, f"{self.path}/_SUCCESS", "")

    def overwrite_period(self, partition: date, df: DataFrame) -> None:
        """Overwrite one partition with the rows of ``df`` that belong to it."""
        partition_df = df.filter(self.partitioning.value == F.lit(partition))
        if self.exists():
            self._write_folder(partition, partition_df.hint("rebalance"))
        else:
            self.overwrite(partition_df)

    def clear_periods(self, partitions: list[date]) -> None:
        map_concurrently(
            self.spark,
            lambda partition: self._write_folder(
                partition, create_empty_frame(self.spark, self.schema)
            ),
            partitions,
        )

    def move_in(self, staged_table: PartitionedTable) -> None:
        """Move the remaining files of a table with the same layout into this one, without reading or writing rows."""
        for path in files.matches(self.spark, f"{staged_table._folder('*')}/*.parquet"):
            files.move(self.spark, path, "/".join([self.path, *path.split("/")[-2:]]))

    def _folder(self, partition: date | str) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _write_folder(self, partition: date, df: DataFrame) -> None:
        _build_overwrite_writer(
            df.selectExpr(*self.schema.names).drop(self.partitioning.name)
        ).parquet(self._folder(partition))
