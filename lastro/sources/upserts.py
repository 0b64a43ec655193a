"""Merge-on-read upserts and deletes on Parquet, with cost proportional to the change rather than the table.

Corrections arrive months late, so nearly every batch touches a few rows in nearly every partition.
Rewriting those partitions would rewrite the whole table. Instead, changes are appended to a change log and
merged with the base table on read. A partition is compacted only once a significant fraction of it has changed.

To look up the existing rows for a batch, a narrow index maps its keys to partitions, and only those are
read. Files are sorted by key, so most of their Parquet pages are skipped too.
"""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from lastro.operators.frames import union_by_name
from lastro.operators.joins import semi_join, anti_join, lookup
from lastro.operators.key_ranges import build_key_range_filter, in_ranges
from lastro.schemas import DATE, schema_of
from lastro.sources import files
from lastro.sources.catalog import folder_sql
from lastro.sources.stores import (
    BatchLog,
    PartitionedTable,
    Partitioning,
    CommittedBatchLog,
    batch_name,
)
from lastro.sources.workspace import materialized, short_lived_steps

log = logging.getLogger(__name__)

# Size threshold for the change log, below which compaction is not worth the cost.
PENDING_BYTES_SETTING = "spark.lastro.maxPendingBytes"
_DEFAULT_PENDING_BYTES = 32 * 2**20
_MAX_PENDING_BATCHES = 100

# Rewrite a partition once its changes reach this fraction of its rows, capping write amplification at 5x.
_REWRITE_SHARE = 0.25

_WRITER = "troca"
_FIRST_BATCH = batch_name(_WRITER, 0)


class KeyedTable:
    """A date-partitioned table that supports replacing or deleting all rows for a key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.period = partitioning.name
        self.settled = PartitionedTable(
            spark, path, schema, partitioning, order=tuple(keys)
        )
        meta_schema = schema_of(
            **{self.period: DATE}, retirada=BooleanType(), inedita=BooleanType()
        )
        self._pending = CommittedBatchLog(
            spark, f"{path}/_pending/rows", StructType([*schema, *meta_schema])
        )
        self._index = BatchLog(
            spark,
            f"{path}/_index/keys",
            StructType([schema[keys[0]], meta_schema[self.period]]),
        )
        self._staging_note = f"{path}/_staging/note"

    def exists(self) -> bool:
        return self.settled.exists()

    def read(self, partitions: list[date] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default). A missing table reads as empty."""
        df = self.read_filed()
        return (
            df if partitions is None else df.filter(F.col(self.period).isin(partitions))
        ).select(self.schema.names)

    def read_filed(self) -> DataFrame:
        """Read the current rows, including the partition column to allow partition pruning."""
        return self._overlaid(self.settled.read_filed(), self._complete_batches())

    def sql(self) -> str:
        """Return view SQL equivalent to ``read_filed``. Files are listed on every query, so later changes appear."""
        self._pending.create()
        columns = ", ".join([*self.schema.names, self.period])
        keys = ", ".join(self.keys)
        return f"""
            WITH pending AS ({self._pending.sql()})
            SELECT {columns} FROM {folder_sql(self.spark, self.path)}
            ANTI JOIN (SELECT {keys} FROM pending WHERE NOT inedita) USING ({keys})
            UNION ALL SELECT {columns} FROM ({self._newest_sql("pending")}) WHERE NOT retirada
        """

    def overwrite(self, rows: DataFrame, staging_path: str | None = None) -> None:
        """Overwrite the whole table and create an empty change log, since views reference the log too.

        If ``staging_path`` is given, a failed write leaves the table unchanged.
        """
        if staging_path and files.exists(self.spark, self.path):
            self.settled.overwrite_through(staging_path, rows)
        else:
            self.settled.overwrite(rows)
        self._pending.create()

    def matching(self, scope: DataFrame, on: list[str] | None = None) -> DataFrame:
        """Return rows matching ``scope`` on all keys or the key prefix ``on``, for a writer about to replace them."""
        self.recover()
        return semi_join(
            self._overlaid(*self._parts_near(scope)), scope, on or self.keys
        ).select(self.schema.names)

    def upsert(
        self,
        rows: DataFrame,
        dropping: DataFrame | None = None,
        is_new: Column | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete the keys in ``dropping`` that are not in ``rows``.

        ``is_new`` flags rows whose keys are guaranteed not to exist yet, so readers omit them from the anti join.
        The change is applied in a single write and is atomic and idempotent.
        """
        if not self.exists():
            self.overwrite(rows)
            return
        self.recover()
        flags = {
            "retirada": F.lit(False),
            "inedita": F.lit(False) if is_new is None else is_new,
        }
        flagged_df = rows.withColumns(
            {self.period: self.settled.partitioning.value, **flags}
        )
        changes_df = flagged_df.select(self._pending.schema.names)
        if dropping is not None:
            changes_df = union_by_name(
                [
                    changes_df,
                    dropping.selectExpr(
                        *self.keys, "true AS retirada", "false AS inedita"
                    ),
                ]
            )
        batch = self._pending.next_batch(_WRITER)
        self._pending.write(batch, changes_df.sortWithinPartitions(self.keys))

        max_pending_bytes = int(
            self.spark.conf.get(PENDING_BYTES_SETTING, str(_DEFAULT_PENDING_BYTES))
        )
        if batch >= batch_name(_WRITER, _MAX_PENDING_BATCHES):
            self.compact(_REWRITE_SHARE)
        elif files.get_folder_size(self.spark, self._pending.path) > max_pending_bytes:
            if self._due(
                self.settled.filed(self._complete_batches().filter("NOT retirada")),
                _REWRITE_SHARE,
            ):
                self.compact(_REWRITE_SHARE)

    def compact(self, least_share: float = 0.0) -> None:
        """Rewrite partitions with a change ratio of at least ``least_share``; merge the other changes into one batch.

        New files are staged and then moved into place because Spark deletes a folder before writing its replacement.
        """
        self.recover()
        if (pending_df := self._complete_batches()) is None:
            return
        staging_root = files.qualify_path(self.spark, f"{self.path}/_staging")
        with short_lived_steps(self.spark), files.scratch_folder(
            self.spark, staging_root
        ) as staging_path:
            latest_df = materialized(self._newest(pending_df).drop("inedita"))
            replaced_df = materialized(
                semi_join(self._parts_near(latest_df)[0], latest_df, self.keys).select(
                    *self.keys, self.period
                )
            )
            upserts_df = self.settled.filed(latest_df.filter("NOT retirada"))
            affected_df = union_by_name([replaced_df, upserts_df])
            partitions_to_compact = self._due(affected_df, least_share)
            log.info(
                "Compacting %d periods of %s", len(partitions_to_compact), self.path
            )

            staged_table, staged_log = self._staged(staging_path)
            staged_table.overwrite(self.read(partitions_to_compact))
            should_compact = F.col(self.period).isin(partitions_to_compact)
            self._add_to_index(upserts_df.filter(should_compact))
            base_keys_df = (
                union_by_name([replaced_df, upserts_df.filter(should_compact)])
                .selectExpr(*self.keys, "false AS inedita")
                .distinct()
            )
            remaining_df = lookup(
                semi_join(latest_df, affected_df.filter(~should_compact), self.keys),
                base_keys_df,
                self.keys,
                "left",
            )
            staged_log.write(
                _FIRST_BATCH, remaining_df.fillna({"inedita": True}).orderBy(self.keys)
            )
            files.write_note(
                self.spark,
                self._staging_note,
                json.dumps([staging_path, *map(str, partitions_to_compact)]),
            )
            self.recover()

    def recover(self) -> None:
        """Commit the staged compaction, if any.

        The manifest lists partitions only until they are cleared, as clearing must not repeat once files are moved.
        """
        if manifest := files.read_metadata_file(self.spark, self._staging_note):
            staging_path, *partition_dates = json.loads(manifest)
            staged_table, staged_log = self._staged(staging_path)
            if partition_dates:
                self.settled.clear_periods(
                    [date.fromisoformat(day) for day in partition_dates]
                )
                files.write_note(
                    self.spark, self._staging_note, json.dumps([staging_path])
                )
            self.settled.move_in(staged_table)
            self._pending.start_over(_FIRST_BATCH, staged_log.read_batch(_FIRST_BATCH))
            files.write_note(self.spark, self._staging_note, "")

    def _due(self, changes_df: DataFrame, least_share: float) -> list[date]:
        change_counts = dict(changes_df.groupBy(self.period).count().collect())
        row_counts = dict(
            self.settled.read_filed(list(change_counts))
            .groupBy(self.period)
            .count()
            .collect()
        )
        return [
            partition
            for partition, count in change_counts.items()
            if count >= least_share * row_counts.get(partition, 0)
        ]

    def _add_to_index(self, df: DataFrame) -> None:
        """Append index entries. They are never removed; a stale entry only causes an unnecessary partition scan."""
        self._index.write(
            self._index.next_batch(_WRITER), df.sortWithinPartitions(self.keys[0])
        )

    def _parts_near(self, scope: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the base and pending rows, pruning partitions and pages that contain no key from ``scope``."""
        base_df = self.settled.read_filed()
        pending_df = self._complete_batches()
        key = self.keys[0]
        if not self.exists():
            return base_df, pending_df
        if not self._index.batches_written(_WRITER):
            self._add_to_index(base_df)
        key_filter = build_key_range_filter(scope, key)
        grouped_entries = semi_join(
            self._index.read().filter(key_filter), scope, key
        ).groupBy(self.period)
        partitions, key_ranges = (
            grouped_entries.agg(F.array(F.min(key), F.max(key)))
            .toArrow()
            .to_pydict()
            .values()
        )
        base_df = base_df.filter(
            F.col(self.period).isin(partitions) & in_ranges(key, key_ranges)
        )
        return base_df, None if pending_df is None else pending_df.filter(key_filter)

    def _overlaid(self, settled: DataFrame, pending: DataFrame | None) -> DataFrame:
        if pending is None:
            return settled
        upserts_df = self.settled.filed(self._newest(pending).filter("NOT retirada"))
        return upserts_df.unionByName(
            anti_join(settled, pending.filter("NOT inedita"), self.keys)
        )

    def _staged(self, folder: str) -> tuple[PartitionedTable, BatchLog]:
        return replace(self.settled, path=f"{folder}/periods"), replace(
            self._pending, path=f"{folder}/pending"
        )

    def _complete_batches(self) -> DataFrame | None:
        num_batches = self._pending.batches_written(_WRITER)
        return (
            self._pending.read_by_batch().filter(
                F.col("lote") < batch_name(_WRITER, num_batches)
            )
            if num_batches
            else None
        )

    def _newest_sql(self, pending: str) -> str:
        # The hash keeps these rows from sharing the base rows' output partitioning; see ``union_by_name`` for why.
        keys = ", ".join(self.keys)
        rank_expr = (
            f"rank() OVER (PARTITION BY xxhash64({keys}), {keys} ORDER BY lote DESC)"
        )
        return f"SELECT * FROM (SELECT *, {rank_expr} AS _age FROM {pending}) WHERE _age = 1"

    def _newest(self, pending: DataFrame) -> DataFrame:
        """Return each key's rows from the latest batch that contains the key."""
        return self.spark.sql(self._newest_sql("{pending}"), pending=pending)
