"""Stored Silver tables, with full refresh, incremental merge and a change data feed."""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.functions.dates import utc_date
from lastro.operators.joins import semi_join, lookup
from lastro.schemas import (
    CLIENTES,
    DATE,
    ENTITIES,
    LOADED_AT,
    PRODUTOS,
    TEXT,
    TRANSACOES,
    Entity,
    schema_of,
)
from lastro.session import map_concurrently
from lastro.silver.rules import get_current_rows, precedence
from lastro.sources import files
from lastro.sources.stores import BatchLog, batch_name, partition_by_period
from lastro.sources.tables import load_promoted_columns
from lastro.sources.upserts import KeyedTable
from lastro.sources.workspace import materialized

log = logging.getLogger(__name__)

INSERTED = "inserido"
UPDATED = "atualizado"
UNCHANGED = "inalterado"
REMOVED = "removido"

# If 'true', a refresh partitions Silver by day, which suits very large tables. The table then keeps that layout.
DAILY_FOLDERS_SETTING = "spark.lastro.dailySilverFolders"

# Tables are partitioned by a date that rarely changes, so inserts and updates touch few partitions.
_LAYOUTS = {
    CLIENTES: ("data_cadastro", "year"),
    PRODUTOS: ("criado_em", "year"),
    TRANSACOES: ("data_transacao", "month"),
}

_MERGE = "mescla"


class TableVersion(NamedTuple):
    """A Silver table version: the id of its last full refresh and the number of merges since."""

    refresh: str
    merges: int


def get_rollback_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the log of load times excluded from all Silver tables at the location. Bronze keeps their rows."""
    return BatchLog(spark, f"{location}/_retiradas/cargas", StructType([LOADED_AT]))


class SilverTable:
    """The stored table for one entity under a Silver location."""

    def __init__(self, spark: SparkSession, location: str, entity: Entity):
        self.spark = spark
        self.entity = entity = load_promoted_columns(spark, location, entity)
        self.withdrawn = get_rollback_log(spark, location)
        self.path = f"{location}/{entity.name}"
        image_schema = StructType([*entity.fields, *entity.derived, LOADED_AT])
        feed_schema = schema_of(
            id=TEXT,
            acao=TEXT,
            campos_alterados=TEXT,
            antes=image_schema,
            depois=image_schema,
        )
        self._feed = BatchLog(spark, f"{self.path}/_changes/feed", feed_schema)
        self._staging = f"{location}/_staging/{entity.name}"
        self._merge_note = f"{self.path}/_changes/note"
        self._refresh_note = f"{self.path}/_changes/refresh"

    @property
    def table(self) -> KeyedTable:
        """The underlying table, with the partition layout it was written in."""
        daily_table = self._layout(daily=True)
        return (
            daily_table
            if daily_table.settled.has_folders()
            else self._layout(daily=False)
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read()

    def read_by_month(self) -> DataFrame:
        """Read the transactions with a ``mes`` column that supports partition pruning."""
        table = self.table
        return table.read_filed().selectExpr(*table.schema.names, _month_sql(table))

    def sql(self) -> str:
        """Return the SQL query for the current rows, including ``mes`` for transactions."""
        table = self.table
        columns = table.schema.names + (
            [_month_sql(table)] if self.entity == TRANSACOES else []
        )
        return f"SELECT {', '.join(columns)} FROM ({table.sql()})"

    def position(self) -> TableVersion:
        """Return the table version for change feed consumers. The refresh id is generated on first access."""
        self._apply_noted_entry()
        if not files.read_metadata_file(self.spark, self._refresh_note):
            files.write_note(self.spark, self._refresh_note, uuid.uuid4().hex)
        return TableVersion(
            files.read_metadata_file(self.spark, self._refresh_note),
            self._feed.batches_written(_MERGE),
        )

    def changes(self, after_merges: int = 0) -> DataFrame:
        """Return the change feed since the last full refresh, skipping the first ``after_merges`` merges.

        There is one row per merge and id whose current row was replaced: ``id``, ``acao``,
        ``campos_alterados`` and the before and after images ``antes`` and ``depois``. A row resent
        with the same content is 'inalterado'; only its load time changes.
        """
        return self._entries(after_merges).drop("lote")

    def net_changes(
        self, after_merges: int = 0, only: Column | None = None
    ) -> DataFrame:
        """Return ``changes`` collapsed to one row per id, from its first ``antes`` to its last ``depois``.

        A change that is later reverted is 'inalterado'. ``only`` filters the entries before they are collapsed.
        """
        changes_df = (
            self._entries(after_merges)
            if only is None
            else self._entries(after_merges).filter(only)
        )
        if self._feed.batches_written(_MERGE) <= after_merges + 1:
            return changes_df.drop("lote")
        aggs = F.min_by("antes", "lote").alias("antes"), F.max_by(
            "depois", "lote"
        ).alias("depois")
        return self._classified(
            changes_df.groupBy("id")
            .agg(*aggs)
            .filter("antes IS NOT NULL OR depois IS NOT NULL")
        )

    def refresh(self, bronze_df: DataFrame) -> None:
        """Rebuild the table from the given Bronze rows and reset its change feed.

        Readers see the old table while the new one is computed, and it stays in place if that fails.
        """
        partition_by_day = (
            self.spark.conf.get(DAILY_FOLDERS_SETTING, "false").lower() == "true"
        )
        table = self._layout(daily=True) if partition_by_day else self.table
        table.overwrite(self._stamped(self._current(bronze_df)), self._staging)
        log.info("Refreshed %s", self.path)

    def merge(self, bronze_df: DataFrame) -> None:
        """Upsert new Bronze rows, with the same result as a full refresh over the old and new rows.

        Changes are written to the feed first and applied from there, so an interrupted merge is
        completed by the next one. Falls back to a full refresh if the table does not exist yet.
        """
        if not self.exists():
            self.refresh(bronze_df)
            return
        self._apply_noted_entry()
        source_df = materialized(self._current(bronze_df))
        target_df = self._images(self.table.matching(source_df), "antes")
        should_upsert = F.isnull("antes") | (
            precedence(self.entity, "depois") < precedence(self.entity, "antes")
        )
        self._apply(
            self._images(source_df, "depois")
            .join(target_df, "id", "left")
            .filter(should_upsert)
        )

    def roll_back(self, bronze_df: DataFrame) -> None:
        """Revert rows from rolled-back loads to their latest remaining Bronze version, deleting those with none."""
        self._apply_noted_entry()
        self.table.recover()
        affected_df = materialized(
            semi_join(self.read(), self.withdrawn.read(), LOADED_AT.name)
        )
        restored_df = self._current(semi_join(bronze_df, affected_df, self.entity.key))
        self._apply(
            self._images(affected_df, "antes").join(
                self._images(restored_df, "depois"), "id", "left"
            )
        )

    def _layout(self, daily: bool) -> KeyedTable:
        schema = self.entity.silver_schema
        date_col, grain = _LAYOUTS[self.entity]
        day = (
            F.col(date_col) if schema[date_col].dataType == DATE else utc_date(date_col)
        )
        return KeyedTable(
            self.spark,
            self.path,
            schema,
            [self.entity.key],
            partition_by_period(day, "day" if daily else grain),
        )

    def _current(self, bronze_df: DataFrame) -> DataFrame:
        """Compute Silver rows from Bronze, null-filling missing promoted columns and excluding rolled-back loads."""
        if missing_cols := [
            name for name, _ in self.entity.promoted if name not in bronze_df.columns
        ]:
            bronze_df = bronze_df.withColumns(
                dict.fromkeys(missing_cols, F.lit(None).cast(TEXT))
            )
        if self.withdrawn.exists():
            bronze_df = lookup(
                bronze_df, self.withdrawn.read(), LOADED_AT.name, "left_anti"
            )
        return get_current_rows(bronze_df, self.entity)

    def _entries(self, after_merges: int) -> DataFrame:
        first_batch = batch_name(_MERGE, after_merges)
        next_batch = self._feed.next_batch(_MERGE)
        return self._feed.read_by_batch().filter(
            (F.col("lote") >= first_batch) & (F.col("lote") < next_batch)
        )

    def _images(self, df: DataFrame, image_col: str) -> DataFrame:
        return df.select(
            F.col(self.entity.key).alias("id"),
            F.struct(*self._feed.schema[image_col].dataType.names).alias(image_col),
        )

    def _classified(self, images_df: DataFrame) -> DataFrame:
        diff_exprs = [
            f"IF(antes.{name} <=> depois.{name}, NULL, '{name}')"
            for name in sorted(self.entity.columns)
        ]
        action = f"""CASE WHEN antes IS NULL THEN '{INSERTED}' WHEN depois IS NULL THEN '{REMOVED}'
                          WHEN campos_alterados != '' THEN '{UPDATED}' ELSE '{UNCHANGED}' END"""
        changed_fields = f"IF(antes IS NULL OR depois IS NULL, NULL, concat_ws(',', {', '.join(diff_exprs)}))"
        return images_df.withColumn(
            "campos_alterados", F.expr(changed_fields)
        ).withColumn("acao", F.expr(action))

    def _apply(self, images_df: DataFrame) -> None:
        batch_id = self._feed.next_batch(_MERGE)
        files.write_note(self.spark, self._merge_note, batch_id)
        self._feed.write(batch_id, self._classified(images_df))
        self._apply_noted_entry(is_new=F.col("acao") == INSERTED)
        log.info("Merged %s into %s", batch_id, self.path)

    def _apply_noted_entry(self, is_new: Column | None = None) -> None:
        """Apply the change feed batch of the pending merge, provided it was fully written.

        After an interruption no row can be assumed new, since the batch may already have been applied.
        """
        batch_id = files.read_metadata_file(self.spark, self._merge_note)
        if batch_id in ("", self._feed.next_batch(_MERGE)):
            return
        changes_df = self._feed.read_batch(batch_id)
        upserts_df = self._stamped(
            changes_df.filter(F.col("acao") != REMOVED).select("depois.*", "acao")
        )
        self.table.upsert(
            upserts_df,
            changes_df.filter(F.col("acao") == REMOVED).select("antes.*"),
            is_new,
        )
        files.write_note(self.spark, self._merge_note, "")

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Add the refresh timestamp and enforce NOT NULL constraints on write, since Parquet does not."""

        def enforce_not_null(name: str) -> Column:
            return F.expr(
                f"coalesce({name}, raise_error('Required column {self.entity.name}.{name} is null'))"
            )

        checks = {
            field.name: enforce_not_null(field.name)
            for field in self.entity.fields
            if not field.nullable
        }
        return df.withColumns(checks | {"atualizado_em": F.current_timestamp()})


def _month_sql(table: KeyedTable) -> str:
    return "mes" if table.period == "mes" else f"trunc({table.period}, 'month') AS mes"


def silver_sql(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each stored Silver table's name to the SQL query for its current rows."""
    queries = map_concurrently(
        spark, lambda entity: SilverTable(spark, location, entity).sql(), ENTITIES
    )
    return {entity.name: query for entity, query in zip(ENTITIES, queries)}


def get_change_images(changes_df: DataFrame) -> DataFrame:
    """Return the before and after images of inserts, updates and deletes as flat Silver rows."""
    return changes_df.filter(F.col("acao") != UNCHANGED).select(
        F.inline(F.array_compact(F.array("antes", "depois")))
    )
