"""Idempotent loading of files from upload notifications: each is processed once, even if redelivered."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.bronze.documents import IGNORED, IS_JSON_NAME
from lastro.bronze.store import BronzeStore, LoadResult
from lastro.functions.dates import utc_date
from lastro.functions.numbers import zero_if_null
from lastro.operators.frames import union_by_name
from lastro.operators.joins import lookup
from lastro.operators.key_ranges import build_key_range_filter
from lastro.schemas import BIGINT, TEXT, TIMESTAMP, schema_of
from lastro.sources.stores import BatchLog, partition_by_period
from lastro.sources.upserts import KeyedTable
from lastro.sources.workspace import materialized

INVALID_NOTICE = "evento_invalido"
NOT_FOUND = "nao_encontrado"

_LEDGER_SCHEMA = schema_of(
    id_evento=BIGINT,
    arquivo=TEXT,
    entregas=BIGINT,
    status=TEXT,
    linhas_carregadas=BIGINT,
)
_SEEN_SCHEMA = schema_of(id_evento=BIGINT, ocorrido_em=TIMESTAMP, primeiro_lote=TEXT)

_FILES_PER_TASK = 5_000


def has_file_reference() -> Column:
    """Check that a notification has both a bucket and an object name. The result is never null."""
    return ((F.col("bucket") != "") & (F.col("arquivo") != "")).eqNullSafe(True)


def _fetch_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Join requests to their files. Repartition by event ID to avoid skew, as many events may reference one file."""
    request_count = requests.count()
    num_partitions = max(
        1,
        min(request_count, files.sparkSession.sparkContext.defaultParallelism),
        request_count // _FILES_PER_TASK,
    )
    matched = files.filter(build_key_range_filter(requests, "arquivo")).join(
        requests.select("arquivo", "id_evento"), "arquivo"
    )
    return matched.repartition(num_partitions, "id_evento")


@dataclass(frozen=True)
class NotificationLedger:
    """Tracks processed notifications in a ledger stored alongside the Bronze tables."""

    store: BronzeStore

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.store.spark, f"{self.store.location}/eventos", _LEDGER_SCHEMA
        )

    @property
    def _seen(self) -> KeyedTable:
        """Deduplication state: each notification's first batch. Batches query this and never scan the ledger."""
        partitioning = partition_by_period(utc_date("ocorrido_em"), "month")
        return KeyedTable(
            self.store.spark,
            f"{self.store.location}/_state/avisos",
            _SEEN_SCHEMA,
            ["id_evento"],
            partitioning,
        )

    def handle(self, deliveries: DataFrame, files: DataFrame, batch: str) -> LoadResult:
        """Process one batch of deliveries. Notifications seen in earlier batches are counted but not reloaded."""
        delivery_counts = materialized(
            deliveries.groupBy(deliveries.columns).agg(F.count("*").alias("entregas"))
        )
        processed = self._seen.matching(delivery_counts).filter(
            F.col("primeiro_lote") != batch
        )
        events = materialized(
            delivery_counts.join(
                processed.selectExpr("id_evento", "true AS known"), "id_evento", "left"
            )
        )
        new_events = events.filter(F.isnull("known"))
        requested_files = _fetch_files(
            new_events.filter(has_file_reference()).filter(IS_JSON_NAME), files
        )
        result = self.store.store(self.store.judge(requested_files), batch)

        status = (
            F.when(~has_file_reference(), INVALID_NOTICE)
            .when(~F.expr(IS_JSON_NAME), IGNORED)
            .otherwise(F.coalesce("status", F.lit(NOT_FOUND)))
        )
        row_count = zero_if_null(
            F.when(has_file_reference(), F.col("linhas_carregadas"))
        )
        file_statuses = result.audit.select(
            "arquivo", "status", "linhas_carregadas"
        ).distinct()
        outcomes = lookup(new_events, file_statuses, "arquivo", "left").withColumns(
            {"status": status, "linhas_carregadas": row_count}
        )
        self._log.write(batch, union_by_name([outcomes, events.filter("known")]))
        self._seen.upsert(new_events.withColumn("primeiro_lote", F.lit(batch)))
        return result

    def outcomes(self) -> DataFrame:
        """Return one row per notification with its file, delivery count, status and loaded row count."""
        return (
            self._log.read()
            .groupBy("id_evento", "arquivo")
            .agg(
                F.sum("entregas").alias("entregas"),
                F.max("status").alias("status"),
                F.max("linhas_carregadas").alias("linhas_carregadas"),
            )
        )
