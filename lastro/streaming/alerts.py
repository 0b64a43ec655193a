"""Streaming alert tables that are corrected when late data arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import hours_between, shift_timestamp, utc_date
from lastro.functions.labels import stock_level
from lastro.operators.frames import union_by_name
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.operators.sequences import detect_hot_keys, previous, timeline
from lastro.schemas import (
    BIGINT,
    CLIENTES,
    DOUBLE,
    PRODUTOS,
    TEXT,
    TIMESTAMP,
    TRANSACOES,
    schema_of,
)
from lastro.session import run_concurrently
from lastro.silver.rules import PENDING, get_valid_rows, deduplicate_latest
from lastro.sources.stores import (
    BatchLog,
    Partitioning,
    batch_name,
    partition_by_period,
)
from lastro.sources.tables import read_bronze, stream_bronze
from lastro.sources.upserts import KeyedTable
from lastro.sources.workspace import materialized, new_output_folder
from lastro.streaming.runner import CATCH_UP, Pace, follow, run_stateful_stream

ALERT_LEVELS = ("Esgotado", "Estoque Baixo")
PAYMENT_DEADLINE = timedelta(hours=72)


def _partition_by_month(timestamp_col: str) -> Partitioning:
    return partition_by_period(utc_date(timestamp_col), "month")


class StockAlerts:
    """One alert per catalog snapshot in which a product becomes sold out or low on stock."""

    schema = schema_of(
        id_produto=TEXT,
        carregado_em=TIMESTAMP,
        status_estoque=TEXT,
        status_anterior=TEXT,
        quantidade_estoque=BIGINT,
        fornecedor=TEXT,
    )

    def __init__(self, spark: SparkSession, location: str):
        snapshot_keys = ["id_produto", "carregado_em"]
        self.table = KeyedTable(
            spark,
            f"{location}/alertas_estoque",
            self.schema,
            snapshot_keys,
            _partition_by_month("carregado_em"),
        )
        catalog_schema = PRODUTOS.bronze_schema
        partitioning = _partition_by_month("carregado_em")
        self._snapshots = KeyedTable(
            spark,
            f"{location}/_state/catalogo",
            catalog_schema,
            snapshot_keys,
            partitioning,
        )
        self._latest = KeyedTable(
            spark,
            f"{location}/_state/catalogo_atual",
            catalog_schema,
            ["id_produto"],
            partitioning,
        )

    def absorb(self, bronze_df: DataFrame, batch: str) -> None:
        """Merge a batch of snapshots and recompute each product's alerts from its earliest incoming load time.

        Earlier alerts cannot change, and only the preceding snapshot is needed for the previous stock level.
        That is the product's latest snapshot, so its history is read only for late or replayed data.
        """
        incoming_df = materialized(get_valid_rows(bronze_df, PRODUTOS))
        earliest_df = incoming_df.groupBy("id_produto").agg(
            F.min("carregado_em").alias("earliest")
        )
        is_affected = F.expr("carregado_em >= earliest")
        existing_df, metrics = step(
            lookup(self._latest.matching(incoming_df), earliest_df, "id_produto"),
            late=F.count_if(is_affected),
        )
        if metrics["late"]:
            existing_df = union_by_name(
                [
                    existing_df,
                    self._snapshots.matching(
                        existing_df.filter(is_affected), on=["id_produto"]
                    ),
                ]
            )
        combined_df = lookup(
            union_by_name([existing_df.drop("earliest"), incoming_df]),
            earliest_df,
            "id_produto",
        )
        flagged_df = combined_df.withColumn(
            "to_review", F.when(is_affected, F.col("carregado_em"))
        )
        history_df = materialized(deduplicate_latest(flagged_df, PRODUTOS, "to_review"))
        labelled_df = history_df.withColumn(
            "status_estoque", stock_level("quantidade_estoque")
        )
        recomputed_df = (
            timeline(
                ["id_produto"],
                ["carregado_em"],
                detect_hot_keys(history_df, "id_produto"),
            )
            .scan(labelled_df, status_anterior=previous("status_estoque"))
            .filter(F.isnotnull("to_review"))
        )
        level = F.col("status_estoque")
        is_alert = level.isin(*ALERT_LEVELS) & ~level.eqNullSafe(
            F.col("status_anterior")
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.upsert(
                recomputed_df.filter(is_alert), dropping=recomputed_df.filter(~is_alert)
            ),
            lambda: self._snapshots.upsert(history_df.filter(F.isnotnull("to_review"))),
        )
        self._latest.upsert(deduplicate_latest(history_df, PRODUTOS))


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Raise an alert whenever a product becomes sold out or low on stock as snapshots stream in."""
    output = output or new_output_folder(spark, "alerts")
    alerts = StockAlerts(spark, output)
    follow(
        stream_bronze(spark, data_dir, PRODUTOS, pace.files_per_batch),
        alerts.absorb,
        output,
        "estoque",
        pace,
    )
    return alerts.table.read()


class PendingTimeouts:
    """Payments not settled by their deadline, measured against the latest load time seen, not wall-clock time."""

    schema = schema_of(
        id_transacao=TEXT,
        pendente_desde=TIMESTAMP,
        prazo=TIMESTAMP,
        resolvido_em=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, location: str):
        table_args = self.schema, ["id_transacao"], _partition_by_month("prazo")
        self.table = KeyedTable(spark, f"{location}/pagamentos_vencidos", *table_args)
        self._not_yet_due = KeyedTable(
            spark, f"{location}/_state/a_vencer", *table_args
        )
        self._clock = BatchLog(
            spark, f"{location}/_state/relogio", schema_of(latest=TIMESTAMP)
        )

    @staticmethod
    def milestones(bronze_df: DataFrame) -> DataFrame:
        """Return the first pending, first settled and latest load timestamps for each transaction."""
        is_pending = F.col("status") == PENDING
        loaded_at = F.col("carregado_em")
        return (
            get_valid_rows(bronze_df, TRANSACOES)
            .groupBy("id_transacao")
            .agg(
                F.min(F.when(is_pending, loaded_at)).alias("pendente_desde"),
                F.min(F.when(~is_pending, loaded_at)).alias("resolvido_em"),
                F.max(loaded_at).alias("latest"),
            )
        )

    def absorb(self, updates_df: DataFrame, batch: str) -> None:
        """Apply a batch of updated milestones, advance the high-water mark and record overdue payments."""
        previous_marks = [
            self._clock.read_batch(batch_name(name, count - 1))
            for name, count in self._clock.progress().items()
        ]
        latest_df = materialized(
            union_by_name([updates_df, *previous_marks]).agg(
                F.max("latest").alias("latest")
            )
        )
        high_water_mark = (
            self._clock.write(batch, latest_df)
            .select(F.unix_micros("latest"))
            .first()[0]
        )
        is_due = F.unix_micros("prazo") <= F.lit(high_water_mark)

        pending_df = updates_df.filter(F.isnotnull("pendente_desde"))
        unsettled_df = (
            pending_df.withColumn(
                "prazo", shift_timestamp("pendente_desde", PAYMENT_DEADLINE)
            )
            .filter("resolvido_em IS NULL OR resolvido_em > prazo")
            .select(self.schema.names)
        )
        self._not_yet_due.recover()
        expired_df = (
            self._not_yet_due.read()
            .filter(is_due)
            .join(pending_df, "id_transacao", "left_anti")
        )
        # Write timeouts before deleting them from the state table, so a failure between the upserts loses none.
        self.table.upsert(
            union_by_name([expired_df, unsettled_df.filter(is_due)]),
            dropping=pending_df,
        )
        self._not_yet_due.upsert(
            unsettled_df.filter(~is_due),
            dropping=union_by_name([pending_df, expired_df]),
        )


def stream_pending_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Detect payments that are still unsettled 72 hours after they were first seen as pending."""
    output = output or new_output_folder(spark, "alerts")
    timeouts = PendingTimeouts(spark, output)
    milestones_df = timeouts.milestones(
        stream_bronze(spark, data_dir, TRANSACOES, pace.files_per_batch)
    )
    backlog_df = read_bronze(spark, data_dir, TRANSACOES)
    run_stateful_stream(
        milestones_df, timeouts.absorb, output, "pagamentos", pace, backlog_df
    )
    return timeouts.table.read()


class EarlyPurchases:
    """Purchases that were loaded before their customer record.

    A customer's first load time can only decrease, so an on-time purchase row never becomes early.
    State is therefore needed only for early purchases, not for the whole transaction stream.
    """

    schema = schema_of(
        id_transacao=TEXT,
        id_cliente=TEXT,
        transacao_carregada_em=TIMESTAMP,
        cliente_carregado_em=TIMESTAMP,
        espera_horas=DOUBLE,
    )

    def __init__(self, spark: SparkSession, location: str):
        purchase_keys = ["id_cliente", "id_transacao"]
        partitioning = _partition_by_month("transacao_carregada_em")
        self.table = KeyedTable(
            spark,
            f"{location}/compras_adiantadas",
            self.schema,
            purchase_keys,
            partitioning,
        )
        first_seen_schema = schema_of(id_cliente=TEXT, cliente_carregado_em=TIMESTAMP)
        table_args = (
            first_seen_schema,
            ["id_cliente"],
            _partition_by_month("cliente_carregado_em"),
        )
        self._customers = KeyedTable(
            spark, f"{location}/_state/clientes_vistos", *table_args
        )

    @staticmethod
    def arrivals(transactions_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        """Union the valid rows of both Bronze streams. Customer rows have a null ``id_transacao``."""
        purchases_df = get_valid_rows(transactions_df, TRANSACOES).select(
            "id_transacao", "id_cliente", "carregado_em"
        )
        return union_by_name(
            [
                purchases_df,
                get_valid_rows(customers_df, CLIENTES).select(
                    "id_cliente", "carregado_em"
                ),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch: str) -> None:
        purchase_ts_col = "transacao_carregada_em"
        customer_ts_col = "cliente_carregado_em"
        batch_df = materialized(batch_df)
        customers_df = batch_df.filter(F.isnull("id_transacao")).select(
            "id_cliente", F.col("carregado_em").alias(customer_ts_col)
        )
        purchases_df = batch_df.filter(F.isnotnull("id_transacao")).withColumnRenamed(
            "carregado_em", purchase_ts_col
        )
        stored_df = self._customers.matching(batch_df.select("id_cliente").distinct())
        stored_df = stored_df.withColumn("stored", F.col(customer_ts_col))
        is_changed = ~F.min(customer_ts_col).eqNullSafe(F.min("stored"))
        first_seen_df = materialized(
            union_by_name([stored_df, customers_df])
            .groupBy("id_cliente")
            .agg(
                F.min(customer_ts_col).alias(customer_ts_col),
                is_changed.alias("is_news"),
            )
        )
        redelivered_df = self.table.matching(
            purchases_df.select(self.table.keys).distinct()
        )
        customer_matches_df = self.table.matching(
            first_seen_df.filter("is_news"), on=["id_cliente"]
        )
        affected_df = union_by_name([redelivered_df, customer_matches_df]).select(
            purchases_df.columns
        )
        early_df = (
            lookup(
                union_by_name([purchases_df, affected_df]),
                first_seen_df,
                "id_cliente",
                "left",
            )
            .filter(
                F.isnull(customer_ts_col)
                | (F.col(customer_ts_col) > F.col(purchase_ts_col))
            )
            .groupBy("id_transacao", "id_cliente", customer_ts_col)
            .agg(F.min(purchase_ts_col).alias(purchase_ts_col))
            .withColumn("espera_horas", hours_between(purchase_ts_col, customer_ts_col))
        )
        self.table.upsert(early_df, dropping=affected_df)
        self._customers.upsert(first_seen_df.filter("is_news"))


def stream_late_customer_match(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Match the transaction and customer streams, and track purchases loaded before their customer record."""
    output = output or new_output_folder(spark, "alerts")
    early_purchases = EarlyPurchases(spark, output)
    streams = [
        stream_bronze(spark, data_dir, entity, pace.files_per_batch)
        for entity in (TRANSACOES, CLIENTES)
    ]
    follow(
        early_purchases.arrivals(*streams),
        early_purchases.absorb,
        output,
        "compras",
        pace,
    )
    return early_purchases.table.read()
