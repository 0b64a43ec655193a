"""Silver transactions and live sales aggregates, updated incrementally from the Bronze transaction stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import utc_date
from lastro.gold.summaries import CustomerValue, DailySales, SalesSummary
from lastro.operators.frames import union_by_name
from lastro.operators.joins import lookup
from lastro.schemas import BIGINT, TEXT, TIMESTAMP, TRANSACOES, schema_of
from lastro.silver.frames import Silver
from lastro.silver.rules import get_valid_rows
from lastro.silver.store import SilverTable
from lastro.sources.stores import partition_by_period
from lastro.sources.tables import read_bronze, stream_bronze
from lastro.sources.upserts import KeyedTable
from lastro.sources.workspace import materialized, new_output_folder
from lastro.streaming.runner import CATCH_UP, Pace, follow, run_stateful_stream

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"

_WINDOWS = schema_of(
    inicio=TIMESTAMP, fim=TIMESTAMP, categoria=TEXT, pedidos=BIGINT, ultimo_lote=TEXT
)


def stream_silver_transacoes(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Merge each micro-batch into the Silver transactions table at ``output``."""
    output = output or new_output_folder(spark, "silver")
    silver = SilverTable(spark, output, TRANSACOES)
    stream_df = stream_bronze(spark, data_dir, TRANSACOES, pace.files_per_batch)
    follow(
        stream_df,
        lambda batch_df, batch: silver.merge(batch_df),
        output,
        "transacoes",
        pace,
    )
    return silver.read().drop("atualizado_em")


def _maintain_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    pace: Pace,
    summary_cls: type[SalesSummary],
) -> DataFrame:
    """Update a summary incrementally. Tables are single-writer, so each stream merges into its own Silver table."""
    output = output or new_output_folder(spark, "summary")
    summary = summary_cls(
        SilverTable(spark, f"{output}/_state/{summary_cls.name}", TRANSACOES), output
    )
    stream_df = stream_bronze(spark, data_dir, TRANSACOES, pace.files_per_batch)
    follow(
        stream_df,
        lambda batch_df, batch: summary.absorb(batch_df),
        output,
        summary_cls.name,
        pace,
    )
    return summary.read()


def stream_vendas_diarias(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain daily sales, retracting cancelled and corrected sales as new versions arrive."""
    return _maintain_table(spark, data_dir, output, pace, DailySales)


def stream_customer_value(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain each buyer's lifetime value and segment as transactions and corrections arrive."""
    return _maintain_table(spark, data_dir, output, pace, CustomerValue)


def _deduplicate_orders(bronze_df: DataFrame) -> DataFrame:
    """Emit each order once, in the first batch that contains it, regardless of status or redeliveries.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task; partial aggregation combines
    them before the shuffle. An order is new if all its occurrences have the same batch timestamp.
    """
    return (
        get_valid_rows(bronze_df, TRANSACOES)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("id_transacao", "id_produto", "data_transacao")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("id_produto", "data_transacao")
    )


def stream_category_windows(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Count orders per category in 24-hour windows that slide every six hours.

    New orders are counted per category and six-hour bucket, then added to the four windows that contain
    the bucket. Each window stores the last batch applied to it, which makes replays idempotent.
    """
    output = output or new_output_folder(spark, "windows")
    categories_df = materialized(
        Silver.at(spark, data_dir).catalog.select("id_produto", "categoria")
    )
    windows_table = KeyedTable(
        spark,
        f"{output}/janelas",
        _WINDOWS,
        ["inicio"],
        partition_by_period(utc_date("inicio"), "year"),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        bucket_start = F.window("data_transacao", WINDOW_STEP)["start"].alias("step")
        bucketed_df = batch_df.select("id_produto", bucket_start)
        increments_df = materialized(
            lookup(bucketed_df, categories_df, "id_produto", "left")
            .groupBy("step", "categoria")
            .count()
            .groupBy(F.window("step", WINDOW_LENGTH, WINDOW_STEP), "categoria")
            .agg(F.sum("count").alias("pedidos"))
            .selectExpr(
                "window.start AS inicio", "window.end AS fim", "categoria", "pedidos"
            )
        )
        already_applied_total = F.max(
            F.when(F.col("ultimo_lote") == batch, F.col("pedidos"))
        )
        windows_table.upsert(
            union_by_name([windows_table.matching(increments_df), increments_df])
            .groupBy("inicio", "fim", "categoria")
            .agg(
                F.coalesce(already_applied_total, F.sum("pedidos")).alias("pedidos"),
                F.lit(batch).alias("ultimo_lote"),
            )
        )

    orders_df = _deduplicate_orders(
        stream_bronze(spark, data_dir, TRANSACOES, pace.files_per_batch)
    )
    run_stateful_stream(
        orders_df,
        process_batch,
        output,
        "janelas",
        pace,
        backlog=read_bronze(spark, data_dir, TRANSACOES),
    )
    return windows_table.read().drop("ultimo_lote")
