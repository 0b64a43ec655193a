"""Revenue reconciliation between Bronze and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import utc_month
from lastro.functions.numbers import is_finite, total
from lastro.functions.text import trim_sql
from lastro.operators.frames import union_by_name
from lastro.operators.joins import lookup
from lastro.schemas import CLIENTES, PRODUTOS, TRANSACOES
from lastro.silver.frames import Silver
from lastro.silver.rules import (
    CANCELLED,
    COMPLETED,
    PENDING,
    get_current_rows,
    is_valid,
    filter_sales,
    get_valid_rows,
    deduplicate_latest,
)
from lastro.sources.tables import read_bronze


def find_orphan_keys(
    transactions_df: DataFrame,
    bronze_customers_df: DataFrame,
    bronze_products_df: DataFrame,
) -> DataFrame:
    """Return the customer and product ids in Silver transactions that have no valid Bronze row."""
    join_keys = ["dimensao", "id"]
    references_df = (
        transactions_df.selectExpr(
            "stack(2, 'clientes', id_cliente, 'produtos', id_produto) AS (dimensao, id)",
            "*",
        )
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("transacoes"),
            total("valor_total", F.col("status") == COMPLETED).alias("receita"),
            F.min("data_transacao").alias("primeira_transacao"),
        )
    )
    dims_df = union_by_name(
        df.withColumns(
            {
                "dimensao": F.lit(entity.name),
                "id": F.col(entity.key),
                "valid": is_valid(entity),
            }
        )
        for entity, df in (
            (CLIENTES, bronze_customers_df),
            (PRODUTOS, bronze_products_df),
        )
    )
    return (
        references_df.join(
            dims_df.groupBy(join_keys).agg(F.bool_or("valid").alias("in_silver")),
            join_keys,
            "left",
        )
        .filter("in_silver IS NOT TRUE")
        .withColumn(
            "causa",
            F.when(F.isnull("in_silver"), "desconhecido").otherwise("rejeitado"),
        )
        .drop("in_silver")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction foreign keys missing from Silver, and the revenue the Gold views omit as a result."""
    dimension_dfs = [
        read_bronze(spark, data_dir, entity) for entity in (CLIENTES, PRODUTOS)
    ]
    return find_orphan_keys(
        Silver.at(spark, data_dir).table(TRANSACOES, through="status"), *dimension_dfs
    )


def summarize_row_outcomes(
    bronze_df: DataFrame, bronze_products_df: DataFrame
) -> DataFrame:
    """Aggregate Bronze transaction row counts and amounts by purchase month and pipeline outcome.

    Ranking all rows of an id would send a hot key to a single task. Instead, every valid row is counted
    as a duplicate, and each Silver row moves one count to its actual outcome. The integer counts are
    netted per amount before any amounts are summed.
    """
    products_df = (
        get_valid_rows(bronze_products_df, PRODUTOS)
        .select("id_produto", F.lit(True).alias("known"))
        .distinct()
    )
    outcome = (
        F.when(F.col("status") == PENDING, "pendente")
        .when(F.col("status") == CANCELLED, "cancelada")
        .when(F.isnull("known"), "sem_produto")
        .otherwise("vendida")
    )
    adjustments_df = (
        lookup(
            get_current_rows(bronze_df, TRANSACOES, through="status"),
            products_df,
            "id_produto",
            "left",
        )
        .withColumn("kept_as", outcome)
        .selectExpr("*", "stack(2, 'duplicada', -1, kept_as, 1) AS (destino, rows)")
    )
    baseline_df = bronze_df.withColumns(
        {
            "destino": F.when(is_valid(TRANSACOES), "duplicada").otherwise("rejeitada"),
            "rows": F.lit(1),
        }
    )
    return (
        union_by_name([baseline_df, adjustments_df])
        .groupBy(utc_month("data_transacao").alias("mes"), "destino", "valor_total")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 0")
        .groupBy("mes", "destino")
        .agg(
            F.sum("rows").alias("linhas"),
            total(F.col("rows") * F.col("valor_total"), is_finite("valor_total")).alias(
                "valor"
            ),
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly transaction row counts and amounts from Bronze to Gold."""
    return summarize_row_outcomes(
        read_bronze(spark, data_dir, TRANSACOES), read_bronze(spark, data_dir, PRODUTOS)
    )


def compute_restatements(bronze_df: DataFrame) -> DataFrame:
    """Compare each month's sales as of month-end close with its current sales, for all months in one pass.

    Only the latest version in each load month can be visible at a close, so each id is deduplicated
    to one row per load month before the window sorts its versions.
    """
    month_cols = {
        "load_month": utc_month("carregado_em"),
        "mes": utc_month("data_transacao"),
    }
    version_window = Window.partitionBy("id_transacao").orderBy(F.desc("load_month"))
    is_sale = F.col("status") == COMPLETED
    valid_df = (
        get_valid_rows(bronze_df, TRANSACOES)
        .drop("metodo_pagamento")
        .withColumns(month_cols)
    )
    sales_df = (
        deduplicate_latest(valid_df, TRANSACOES, "load_month")
        .withColumns(
            {
                "replaced_in": F.lag("load_month").over(version_window),
                "counts_today_in": F.first(F.when(is_sale, F.col("mes"))).over(
                    version_window
                ),
            }
        )
        .filter(is_sale)
    )
    is_current = F.isnull("replaced_in")
    active_at_close = (F.col("load_month") <= F.col("mes")) & (
        is_current | (F.col("replaced_in") > F.col("mes"))
    )
    retained_count = F.count_if(
        active_at_close & (F.col("counts_today_in") == F.col("mes"))
    )
    return (
        sales_df.filter(is_current | active_at_close)
        .groupBy("mes")
        .agg(
            F.count_if(active_at_close).alias("vendas_fechamento"),
            total("valor_total", active_at_close).alias("receita_fechamento"),
            F.count_if(is_current).alias("vendas_atuais"),
            total("valor_total", is_current).alias("receita_atual"),
            (F.count_if(is_current) - retained_count).alias("entraram"),
            (F.count_if(active_at_close) - retained_count).alias("sairam"),
        )
    )


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows and corrections have changed each month's sales since its close."""
    return compute_restatements(read_bronze(spark, data_dir, TRANSACOES))


def summarize_rejected_sale_updates(bronze_df: DataFrame) -> DataFrame:
    """Aggregate sales and revenue by month and ``status_posterior``, the status of a newer row that Silver rejected.

    If a sale has several such rows, the latest is used. Ties go to the status that sorts last.
    """
    update = F.struct("carregado_em", F.expr(trim_sql("status")).alias("status"))
    rejected_df = (
        bronze_df.filter(~is_valid(TRANSACOES))
        .groupBy("id_transacao")
        .agg(F.max(update).alias("rejected"))
    )
    return (
        filter_sales(get_current_rows(bronze_df, TRANSACOES, through="status"))
        .join(rejected_df, "id_transacao")
        .filter("rejected.carregado_em > carregado_em")
        .groupBy(
            utc_month("data_transacao").alias("mes"),
            F.col("rejected.status").alias("status_posterior"),
        )
        .agg(F.count("*").alias("vendas"), F.sum("valor_total").alias("receita"))
    )


def outdated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue that Gold still shows because a later update, such as a refund, was rejected."""
    return summarize_rejected_sale_updates(read_bronze(spark, data_dir, TRANSACOES))
