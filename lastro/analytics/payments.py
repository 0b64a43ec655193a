"""Payment analytics: outcomes, status transitions, outliers and double charges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.analytics.sales import sale_month
from lastro.functions.dates import (
    hours_between,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from lastro.functions.numbers import cents, total
from lastro.operators.joins import lookup
from lastro.operators.ranks import value_at, compute_value_ranks
from lastro.operators.sequences import (
    SkewCondition,
    detect_hot_keys,
    previous,
    timeline,
)
from lastro.schemas import TRANSACOES
from lastro.silver.frames import Silver
from lastro.silver.rules import CANCELLED, COMPLETED, PENDING, get_version_history
from lastro.sources.tables import read_bronze
from lastro.sources.workspace import materialized

MIN_SALES_FOR_QUARTILES = 20
DOUBLE_CHARGE_GAP = timedelta(seconds=60)

_OUTCOME_COLUMNS = {
    COMPLETED: ("concluidas", "valor_concluido"),
    PENDING: ("pendentes", "valor_pendente"),
    CANCELLED: ("canceladas", "valor_cancelado"),
}


def summarize_outcomes_by_method(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts by status. The cancellation rate excludes pending transactions."""
    status = F.col("status")
    return (
        transactions.groupBy(sale_month(), "metodo_pagamento")
        .agg(
            *[
                F.count_if(status == name).alias(count_col)
                for name, (count_col, _) in _OUTCOME_COLUMNS.items()
            ],
            *[
                total("valor_total", status == name).alias(sum_col)
                for name, (_, sum_col) in _OUTCOME_COLUMNS.items()
            ],
        )
        .withColumn(
            "taxa_cancelamento",
            F.try_divide("canceladas", F.col("canceladas") + F.col("concluidas")),
        )
    )


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed, pending and cancelled transactions per payment method and month."""
    return summarize_outcomes_by_method(Silver.at(spark, data_dir).transacoes)


def compute_status_transitions(
    transaction_versions: DataFrame, skewed: SkewCondition = True
) -> DataFrame:
    """Summarize status transitions between loads, timed from the first consecutive load with the previous status."""
    status_timeline = timeline(["id_transacao"], ["carregado_em"], skewed)
    df = transaction_versions.selectExpr(
        "id_transacao", "carregado_em", "status AS status_para", "metodo_pagamento"
    )
    status_changes = status_timeline.scan(df, status_de=previous("status_para")).filter(
        "status_de IS DISTINCT FROM status_para"
    )
    transitions = materialized(
        status_timeline.scan(status_changes, since=previous("carregado_em"))
        .filter(F.isnotnull("since"))
        .select(
            F.struct("status_de", "status_para", "metodo_pagamento").alias("move"),
            hours_between("since", "carregado_em").alias("hours"),
        )
    )
    median_rank = (F.col("size") + 1) / 2
    metrics = {
        "transicoes": F.sum("equal"),
        "horas_media": F.sum(F.col("hours") * F.col("equal")) / F.sum("equal"),
        "horas_mediana": (
            value_at("hours", F.floor(median_rank))
            + value_at("hours", F.ceil(median_rank))
        )
        / 2,
        "horas_maxima": F.max("hours"),
    }
    return (
        compute_value_ranks(transitions, ["move"], "hours")
        .groupBy("move")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("move.*", *metrics)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of transaction status transitions per payment method."""
    bronze = read_bronze(spark, data_dir, TRANSACOES)
    skewed = detect_hot_keys(bronze, "id_transacao")
    return compute_status_transitions(
        get_version_history(bronze, TRANSACOES, skewed), skewed
    )


def find_value_outliers(sales: DataFrame) -> DataFrame:
    """Find sales whose amount exceeds Q3 + 3 * IQR for their product, using exact quartiles."""
    output_cols = ["id_transacao", "id_produto", "id_cliente", "valor_total"]
    amounts = materialized(sales.select(output_cols)).withColumn(
        "cents", cents("valor_total")
    )
    q1_rank = F.col("size") / 4
    thresholds = (
        compute_value_ranks(amounts, ["id_produto"], "cents")
        .filter(F.col("size") >= MIN_SALES_FOR_QUARTILES)
        .groupBy("id_produto")
        .agg(
            value_at("cents", F.ceil(q1_rank)).alias("q1"),
            value_at("cents", F.ceil(3 * q1_rank)).alias("q3"),
        )
        .withColumn("limite", F.expr("q3 + 3 * (q3 - q1)"))
    )
    outliers = lookup(amounts, thresholds, "id_produto").filter("cents > limite")
    return outliers.select(
        *output_cols,
        *[(F.col(name) / 100).alias(name) for name in ("q1", "q3", "limite")],
    )


def sale_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with an unusually high amount for their product."""
    return find_value_outliers(Silver.at(spark, data_dir).sales)


def find_double_charges(
    sales: DataFrame, gap: timedelta = DOUBLE_CHARGE_GAP
) -> DataFrame:
    """Find sales within ``gap`` of a previous sale with the same customer, product, quantity and amount.

    Only a recent match matters, so the window is also partitioned by short time buckets instead of sorting
    a key's full history. Sales near the end of a bucket are replicated into the next to catch matches across
    the boundary.
    """
    bucket_width = 30 * gap
    sale_bucket = time_bucket("data_transacao", bucket_width)
    buckets = F.sequence(
        sale_bucket, time_bucket(shift_timestamp("data_transacao", gap), bucket_width)
    )
    match_window = Window.partitionBy(
        "slot", "id_cliente", "id_produto", "quantidade", cents("valor_total")
    )
    ordered_window = match_window.orderBy("data_transacao", "id_transacao")
    return (
        sales.withColumn("slot", F.explode(buckets))
        .withColumns(
            {
                "id_anterior": F.lag("id_transacao").over(ordered_window),
                "segundos": micros_between(
                    F.lag("data_transacao").over(ordered_window), "data_transacao"
                )
                / 1e6,
            }
        )
        .filter(
            (F.col("slot") == sale_bucket) & (F.col("segundos") <= gap.total_seconds())
        )
        .select(
            "id_transacao",
            "id_anterior",
            "id_cliente",
            "id_produto",
            "valor_total",
            "data_transacao",
            "segundos",
        )
    )


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales repeated within a minute under a different id, which Silver deduplication cannot detect."""
    return find_double_charges(Silver.at(spark, data_dir).sales)
