"""Bronze data quality monitoring: column profiles, load health and ingestion latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lastro.functions.dates import (
    hours_between,
    micros,
    micros_between,
    utc_date,
    utc_month,
)
from lastro.functions.text import trim_sql
from lastro.operators.frames import union_by_name
from lastro.operators.iteration import step
from lastro.operators.series import period_window, fill_missing_periods
from lastro.schemas import ENTITIES, TEXT, TRANSACOES
from lastro.silver.rules import is_valid, get_valid_rows
from lastro.sources.tables import read_bronze

LATE_AFTER = timedelta(hours=24)
DELAY_THRESHOLD_DAYS = {
    "ate_1_dia": 1,
    "ate_3_dias": 3,
    "ate_7_dias": 7,
    "ate_30_dias": 30,
    "ate_90_dias": 90,
}

# 2^14 HyperLogLog registers give a standard error of 0.8% and use 16 kB per column.
_SKETCH_BITS = 14


def _column_stats(field: StructField) -> Column:
    name = field.name
    text_metrics = {
        "em_branco": f"count_if(trimmed_bytes_{name} = 0)",
        "com_espacos": f"count_if(trimmed_bytes_{name} < octet_length({name}))",
        "comprimento_maximo": f"max(length({name}))",
    }
    exprs = [
        f"bigint({sql if field.dataType == TEXT else 'NULL'}) AS {metric}"
        for metric, sql in text_metrics.items()
    ]
    sketch = (
        f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
    )
    return F.expr(
        f"struct('{name}' AS coluna, count(*) AS linhas, count(*) - count({name}) AS nulos, {', '.join(exprs)},"
        f" hll_sketch_estimate({sketch}) AS distintos)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, in a single pass that keeps only counters and sketches per task."""
    text_cols = [field.name for field in df.schema if field.dataType == TEXT]
    sizes_df = df.selectExpr(
        "*",
        *[
            f"octet_length({trim_sql(name)}) AS trimmed_bytes_{name}"
            for name in text_cols
        ],
    )
    return sizes_df.agg(
        F.array(*map(_column_stats, df.schema)).alias("columns")
    ).select(F.inline("columns"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every Bronze column: nulls, blanks, untrimmed values, max length and approximate distinct count."""
    return union_by_name(
        profile_columns(read_bronze(spark, data_dir, entity)).select(
            F.lit(entity.name).alias("tabela"), "*"
        )
        for entity in ENTITIES
    )


def check_load_health(bronze_df: DataFrame) -> DataFrame:
    """Return load metrics and an alert status for each day from the first transaction load to the last.

    The alerts, in priority order, are: no load, more than 20% of rows rejected, and more than twice
    the mean volume of the previous seven days.
    """
    delay_micros = micros_between("data_transacao", "carregado_em")
    daily_df = bronze_df.groupBy(utc_date("carregado_em").alias("data_carga")).agg(
        F.count_distinct("carregado_em").alias("cargas"),
        F.count("*").alias("linhas"),
        F.count_if(~is_valid(TRANSACOES)).alias("rejeitadas"),
        F.count_if(delay_micros > micros(LATE_AFTER)).alias("atrasadas"),
        F.count_if(delay_micros < 0).alias("futuras"),
    )
    prior_week = period_window("data_carga").rowsBetween(-7, -1)
    row_count = F.col("linhas")
    alert = (
        F.when(row_count == 0, "sem_carga")
        .when(5 * F.col("rejeitadas") > row_count, "rejeicao_alta")
        .when(7 * row_count > 2 * F.col("linhas_7_dias"), "pico")
        .otherwise("ok")
    )
    return (
        fill_missing_periods(daily_df, "data_carga")
        .withColumn(
            "linhas_7_dias",
            F.when(
                F.count("*").over(prior_week) == 7, F.sum(row_count).over(prior_week)
            ),
        )
        .withColumn("alerta", alert)
    )


def load_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily transaction loads for outages, bad exports, volume spikes and late-arriving rows."""
    return check_load_health(read_bronze(spark, data_dir, TRANSACOES))


def compute_load_delays(bronze_df: DataFrame) -> DataFrame:
    """Return, per purchase month, the share of transactions whose first valid row loaded within each threshold.

    A share is null until its threshold has elapsed for the whole month as of the latest load, since rows that
    have not arrived yet would leave it overstated. Transactions dated after their load have no delay and are
    counted separately in ``futuras``. If a transaction's date was amended, its earliest purchase time is used.
    """
    delay = hours_between("data_transacao", "carregado_em")
    counts = [
        F.count_if(delay.between(0, 24 * days)).alias(name)
        for name, days in DELAY_THRESHOLD_DAYS.items()
    ]
    monthly_df, metrics = step(
        get_valid_rows(bronze_df, TRANSACOES)
        .groupBy("id_transacao")
        .agg(
            *[F.min(name).alias(name) for name in ("data_transacao", "carregado_em")],
            F.max("carregado_em").alias("last"),
        )
        .groupBy(utc_month("data_transacao").alias("mes"))
        .agg(
            F.count_if(delay >= 0).alias("transacoes"),
            F.count_if(delay < 0).alias("futuras"),
            *counts,
            F.max(F.when(delay >= 0, delay)).alias("horas_maxima"),
            F.max(utc_date("last")).alias("last_day"),
        ),
        today=F.max("last_day"),
    )
    days_elapsed = F.datediff(F.lit(metrics["today"]), F.add_months("mes", 1))
    shares = {
        name: F.when(days_elapsed >= days, F.try_divide(name, "transacoes"))
        for name, days in DELAY_THRESHOLD_DAYS.items()
    }
    return monthly_df.withColumns(shares).drop("last_day")


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of purchases, which shows when a period's metrics can be considered final."""
    return compute_load_delays(read_bronze(spark, data_dir, TRANSACOES))
