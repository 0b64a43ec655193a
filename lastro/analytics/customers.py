"""Customer lifecycle analytics: RFM scores, retention, growth accounting and segment migration.

Sales are pre-aggregated to one row per customer and day or month before any per-customer sort,
so window partitions are bounded by the number of periods, even for the largest reseller.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.analytics.sales import sale_month
from lastro.functions.dates import calendar_months_between, month_sequence, utc_date
from lastro.functions.labels import VALUE_SEGMENTS
from lastro.functions.numbers import zero_if_null, round_to_cents
from lastro.gold.views import view
from lastro.operators.joins import lookup
from lastro.operators.ranks import compute_value_ranks
from lastro.operators.series import period_window, fill_missing_periods
from lastro.periods import QUARTER_END
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized


def compute_rfm_scores(lifetime_values: DataFrame) -> DataFrame:
    """Compute RFM scores from the exact fraction of buyers ranked strictly lower. Ties get the same score."""
    buyers = materialized(
        lifetime_values.filter("numero_transacoes > 0").select(
            "id_cliente",
            F.col("dias_desde_ultima_compra").alias("recencia"),
            F.col("numero_transacoes").alias("frequencia"),
            round_to_cents("valor_vida").alias("valor"),
        )
    )
    metric_exprs = {"nota_r": "-recencia", "nota_f": "frequencia", "nota_v": "valor"}
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in metric_exprs.items()
    )
    unpivoted = buyers.selectExpr(
        "*", f"stack({len(metric_exprs)}, {stack_args}) AS (measure, merit)"
    )
    scores = compute_value_ranks(unpivoted, ["measure"], "merit").withColumn(
        "score", F.expr("int(1 + 5 * below DIV size)")
    )
    return (
        lookup(unpivoted, scores, ["measure", "merit"])
        .groupBy(buyers.columns)
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, F.col("score"))).alias(name)
                for name in metric_exprs
            ]
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Score every customer with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(
        view("valor_vida_cliente", Silver.at(spark, data_dir), as_of)
    )


def _assign_cohorts(customers: DataFrame) -> DataFrame:
    return customers.select(
        "id_cliente", F.trunc("data_cadastro", "month").alias("coorte")
    )


def compute_cohort_retention(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per sign-up cohort and month through the month of ``as_of``, including months without sales."""
    cohorts = _assign_cohorts(customers)
    monthly = sales.groupBy("id_cliente", sale_month()).agg(
        F.sum("valor_total").alias("receita")
    )
    activity = (
        lookup(monthly, cohorts, "id_cliente")
        .groupBy("coorte", "mes")
        .agg(F.count("*").alias("ativos"), F.sum("receita").alias("receita"))
    )
    month_spine = (
        cohorts.groupBy("coorte")
        .agg(F.count("*").alias("tamanho"))
        .select(
            "*",
            F.posexplode(month_sequence("coorte", F.lit(as_of))).alias("meses", "mes"),
        )
    )
    active_count = zero_if_null("ativos")
    revenue = zero_if_null("receita")
    cohort_size = F.col("tamanho")
    cumulative_window = Window.partitionBy("coorte").orderBy("meses")
    return month_spine.join(activity, ["coorte", "mes"], "left").select(
        "coorte",
        "meses",
        cohort_size,
        active_count.alias("ativos"),
        (active_count / cohort_size).alias("retencao"),
        revenue.alias("receita"),
        (F.sum(revenue).over(cumulative_window) / cohort_size).alias(
            "receita_acumulada_por_cliente"
        ),
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly cohort, by months since sign-up."""
    silver = Silver.at(spark, data_dir)
    return compute_cohort_retention(silver.sales, silver.clientes, as_of)


def compute_growth_accounting(sales: DataFrame) -> DataFrame:
    """Classify and count each month's buyers by the number of months since they were last active."""
    prev_active_month = F.lag("mes").over(
        Window.partitionBy("id_cliente").orderBy("mes")
    )
    month_gap = F.col("pause")
    monthly = (
        sales.select("id_cliente", sale_month())
        .distinct()
        .withColumn("pause", calendar_months_between(prev_active_month, "mes"))
        .groupBy("mes")
        .agg(
            F.count("*").alias("ativos"),
            F.count_if(month_gap.isNull()).alias("novos"),
            F.count_if(month_gap == 1).alias("retidos"),
            F.count_if(month_gap > 1).alias("reativados"),
        )
    )
    churned = F.lag("ativos", 1, 0).over(period_window("mes")) - F.col("retidos")
    return fill_missing_periods(monthly, "mes", monthly=True).withColumn(
        "perdidos", churned
    )


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return compute_growth_accounting(Silver.at(spark, data_dir).sales)


def compute_purchase_intervals(sales: DataFrame, as_of: date) -> DataFrame:
    """Summarize intervals between each buyer's purchase days. A buyer is overdue after more than twice the median."""
    prev_purchase_date = F.lag("day").over(
        Window.partitionBy("id_cliente").orderBy("day")
    )
    return (
        sales.select("id_cliente", utc_date("data_transacao").alias("day"))
        .distinct()
        .withColumn("gap", F.datediff("day", prev_purchase_date).cast("long"))
        .filter(F.isnotnull("gap"))
        .groupBy("id_cliente")
        .agg(
            (F.count("*") + 1).alias("dias_com_compra"),
            F.max("day").alias("ultimo_dia"),
            F.avg("gap").alias("intervalo_medio"),
            F.median("gap").alias("intervalo_mediano"),
            F.max("gap").alias("intervalo_maximo"),
        )
        .withColumn(
            "atrasado",
            F.datediff(F.lit(as_of), "ultimo_dia") > 2 * F.col("intervalo_mediano"),
        )
    )


def repurchase_intervals(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return each repeat buyer's typical time between purchases and whether they are overdue."""
    return compute_purchase_intervals(Silver.at(spark, data_dir).sales, as_of)


def compute_segment_transitions(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Count customers per month by their value segment at the start and end of that month.

    A customer's segment history is fully determined by their sign-up month and the month they exited each
    segment. Customers are counted per history first, so only distinct histories are exploded by month.
    """
    *lower_segments, top_segment = VALUE_SEGMENTS
    exit_cols = {
        f"left_{level}": segment for level, segment in enumerate(lower_segments)
    }
    exit_month_aggs = [
        F.min(F.when(F.col("so_far") > VALUE_SEGMENTS[segment], F.col("mes"))).alias(
            name
        )
        for name, segment in exit_cols.items()
    ]
    exit_months = (
        sales.groupBy("id_cliente", sale_month())
        .count()
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy("id_cliente").orderBy("mes")),
        )
        .groupBy("id_cliente")
        .agg(*exit_month_aggs)
    )
    history_counts = (
        _assign_cohorts(customers)
        .join(exit_months, "id_cliente", "left")
        .groupBy("coorte", *exit_cols)
        .count()
    )

    def segment_at_start_of(month: Column) -> Column:
        candidates = [
            F.when(F.isnull(name) | (F.col(name) >= month), segment)
            for name, segment in exit_cols.items()
        ]
        return F.coalesce(*candidates, F.lit(top_segment))

    return (
        history_counts.withColumn(
            "mes", F.explode(month_sequence("coorte", F.lit(as_of)))
        )
        .groupBy(
            "mes",
            segment_at_start_of(F.col("mes")).alias("segmento_de"),
            segment_at_start_of(F.add_months("mes", 1)).alias("segmento_para"),
        )
        .agg(F.sum("count").alias("clientes"))
    )


def value_segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Count the customers who stay in or move between lifetime value segments each month."""
    silver = Silver.at(spark, data_dir)
    return compute_segment_transitions(silver.sales, silver.clientes, as_of)
