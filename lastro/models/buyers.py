"""Predict each buyer's churn and spend for the next quarter.

Both models are trained on buyer snapshots taken three months before the cutoff, labelled with
the activity up to the cutoff, and then applied to snapshots taken at the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import utc_date
from lastro.functions.numbers import total
from lastro.models import logistic
from lastro.periods import QUARTER_START
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized, new_output_folder, saved

HORIZON_MONTHS = 3

# Half-life of the exponential decay applied to past spend.
_HALF_LIFE_DAYS = 180

# Smoothing term added to tenure, so that a single purchase yesterday does not imply a daily purchase rate.
_SETTLING_DAYS = 30

# Shrinkage strength: a segment's own multiplier gets 50% of the weight at this many buyers.
_PRIOR_BUYERS = 3

# Recency bands double in width, so this many cover any date.
_RECENCY_BANDS, _FREQUENCY_BANDS = 20, 5
_BANDS = ["recency_band", "frequency_band"]


def build_buyer_snapshots(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build each buyer's features as of the cutoff and, for training rows (``rehearsal``), as of a quarter earlier.

    ``next_spend`` is the buyer's actual spend in the quarter following the snapshot.
    """
    age = F.col("age")
    is_past = age > 0
    in_last_quarter = is_past & (
        F.col("day") >= F.add_months("seen_on", -HORIZON_MONTHS)
    )
    in_next_quarter = ~is_past & (
        F.col("day") < F.add_months("seen_on", HORIZON_MONTHS)
    )
    return (
        sales.groupBy("id_cliente", utc_date("data_transacao").alias("day"))
        .agg(F.sum("valor_total").alias("spend"))
        .withColumn("rehearsal", F.explode(F.lit([True, False])))
        .withColumn(
            "seen_on",
            F.add_months(
                F.lit(cutoff), F.col("rehearsal").cast("int") * -HORIZON_MONTHS
            ),
        )
        .withColumn("age", F.datediff("seen_on", "day").cast("long"))
        .groupBy("id_cliente", "rehearsal")
        .agg(
            F.min(F.when(is_past, age)).alias("recencia"),
            F.max(age).alias("tenure"),
            F.count_if(is_past).alias("purchase_days"),
            F.count_if(in_last_quarter).alias("recent_days"),
            total(F.col("spend") * F.pow(0.5, age / _HALF_LIFE_DAYS), is_past).alias(
                "faded_spend"
            ),
            total("spend", in_last_quarter).alias("last_spend"),
            total("spend", in_next_quarter).alias("next_spend"),
        )
        .filter("purchase_days > 0")
    )


def _churn_features() -> list[Column]:
    missed_purchases = F.expr(
        f"recencia * purchase_days / (tenure - recencia + {_SETTLING_DAYS})"
    )
    count_features = [
        "recencia",
        "tenure",
        "purchase_days",
        "recent_days",
        missed_purchases,
    ]
    return [F.sqrt("recencia"), *map(F.log1p, count_features)]


def churn(sales: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict churn with a logistic regression on recency, frequency and the estimated number of missed purchases."""
    snapshots = materialized(build_buyer_snapshots(sales, cutoff)).withColumn(
        "saiu", F.col("next_spend") == 0
    )
    logistic.fit(
        snapshots.filter("rehearsal"), _churn_features(), F.col("saiu"), model_path
    )
    scored = logistic.score(
        snapshots.filter("NOT rehearsal"), _churn_features(), model_path
    )
    return scored.select("id_cliente", "recencia", "saiu", "probabilidade")


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = QUARTER_START,
) -> DataFrame:
    """Return each buyer's probability of making no purchase in the quarter from ``cutoff``, with the actual outcome."""
    return churn(
        Silver.at(spark, data_dir).sales,
        cutoff,
        f"{output or new_output_folder(spark, 'models')}/abandono",
    )


def _add_spend_rate_and_bands(snapshots: DataFrame) -> DataFrame:
    """Add ``pace``, the quarterly spend at the time-decayed daily rate, and log2 recency and frequency bands."""
    decayed_days = (
        (1 - F.pow(0.5, (F.col("tenure") + _SETTLING_DAYS) / _HALF_LIFE_DAYS))
        * _HALF_LIFE_DAYS
        / F.log(F.lit(2))
    )
    return snapshots.withColumns(
        {
            "pace": F.col("faded_spend")
            / decayed_days
            * (HORIZON_MONTHS * 365.25 / 12),
            "recency_band": F.least(
                F.floor(F.log2(1 + F.col("recencia") / 15)), F.lit(_RECENCY_BANDS - 1)
            ),
            "frequency_band": F.least(
                F.floor(F.log2("purchase_days")), F.lit(_FREQUENCY_BANDS - 1)
            ),
        }
    )


def _fit_multipliers(training_data: DataFrame, model_path: str) -> None:
    """Fit and save a multiplier for every pair of bands, including pairs missing from the training data."""
    spend_ratio = F.try_divide(F.sum("next_spend"), F.sum("pace"))
    global_ratio = training_data.agg(F.coalesce(spend_ratio, F.lit(1.0))).first()[0]
    smoothed_ratio = (F.count("*") * spend_ratio + _PRIOR_BUYERS * global_ratio) / (
        F.count("*") + _PRIOR_BUYERS
    )
    band_grid = training_data.sparkSession.range(
        _RECENCY_BANDS * _FREQUENCY_BANDS, numPartitions=1
    ).selectExpr(
        f"id % {_RECENCY_BANDS} AS recency_band",
        f"id DIV {_RECENCY_BANDS} AS frequency_band",
    )
    multipliers = band_grid.join(
        training_data.groupBy(_BANDS).agg(smoothed_ratio.alias("multiplier")),
        _BANDS,
        "left",
    )
    forward_filled = F.last("multiplier", ignorenulls=True).over(
        Window.partitionBy("frequency_band").orderBy("recency_band")
    )
    saved(
        multipliers.withColumn(
            "multiplier", F.coalesce(forward_filled, F.lit(global_ratio))
        ),
        model_path,
    )


def predict_customer_value(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Add ``valor_previsto`` to the buyer snapshots, using only the saved model."""
    # Safe to broadcast: one row per pair of bands, regardless of the number of buyers.
    model = F.broadcast(snapshots.sparkSession.read.parquet(model_path))
    return (
        _add_spend_rate_and_bands(snapshots)
        .join(model, _BANDS)
        .withColumn("valor_previsto", F.expr("pace * multiplier"))
    )


def fit_and_forecast_value(
    sales: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Forecast each buyer's spend as their spend rate times the multiplier fitted for their segment.

    The forecast is proportional to the buyer's own spend, so it is robust to outliers such as resellers.
    A recency band missing from the training data uses the multiplier of the nearest lower band that has one.
    """
    snapshots = materialized(build_buyer_snapshots(sales, cutoff))
    _fit_multipliers(
        _add_spend_rate_and_bands(snapshots.filter("rehearsal")), model_path
    )
    return predict_customer_value(
        snapshots.filter("NOT rehearsal"), model_path
    ).selectExpr(
        "id_cliente",
        "last_spend AS valor_anterior",
        "next_spend AS valor_real",
        "valor_previsto",
    )


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = QUARTER_START,
) -> DataFrame:
    """Return each buyer's forecast revenue for the quarter from ``cutoff``, with prior-quarter and actual revenue."""
    model_path = f"{output or new_output_folder(spark, 'models')}/valor_previsto"
    return fit_and_forecast_value(Silver.at(spark, data_dir).sales, cutoff, model_path)
