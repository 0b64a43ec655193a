"""Forecast daily units per category as a recent level multiplied by day-of-week seasonality.

Both components are exponentially weighted means over the full daily history, including days without sales.
Outliers far above a category's other days with sales, such as bulk orders, are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.analytics.sales import with_category
from lastro.functions.dates import utc_date
from lastro.functions.numbers import zero_if_null
from lastro.periods import FORECAST_START
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized, new_output_folder, saved

HORIZON_DAYS = 28

# Half-lives of the exponential weights, in days.
LEVEL_HALF_LIFE, RHYTHM_HALF_LIFE = 28, 182

# A day is an outlier above this multiple of the upper quartile of the category's nonzero daily units in that year.
_PEAK_FACTOR = 3

# Shrinkage strength: at this many units per day, category and global seasonality are weighted equally.
_PRIOR_UNITS = 10

_KEY = ["categoria", "data"]


def _get_history(daily: DataFrame, start: date) -> DataFrame:
    """Return each category's zero-filled daily series from its first sale through the day before ``start``."""
    past_sales = daily.filter(F.col("data") < F.lit(start))
    date_spine = (
        past_sales.groupBy("categoria")
        .agg(F.datediff(F.lit(start), F.min("data")).alias("days"))
        .select("categoria", F.explode(F.sequence(F.lit(1), "days")).alias("age"))
        .withColumn("data", F.date_sub(F.lit(start), "age"))
    )
    return date_spine.join(past_sales, _KEY, "left").withColumns(
        {"units": zero_if_null("units"), "weekday": F.weekday("data")}
    )


def _remove_peaks(history: DataFrame) -> DataFrame:
    year_window = Window.partitionBy("categoria", F.floor(F.col("age") / 365))
    upper_quartile = F.percentile(
        F.when(F.col("units") > 0, F.col("units")), 0.75
    ).over(year_window)
    return history.withColumn("usual", zero_if_null(upper_quartile)).filter(
        F.col("units") <= _PEAK_FACTOR * F.col("usual")
    )


def forecast(
    daily: DataFrame,
    start: date,
    days: int = HORIZON_DAYS,
    level_half_life: float = LEVEL_HALF_LIFE,
    seasonality_half_life: float = RHYTHM_HALF_LIFE,
) -> DataFrame:
    """Predict ``quantidade_prevista`` for each category and day from ``start``, using only earlier ``units``."""
    history = materialized(_remove_peaks(_get_history(daily, start)))
    units = F.col("units")
    level_weight, seasonal_weight = (
        F.pow(0.5, F.col("age") / half_life)
        for half_life in (level_half_life, seasonality_half_life)
    )
    by_weekday = history.groupBy("weekday").agg(
        zero_if_null(
            F.try_divide(F.sum(seasonal_weight * units), F.sum(seasonal_weight))
        )
    )
    weekday_means = dict(by_weekday.collect())
    mean = sum(weekday_means.values()) / len(weekday_means) if weekday_means else 0
    global_seasonality = F.lit(
        [
            weekday_means.get(weekday, mean) / mean if mean else 1.0
            for weekday in range(7)
        ]
    )

    window = Window.partitionBy("categoria", "weekday")
    weekday_units = F.try_divide(
        F.sum(seasonal_weight * units).over(window), F.sum(seasonal_weight).over(window)
    )
    seasonality = weekday_units + _PRIOR_UNITS * global_seasonality[F.col("weekday")]
    model = (
        history.withColumn("rhythm", seasonality)
        .groupBy("categoria")
        .agg(
            F.try_divide(
                F.sum(level_weight * units), F.sum(level_weight * F.col("rhythm"))
            ).alias("level"),
            F.array(
                *[
                    F.max(F.when(F.col("weekday") == day, F.col("rhythm")))
                    for day in range(7)
                ]
            ).alias("rhythm"),
            F.avg("rhythm").alias("unseen_weekday"),
        )
    )
    prediction = zero_if_null("level") * F.coalesce(
        F.col("rhythm")[F.weekday("data")], "unseen_weekday"
    )
    return (
        model.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("data", F.date_add(F.lit(start), "ahead"))
        .select(*_KEY, prediction.alias("quantidade_prevista"))
    )


def backtest(
    sales: DataFrame, products: DataFrame, start: date, path: str
) -> DataFrame:
    """Save the forecast and join it to actuals and a seasonal naive baseline from the week before ``start``."""
    per_product = sales.groupBy(
        "id_produto", utc_date("data_transacao").alias("data")
    ).agg(F.sum("quantidade").alias("units"))
    daily = materialized(
        with_category(per_product, products)
        .groupBy(_KEY)
        .agg(F.sum("units").alias("units"))
    )
    baseline_date = F.date_add(
        F.lit(start), F.pmod(F.datediff("data", F.lit(start)), F.lit(7)) - 7
    )
    return (
        saved(forecast(daily, start), path)
        .withColumn("base_day", baseline_date)
        .join(daily.toDF(*_KEY, "quantidade_real"), _KEY, "left")
        .join(
            daily.toDF("categoria", "base_day", "quantidade_base"),
            ["categoria", "base_day"],
            "left",
        )
        .fillna(0)
        .select(*_KEY, "quantidade_real", "quantidade_base", "quantidade_prevista")
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast daily units per category for four weeks from ``start``, with actuals and a naive baseline."""
    silver = Silver.at(spark, data_dir)
    return backtest(
        silver.sales,
        silver.catalog,
        start,
        f"{output or new_output_folder(spark, 'models')}/demanda_prevista",
    )
