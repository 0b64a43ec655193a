"""Predict the probability that a transaction is cancelled from its payment method, amount, hour and buyer history."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import utc_midnight, utc_date, utc_hour
from lastro.functions.numbers import zero_if_null
from lastro.models import logistic
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.periods import QUARTER_START
from lastro.silver.frames import Silver
from lastro.silver.rules import CANCELLED, PENDING
from lastro.sources.workspace import materialized, new_output_folder, saved

# Columns to target-encode, in order, and the row count at which a key's own cancellation rate gets 50% weight.
_PRIOR_ROWS = {"method": 50, "id_cliente": 20}

_BOTH_FOLDS = 2


def _features() -> list[Column]:
    angle = F.col("hour") * (2 * math.pi / 24)
    time_of_day = [
        trig_func(angle * harmonic)
        for harmonic in (1, 2)
        for trig_func in (F.sin, F.cos)
    ]
    return [
        *[zero_if_null(f"{key}_odds") for key in _PRIOR_ROWS],
        F.log("valor_total"),
        *time_of_day,
    ]


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _compute_target_encoding(settled: DataFrame, key: str) -> DataFrame:
    """Compute each key's cancellation log-odds relative to its rows' current ``odds``, per target fold (``half``).

    Encoding the residual avoids double-counting payment method risk against a buyer. Days alternate
    between two folds. Training rows get the out-of-fold encoding, so neither their own label nor that
    of their checkout leaks into their features; scored rows get the encoding from both folds.
    """
    target_folds = F.explode(F.array(1 - F.col("half"), F.lit(_BOTH_FOLDS)))
    expected_rate = F.avg(1 / (1 + F.exp(-F.col("odds"))))
    smoothed_rate = (F.count_if("cancelled") + _PRIOR_ROWS[key] * expected_rate) / (
        F.count("*") + _PRIOR_ROWS[key]
    )
    return (
        settled.select(key, "cancelled", "odds", target_folds.alias("half"))
        .groupBy(key, "half")
        .agg((_log_odds(smoothed_rate) - _log_odds(expected_rate)).alias(f"{key}_odds"))
    )


def predict_cancellations(
    transactions: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on settled transactions dated before the cutoff, and score all others."""
    is_training = (F.col("data_transacao") < utc_midnight(cutoff)) & (
        F.col("status") != PENDING
    )
    fold = F.when(
        is_training, F.pmod(F.unix_date(utc_date("data_transacao")), F.lit(2))
    ).otherwise(_BOTH_FOLDS)
    df, counts = step(
        transactions.select(
            "id_transacao",
            "status",
            "id_cliente",
            "valor_total",
            F.to_json(F.array("metodo_pagamento")).alias("method"),
            utc_hour("data_transacao").alias("hour"),
            fold.alias("half"),
            F.when(is_training, F.col("status") == CANCELLED).alias("cancelled"),
        ),
        cancelled=F.count_if("cancelled"),
        settled=F.count("cancelled"),
    )
    base_rate = (counts["cancelled"] + 0.5) / (counts["settled"] + 1)
    df = df.withColumn("odds", _log_odds(F.lit(base_rate)))
    for key in _PRIOR_ROWS:
        encoding = saved(
            _compute_target_encoding(df.filter("cancelled IS NOT NULL"), key),
            f"{model_path}/{key}",
        )
        df = lookup(df, encoding, [key, "half"], "left").withColumn(
            "odds", F.col("odds") + zero_if_null(f"{key}_odds")
        )
    training_data = materialized(
        df.filter("cancelled IS NOT NULL").drop(
            "id_transacao", "status", "odds", *_PRIOR_ROWS
        )
    )
    logistic.fit(
        training_data, _features(), F.col("cancelled"), f"{model_path}/regressao"
    )
    scored = logistic.score(
        df.filter("cancelled IS NULL"), _features(), f"{model_path}/regressao"
    )
    return scored.select("id_transacao", "status", "probabilidade")


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = QUARTER_START,
) -> DataFrame:
    """Predict the cancellation probability of new and pending transactions with a model trained on settled ones."""
    model_path = f"{output or new_output_folder(spark, 'models')}/cancelamento"
    return predict_cancellations(
        Silver.at(spark, data_dir).transacoes, cutoff, model_path
    )
