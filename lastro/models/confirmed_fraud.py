"""Predict the probability that a transaction will be confirmed as fraud, using earlier confirmations as labels.

``fraud_scoring`` sums five anomaly scores with equal weights. This model learns their weights from the confirmations.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import utc_midnight
from lastro.models import logistic
from lastro.models.fraud import fraud_scoring
from lastro.operators.broadcasts import materialize_dimension
from lastro.periods import QUARTER_START
from lastro.sources.tables import read_fraud_confirmations
from lastro.sources.workspace import materialized, new_output_folder

# Confirmations take weeks. A more recent unconfirmed purchase may still be fraud, so it is not a reliable negative.
LABEL_MATURITY_DAYS = 60


def predict_fraud(
    scored: DataFrame,
    confirmations: DataFrame,
    cutoff: date,
    model_path: str,
    maturity_days: int = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Train on the labels known at the cutoff, and score every transaction too recent to train on.

    ``scored`` has the schema of ``fraud_scoring`` and is read several times. ``confirmada`` is the outcome to date,
    included for model evaluation.
    """
    first_confirmations = materialize_dimension(
        confirmations.groupBy("id_transacao").agg(
            F.min("confirmado_em").alias("confirmado_em")
        )
    )
    anomaly_cols = [name for name in scored.columns if name.startswith("surpresa_")]
    df = scored.select(
        "id_transacao", "data_transacao", "valor_total", "pontuacao", *anomaly_cols
    )
    df = df.join(first_confirmations.rows, "id_transacao", "left")
    if not first_confirmations.is_broadcast:
        df = materialized(df)
    features = [
        *map(F.log1p, anomaly_cols),
        *map(F.sqrt, anomaly_cols),
        F.log("valor_total"),
    ]
    is_training = F.col("data_transacao") < utc_midnight(
        cutoff - timedelta(days=maturity_days)
    )
    was_confirmed = (F.col("confirmado_em") < utc_midnight(cutoff)).eqNullSafe(True)
    logistic.fit(df.filter(is_training), features, was_confirmed, model_path)
    return logistic.score(df.filter(~is_training), features, model_path).selectExpr(
        "id_transacao",
        "data_transacao",
        "pontuacao",
        "probabilidade",
        "probabilidade * valor_total AS perda_esperada",
        "confirmado_em IS NOT NULL AS confirmada",
    )


def fraud_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = QUARTER_START,
) -> DataFrame:
    """Return each recent transaction's predicted probability of being confirmed as fraud, and its expected loss."""
    model_path = f"{output or new_output_folder(spark, 'models')}/risco_de_fraude"
    return predict_fraud(
        fraud_scoring(spark, data_dir),
        read_fraud_confirmations(spark, data_dir),
        cutoff,
        model_path,
    )
