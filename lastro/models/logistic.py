"""Train, save and apply a logistic regression model on named numeric columns."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_PRIOR_WEIGHT = 0.01
_MAX_ITERATIONS = 1_000


def _assemble_features(features: list[Column]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def fit(
    training_df: DataFrame, features: list[Column], label: Column, path: str
) -> None:
    """Train a model that predicts the probability of ``label`` and save it to ``path``.

    A weak prior of one synthetic example per class keeps the fit well-defined when the training data
    is empty or contains only one class.
    """
    observed = training_df.select(
        _assemble_features(features),
        label.cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior = training_df.sparkSession.range(2, numPartitions=1).select(
        _assemble_features([F.lit(0)] * len(features)),
        F.col("id").cast("double"),
        F.lit(_PRIOR_WEIGHT),
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-5,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(observed.union(prior))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The model in %s has not converged after %d steps", path, _MAX_ITERATIONS
        )
    model.write().overwrite().save(path)


def score(df: DataFrame, features: list[Column], path: str) -> DataFrame:
    """Add the saved model's predicted probability as ``probabilidade``."""
    scored = LogisticRegressionModel.load(path).transform(
        df.select("*", _assemble_features(features))
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probabilidade")
    )
