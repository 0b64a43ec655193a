"""Customer segmentation with k-means, as an alternative to the fixed purchase-count labels."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.gold.views import view
from lastro.periods import QUARTER_END
from lastro.session import map_concurrently
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized, new_output_folder

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5
_MAX_ITERATIONS = 1_000

# K-means can converge to a poor local optimum; keeping the best of several seeds makes that unlikely.
_SEEDS = (1, 2, 3)

_OUTPUT_COLUMNS = [
    "id_cliente",
    "dias_desde_ultima_compra",
    "numero_transacoes",
    "valor_vida",
]


def build_rfm_features(lifetime_values: DataFrame) -> DataFrame:
    """Return purchasing customers with the RFM vector ``point``: recency in days, log frequency and log spend."""
    rfm = F.array(
        "dias_desde_ultima_compra", F.log("numero_transacoes"), F.log("valor_vida")
    )
    return lifetime_values.filter("numero_transacoes > 0").select(
        *_OUTPUT_COLUMNS, array_to_vector(rfm).alias("point")
    )


def fit_segments(
    lifetime_values: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the standardized RFM features and save a pipeline with the scaler and k-means model."""
    features = build_rfm_features(materialized(lifetime_values.select(_OUTPUT_COLUMNS)))
    if features.isEmpty():
        return features.select(*_OUTPUT_COLUMNS, F.lit(0).alias("grupo"))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features
    )

    def fit_kmeans(seed: int):
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            tol=0.02,
            maxIter=_MAX_ITERATIONS,
            predictionCol="grupo",
        )
        return estimator.fit(scaler.transform(features))

    best_kmeans = min(
        map_concurrently(features.sparkSession, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    if best_kmeans.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The segments in %s have not settled after %d steps",
            model_path,
            _MAX_ITERATIONS,
        )
    model = PipelineModel([scaler, best_kmeans])
    model.write().overwrite().save(model_path)
    return model.transform(features).select(*_OUTPUT_COLUMNS, "grupo")


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = QUARTER_END,
) -> DataFrame:
    """Assign each purchasing customer to one of five segments learned from recency, frequency and spend."""
    lifetime_values = view("valor_vida_cliente", Silver.at(spark, data_dir), as_of)
    return fit_segments(
        lifetime_values, f"{output or new_output_folder(spark, 'models')}/segmentos"
    )
