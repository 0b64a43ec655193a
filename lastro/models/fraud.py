"""Flag anomalous transactions for review. Scoring is based on surprisal, so it needs no fraud labels.

Each score component measures, in nats, how much less likely the transaction is than a typical one
along one dimension. The components are summed, and the largest is reported as the reason for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import utc_date, utc_hour
from lastro.operators.asof import as_of_join
from lastro.operators.broadcasts import materialize_dimension
from lastro.operators.frames import union_by_name
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.operators.sequences import SkewCondition, detect_hot_keys
from lastro.schemas import PRODUTOS
from lastro.session import temporary_settings, run_concurrently
from lastro.silver.frames import Silver
from lastro.silver.history import history_for_sales
from lastro.sources.workspace import materialized

REVIEW_SHARE = 0.01

# Smooth customer and product statistics with this many pseudo-observations at the global average.
_PRIOR_ROWS = 5

# Variance floor for log features, equivalent to a standard deviation of about 10%.
_MIN_VARIANCE = 0.01

_NEW_ACCOUNT_DAYS = 1

_OUTPUT_COLUMNS = [
    "id_transacao",
    "id_cliente",
    "id_produto",
    "valor_total",
    "data_transacao",
    "status",
]
_LOG_FEATURES = {
    "value": "valor_total",
    "units": "quantidade",
    "markup": "preco_unitario / preco",
}
_CUSTOMER_METHOD_KEYS = ["id_cliente", "method"]

# Intermediate results are large, with one row per transaction.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def _prepare_features(
    transactions: DataFrame, prices: DataFrame, is_hot_key: SkewCondition
) -> DataFrame:
    """Build scoring features, normalized so that data quality issues are not mistaken for fraud.

    Payment methods are case-insensitive, and a missing method is not anomalous. Markup is relative to
    the list price at transaction time, if there was one.
    """
    list_prices = prices.select("id_produto", "carregado_em", "preco")
    return as_of_join(
        transactions,
        "data_transacao",
        list_prices,
        "carregado_em",
        "id_produto",
        is_hot_key,
    ).select(
        *_OUTPUT_COLUMNS,
        *[
            F.expr(f"nvl(ln({expression}), 0)").alias(name)
            for name, expression in _LOG_FEATURES.items()
        ],
        utc_hour("data_transacao").alias("hour"),
        F.lower(F.coalesce("metodo_pagamento", F.lit(""))).alias("method"),
    )


def _build_aggregates(count_col: str, *value_cols: str) -> dict[str, Column]:
    """Build aggregates for the row count and for the sum and sum of squares of each of ``value_cols``."""
    sums = {
        f"{name}_{power}": F.sum(F.pow(name, power))
        for name in value_cols
        for power in (1, 2)
    }
    return {count_col: F.count("*"), **sums}


def _compute_group_stats(
    df: DataFrame, keys: list[str], aggregates: dict[str, Column]
) -> DataFrame:
    return materialize_dimension(
        df.groupBy(keys).agg(*[agg.alias(name) for name, agg in aggregates.items()])
    ).rows


def _add_customer_stats(
    df: DataFrame, customers: DataFrame, is_hot_key: SkewCondition
) -> DataFrame:
    """Add ``value``, per-customer aggregates and the sign-up date with a single shuffle of the input.

    A window would send all rows of a hot key to one task, so hot customers use an aggregate and join instead.
    """
    groupings = [
        (_CUSTOMER_METHOD_KEYS, _build_aggregates("habit_rows")),
        (["id_cliente"], _build_aggregates("buyer_rows", "value")),
    ]
    log_value = F.expr(f"nvl(ln({_LOG_FEATURES['value']}), 0)")
    sign_ups = customers.select("id_cliente", "data_cadastro")
    regular_df = (
        df.filter(~F.lit(is_hot_key))
        .repartition("id_cliente")
        .withColumn("value", log_value)
    )
    for keys, aggregates in groupings:
        regular_df = regular_df.withColumns(
            {
                name: agg.over(Window.partitionBy(keys))
                for name, agg in aggregates.items()
            }
        )
    regular_df = regular_df.join(sign_ups, "id_cliente", "left")
    if is_hot_key is False:
        return regular_df
    hot_df = enriched_hot_df = materialized(df.filter(is_hot_key)).withColumn(
        "value", log_value
    )
    for keys, aggregates in groupings:
        enriched_hot_df = lookup(
            enriched_hot_df, _compute_group_stats(hot_df, keys, aggregates), keys
        )
    return union_by_name(
        [
            regular_df,
            lookup(enriched_hot_df, sign_ups.filter(is_hot_key), "id_cliente", "left"),
        ]
    )


def _z_score(feature: str, count_col: str, global_stats: dict) -> Column:
    """Return the leave-one-out z-score within the group, with moments shrunk toward the global ones."""
    weight = F.col(count_col) - 1 + _PRIOR_ROWS
    mean, mean_square = (
        (
            F.col(f"{feature}_{power}")
            - F.pow(feature, power)
            + _PRIOR_ROWS * F.lit(global_stats[f"{feature}_{power}"] or 0.0)
        )
        / weight
        for power in (1, 2)
    )
    return (F.col(feature) - mean) / F.sqrt(
        F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))
    )


def _deviation_surprisal(z_score: Column) -> Column:
    """Return the surprisal of a positive deviation under Student's t (5 degrees of freedom, to allow for outliers)."""
    return 3 * F.log1p(F.pow(F.greatest(z_score, F.lit(0.0)), 2) / 5)


def _frequency_surprisal(frequency: Column) -> Column:
    return F.greatest(-F.log(frequency), F.lit(0.0))


def _compute_score_components(
    features: DataFrame, customers: DataFrame, global_stats: dict
) -> DataFrame:
    """Compute every score component except account age, and flag new accounts in ``is_new``.

    Unknown customers and sign-ups dated after the purchase are not treated as anomalous.
    """
    product_stats, hour_stats, method_stats, is_hot_key = run_concurrently(
        features.sparkSession,
        lambda: _compute_group_stats(
            features,
            ["id_produto"],
            _build_aggregates("product_rows", "units", "markup"),
        ),
        lambda: _compute_group_stats(
            features, ["hour"], _build_aggregates("hour_rows")
        ),
        lambda: _compute_group_stats(
            features, ["method"], _build_aggregates("method_rows")
        ),
        lambda: detect_hot_keys(features, "id_cliente"),
    )
    # Reduce the product statistics to one column before shuffling by customer.
    units_z, markup_z = (
        _z_score(name, "product_rows", global_stats) for name in ("units", "markup")
    )
    product_score = _deviation_surprisal(F.greatest(units_z, F.abs(markup_z))).alias(
        "surpresa_produto"
    )
    df = lookup(features, product_stats, "id_produto").select(
        *_OUTPUT_COLUMNS, "method", product_score
    )
    df = _add_customer_stats(df, customers, is_hot_key).withColumn(
        "hour", utc_hour("data_transacao")
    )

    def global_share(key: str) -> Column:
        return F.col(f"{key}_rows") / max(global_stats["rows"], 1)

    method_prob = (F.col("habit_rows") - 1 + _PRIOR_ROWS * global_share("method")) / (
        F.col("buyer_rows") - 1 + _PRIOR_ROWS
    )
    account_age = F.datediff(utc_date("data_transacao"), "data_cadastro")
    return lookup(lookup(df, hour_stats, "hour"), method_stats, "method").select(
        *_OUTPUT_COLUMNS,
        _deviation_surprisal(_z_score("value", "buyer_rows", global_stats)).alias(
            "surpresa_cliente"
        ),
        "surpresa_produto",
        _frequency_surprisal(24 * global_share("hour")).alias("surpresa_hora"),
        F.when(F.col("method") != "", _frequency_surprisal(method_prob))
        .otherwise(0.0)
        .alias("surpresa_metodo"),
        account_age.between(0, _NEW_ACCOUNT_DAYS).eqNullSafe(True).alias("is_new"),
    )


def compute_anomaly_scores(
    transactions: DataFrame,
    customers: DataFrame,
    product_versions: DataFrame,
    is_hot_key: SkewCondition = True,
    review_share: float = REVIEW_SHARE,
) -> DataFrame:
    """Return one row per Silver transaction with five ``surpresa_`` components and their sum, ``pontuacao``.

    The components are: a high amount for the customer (cliente); a high quantity or unusual price for the
    product (produto); a low-traffic hour (hora); a payment method the customer rarely uses (metodo); and a
    new account (cadastro). ``motivo`` names the largest component, and ``revisar`` flags approximately
    the top ``review_share`` of scores.
    """
    moments = {
        f"{name}_{power}": F.avg(F.pow(name, power))
        for name in _LOG_FEATURES
        for power in (1, 2)
    }
    with temporary_settings(transactions.sparkSession, _COMPRESSION_SETTINGS):
        features, global_stats = step(
            _prepare_features(transactions, product_versions, is_hot_key),
            rows=F.count("*"),
            **moments,
        )
        df, account_stats = step(
            _compute_score_components(features, customers, global_stats),
            new=F.count_if("is_new"),
        )

    cohort_size = F.when(F.col("is_new"), account_stats["new"]).otherwise(
        global_stats["rows"] - account_stats["new"]
    )
    df = df.withColumn(
        "surpresa_cadastro",
        _frequency_surprisal(cohort_size / max(global_stats["rows"], 1)),
    ).drop("is_new")
    components = {
        name.removeprefix("surpresa_"): F.col(name)
        for name in df.columns
        if name not in _OUTPUT_COLUMNS
    }
    largest = F.greatest(
        *[
            F.struct(score.alias("size"), F.lit(reason).alias("why"))
            for reason, score in components.items()
        ]
    )
    scored = df.withColumns(
        {"pontuacao": F.round(sum(components.values()), 6), "motivo": largest["why"]}
    )
    threshold = scored.agg(F.percentile_approx("pontuacao", 1 - review_share)).first()[
        0
    ]
    return scored.withColumn("revisar", F.col("pontuacao") >= F.lit(threshold))


def fraud_scoring(
    spark: SparkSession, data_dir: str, review_share: float = REVIEW_SHARE
) -> DataFrame:
    """Score transactions by how anomalous they are for their customer, product, hour and payment method."""
    silver = Silver.at(spark, data_dir)
    prices = history_for_sales(spark, data_dir, PRODUTOS, through="preco")
    return compute_anomaly_scores(
        silver.transacoes, silver.clientes, *prices, review_share
    )
