"""Estimate unit costs from price, category and supplier, so that every product gets a margin.

The cost-to-price ratio is modelled as a sum of global, category, subcategory and supplier effects.
Each effect is the median residual of the preceding ones, which makes it robust to costs of zero
or above the price. Products are hashed into folds, and each fold is estimated from the other
folds only, so estimates can be evaluated against known costs without leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.numbers import is_finite, zero_if_null
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized

_FOLDS = 5

# Grouping levels after the global one, and the product count at which a group's effect is shrunk by half.
_PRIOR_WEIGHTS_BY_LEVEL = {
    ("categoria",): 0.5,
    ("categoria", "subcategoria"): 3,
    ("fornecedor",): 30,
}


def _fallback_cost_ratio(first, last) -> Column:
    """Return another product's cost ratio, for catalogs so small that all known costs fall into one fold."""
    candidates = [
        F.when(F.col("id_produto") != row.id_produto, row.share)
        for row in (first, last)
        if row
    ]
    return F.coalesce(*candidates, F.lit(None).cast("double"))


def estimate_costs(products: DataFrame) -> DataFrame:
    cost_ratio = F.col("custo") / F.col("preco")
    labelled_product = F.when(F.isnotnull("share"), F.struct("id_produto", "share"))
    catalog, fallback_products = step(
        products.drop("nome").withColumn(
            "share", F.when(is_finite(cost_ratio), cost_ratio)
        ),
        first=F.min(labelled_product),
        last=F.max(labelled_product),
    )
    is_held_out = F.col("fold") == F.pmod(F.xxhash64("id_produto"), F.lit(_FOLDS))
    target = F.when(~is_held_out, F.col("share"))
    df = catalog.withColumn("fold", F.explode(F.lit(list(range(_FOLDS)))))
    global_medians = df.groupBy("fold").agg(
        F.percentile_approx(target, 0.5).alias("estimate")
    )
    df = lookup(df, materialized(global_medians), "fold")

    residual = target - F.col("estimate")
    for group_cols, prior_weight in _PRIOR_WEIGHTS_BY_LEVEL.items():
        df = df.withColumn("group", F.struct(*group_cols))
        effect = (
            F.percentile_approx(residual, 0.5)
            * F.count(residual)
            / (F.count(residual) + prior_weight)
        )
        effects = materialized(df.groupBy("fold", "group").agg(effect.alias("effect")))
        df = lookup(df, effects, ["fold", "group"], "left")
        df = df.withColumn("estimate", F.col("estimate") + zero_if_null("effect")).drop(
            "effect"
        )

    estimated_ratio = F.coalesce("estimate", _fallback_cost_ratio(**fallback_products))
    estimated_cost = F.when(estimated_ratio < 0, 0.0).otherwise(
        estimated_ratio * F.col("preco")
    )
    return df.filter(is_held_out).select(
        "id_produto",
        "preco",
        "custo",
        estimated_cost.alias("custo_estimado"),
        ((F.col("preco") - estimated_cost) / F.col("preco")).alias("margem_estimada"),
    )


def missing_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost and margin of every product without using the product's own cost."""
    return estimate_costs(Silver.at(spark, data_dir).produtos)
