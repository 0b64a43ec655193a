"""Recommend products bought by customers with the same preference.

A customer's preference (``taste``) is the most distinctive subcategory in their purchases. The model ranks
products by buyer count within each preference, with a global popularity ranking as the fallback. For a
customer who has bought n products, the top k new ones are within the first n + k of each ranking,
so the results are exact without scoring every customer against the full catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import utc_date
from lastro.models.buyers import HORIZON_MONTHS
from lastro.operators.frames import (
    first_per_group,
    repartition_small_scan,
    union_by_name,
    top_per_group,
)
from lastro.operators.iteration import step
from lastro.operators.joins import lookup
from lastro.operators.ranks import compute_running_measures
from lastro.operators.sequences import total_before
from lastro.periods import QUARTER_START
from lastro.session import sized_for_narrow_rows
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized, new_output_folder, saved

_GLOBAL_GROUP = "*"
_CUSTOMER_PRODUCT_KEYS = ["id_cliente", "id_produto"]
_PAGE_SIZE = 4096


def _compute_preferences(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each customer's ``taste`` and product count, giving less popular products more weight."""
    affinities = (
        lookup(purchases, popularity, "id_produto")
        .groupBy("id_cliente", "taste")
        .agg(F.sum(F.floor(1e6 / F.log1p("buyers"))).alias("evidence"))
    )
    preferences = first_per_group(
        affinities, ["id_cliente"], ["evidence DESC", "taste"]
    ).drop("evidence")
    return preferences.join(
        purchases.groupBy("id_cliente").agg(F.count("*").alias("owns")), "id_cliente"
    )


def _rank_products(
    purchases: DataFrame, preferences: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank products per ``taste`` and globally, with the zero-based rank in ``place``."""
    global_counts = popularity.select("id_produto", "buyers")
    group_counts = (
        lookup(purchases, preferences, "id_cliente")
        .groupBy("taste", "id_produto")
        .agg(F.count("*").alias("votes"))
    )
    counts = union_by_name(
        [
            lookup(group_counts, global_counts, "id_produto"),
            global_counts.withColumn("taste", F.lit(_GLOBAL_GROUP)),
        ]
    )
    sort_keys_df = counts.selectExpr(
        "taste", "-votes AS by_votes", "-buyers AS by_buyers", "id_produto"
    )
    ranked = compute_running_measures(
        sort_keys_df, sort_keys_df.columns[1:], ["taste"], place=total_before(F.lit(1))
    )
    return ranked.select("taste", "place", "id_produto")


def fit(
    purchases: DataFrame, products: DataFrame, model_path: str
) -> tuple[DataFrame, DataFrame]:
    """Compute and save customer preferences and product rankings from distinct (customer, product) rows."""
    subcategories = products.select(
        "id_produto", F.to_json(F.array("categoria", "subcategoria")).alias("taste")
    )
    popularity = (
        purchases.groupBy("id_produto")
        .agg(F.count("*").alias("buyers"))
        .join(subcategories, "id_produto")
    )
    popularity = materialized(popularity)
    preferences = saved(
        _compute_preferences(purchases, popularity), f"{model_path}/gostos"
    )
    return preferences, saved(
        _rank_products(purchases, preferences, popularity), f"{model_path}/listas"
    )


def recommend(
    purchases: DataFrame, preferences: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` products each customer has not bought, ranked from 1 in ``posicao``."""
    ranking_lengths = rankings.groupBy("taste").agg(F.count("*").alias("length"))
    groups_expr = f"IF(last < length, array(taste), array(taste, '{_GLOBAL_GROUP}'))"
    # Explode ranks in pages to bound the array size, even for a customer who bought the entire catalog.
    candidate_ranks = (
        lookup(repartition_small_scan(preferences), ranking_lengths, "taste", "left")
        .withColumn("last", F.col("owns") + top_k - 1)
        .selectExpr("id_cliente", "last", f"posexplode({groups_expr}) AS (tier, taste)")
        .selectExpr("*", f"explode(sequence(0L, last, {_PAGE_SIZE})) AS page")
        .selectExpr(
            "*",
            f"explode(sequence(page, least(page + {_PAGE_SIZE} - 1, last))) AS place",
        )
    )
    candidates = (
        lookup(candidate_ranks, rankings, ["taste", "place"])
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.min("tier").alias("tier"), F.min_by("place", "tier").alias("place"))
        .join(purchases, _CUSTOMER_PRODUCT_KEYS, "left_anti")
    )
    top_products = top_per_group(
        candidates, ["id_cliente"], ["tier", "place"], top_k, "posicao"
    )
    return top_products.select("id_cliente", "posicao", "id_produto")


def backtest_recommendations(
    sales: DataFrame, products: DataFrame, cutoff: date, output: str, top_k: int = 10
) -> DataFrame:
    """Fit on sales of known products before the cutoff and flag next-quarter hits in ``comprou``."""
    sale_date = utc_date("data_transacao")
    products = materialized(products.select("id_produto", "categoria", "subcategoria"))
    purchases, metrics = step(
        lookup(
            sales.filter(sale_date < F.add_months(F.lit(cutoff), HORIZON_MONTHS)),
            products,
            "id_produto",
            "left_semi",
        )
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg((F.min(sale_date) >= F.lit(cutoff)).alias("comprou")),
        pairs=F.count("*"),
        buyers=F.approx_count_distinct("id_cliente"),
    )
    training_df = purchases.filter("NOT comprou").select(_CUSTOMER_PRODUCT_KEYS)
    with sized_for_narrow_rows(
        sales.sparkSession, metrics["pairs"] + top_k * metrics["buyers"]
    ):
        preferences, rankings = fit(
            training_df, products, f"{output}/modelo_recomendacao"
        )
        recs = saved(
            recommend(training_df, preferences, rankings, top_k),
            f"{output}/recomendacoes",
        )
    return (
        recs.join(purchases.filter("comprou"), _CUSTOMER_PRODUCT_KEYS, "left")
        .fillna(False)
        .select(*recs.columns, "comprou")
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = QUARTER_START,
) -> DataFrame:
    """Recommend ten products each customer has not bought yet, and flag those they later bought."""
    silver = Silver.at(spark, data_dir)
    return backtest_recommendations(
        silver.sales,
        silver.catalog,
        cutoff,
        output or new_output_folder(spark, "models"),
    )
