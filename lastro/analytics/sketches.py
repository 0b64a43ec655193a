"""Approximate sales metrics computed from mergeable sketches, whose size is bounded regardless of input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.analytics.sales import sale_month, with_category
from lastro.functions.dates import utc_date
from lastro.operators.joins import tiled_self_join
from lastro.operators.series import fill_missing_periods
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized, new_output_folder, saved

ACTIVE_SPANS = {"ativos_1_dia": 1, "ativos_7_dias": 7, "ativos_30_dias": 30}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers or entries give a standard error of 0.8% and near-exact results at low cardinality.
_SKETCH_BITS = 14

# Bounds the relative rank error of each quantile at 1/1000.
_QUANTILE_ACCURACY = 1000

# With this many counters, a product's count is overestimated by less than 0.2% of monthly sales. A 0.75%
# threshold then keeps every product with at least 1% and none below 0.5%; at most 200 products can qualify.
_TRACKED_PRODUCTS = 3000
_BEST_SELLER_SHARE = 0.0075
_MAX_BEST_SELLERS = 200

# Audience sketches can reach 256 kB each, so keep the self-join tiles small.
_AUDIENCES_PER_TILE = 16


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day into an exact count and a HyperLogLog sketch of the buyers."""
    return sales.groupBy(utc_date("data_transacao").alias("data")).agg(
        F.count("*").alias("vendas"),
        F.hll_sketch_agg(F.xxhash64("id_cliente"), _SKETCH_BITS).alias("compradores"),
    )


def estimate_active_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over trailing windows by merging daily sketches, without rescanning sales."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("compradores")), True)
        ).alias(name)
        for name, days in ACTIVE_SPANS.items()
    ]
    rolling_counts = (
        daily_sketches.withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_SPANS.values()) - 1))),
        )
        .groupBy(F.date_add("data", "age").alias("data"))
        .agg(*estimates)
    )
    return (
        fill_missing_periods(daily_sketches.select("data", "vendas"), "data")
        .join(rolling_counts, "data", "left")
        .fillna(0)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one buyer sketch per day, and estimate daily, weekly and monthly active buyers from them."""
    sketches = build_daily_sketches(Silver.at(spark, data_dir).sales)
    return estimate_active_buyers(
        saved(
            sketches,
            f"{output or new_output_folder(spark, 'sketches')}/compradores_por_dia",
        )
    )


def estimate_value_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    estimates = F.percentile_approx(
        "valor_total", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_category(sales, products)
        .groupBy("categoria", sale_month())
        .agg(
            F.count("*").alias("vendas"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category and month, which averages hide."""
    silver = Silver.at(spark, data_dir)
    return estimate_value_quantiles(silver.sales, silver.catalog)


def find_heavy_hitters(sales: DataFrame) -> DataFrame:
    top_products = F.expr(
        f"approx_top_k(id_produto, {_MAX_BEST_SELLERS}, {_TRACKED_PRODUCTS})"
    )
    return (
        sales.groupBy(sale_month())
        .agg(F.count("*").alias("vendas_mes"), top_products.alias("leaders"))
        .select("*", F.inline("leaders").alias("id_produto", "vendas_estimadas"))
        .filter(F.col("vendas_estimadas") >= _BEST_SELLER_SHARE * F.col("vendas_mes"))
        .select("mes", "id_produto", "vendas_mes", "vendas_estimadas")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with about 1% or more of monthly sales, using a fixed-size top-k sketch."""
    return find_heavy_hitters(Silver.at(spark, data_dir).sales)


def estimate_audience_overlaps(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate buyer union and intersection sizes for each category pair, using one theta sketch per category."""
    audiences = materialized(
        with_category(sales, products)
        .groupBy("categoria")
        .agg(
            F.theta_sketch_agg(F.xxhash64("id_cliente"), _SKETCH_BITS).alias("buyers"),
            F.lit(0).alias("shop"),
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.buyers", "b.buyers", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.buyers", "b.buyers")
    )
    return (
        tiled_self_join(audiences, ["shop"], "categoria", _AUDIENCES_PER_TILE)
        .select(
            F.col("a.categoria").alias("categoria_a"),
            F.col("b.categoria").alias("categoria_b"),
            union_size.alias("clientes_uniao"),
            F.least(intersection_size, union_size).alias("clientes_comuns"),
        )
        .withColumn("jaccard", F.col("clientes_comuns") / F.col("clientes_uniao"))
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many buyers each pair of categories shares, for campaign planning."""
    silver = Silver.at(spark, data_dir)
    return estimate_audience_overlaps(silver.sales, silver.catalog)
