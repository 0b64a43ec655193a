"""Market basket analysis. Each transaction covers a single product, so orders must be reconstructed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import micros, micros_between, utc_date
from lastro.operators.frames import union_by_name
from lastro.operators.itemsets import Baskets
from lastro.operators.joins import lookup
from lastro.operators.sequences import (
    SkewCondition,
    detect_hot_keys,
    last_known,
    previous,
    timeline,
)
from lastro.schemas import TRANSACOES
from lastro.silver.frames import Silver
from lastro.sources.tables import read_bronze

CHECKOUT_GAP = timedelta(minutes=30)
MIN_BASKETS_PER_PAIR = 3
MIN_BASKETS_PER_SET = 5


def sessionize_checkouts(
    sales: DataFrame, gap: timedelta = CHECKOUT_GAP, crowded: SkewCondition = True
) -> DataFrame:
    """Return one row per customer checkout session. A new session starts after more than ``gap`` of inactivity."""
    customer_timeline = timeline(
        ["id_cliente"], ["data_transacao", "id_transacao"], crowded
    )
    df = sales.select(
        "id_cliente",
        "data_transacao",
        "id_transacao",
        "id_produto",
        "quantidade",
        "valor_total",
    )
    idle_micros = micros_between("sale_before", "data_transacao")
    session_start = F.when(
        idle_micros.isNull() | (idle_micros > micros(gap)), F.col("data_transacao")
    )
    return (
        customer_timeline.scan(
            customer_timeline.scan(df, sale_before=previous("data_transacao")),
            opened=last_known(session_start),
        )
        .groupBy("id_cliente", F.coalesce(session_start, "opened").alias("inicio"))
        .agg(
            F.max("data_transacao").alias("fim"),
            F.count("*").alias("vendas"),
            F.count_distinct("id_produto").alias("produtos"),
            F.sum("quantidade").alias("quantidade"),
            F.sum("valor_total").alias("valor"),
        )
    )


def checkout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's single-product transactions into checkouts to get actual order size and value."""
    skewed = detect_hot_keys(read_bronze(spark, data_dir, TRANSACOES), "id_cliente")
    return sessionize_checkouts(Silver.at(spark, data_dir).sales, crowded=skewed)


def build_daily_baskets(sales: DataFrame) -> Baskets:
    """Build one basket of distinct products per customer and UTC day."""
    return Baskets(
        sales.withColumn("day", utc_date("data_transacao")),
        ["day", "id_cliente"],
        "id_produto",
    )


def count_product_pairs(
    baskets: Baskets, min_baskets: int = MIN_BASKETS_PER_PAIR
) -> DataFrame:
    pairs = baskets.frequent_pairs(min_baskets)
    return pairs.selectExpr(
        "items[0] AS produto_a", "items[1] AS produto_b", "support AS cestas"
    )


def compute_pair_affinities(
    baskets: Baskets, min_baskets: int = MIN_BASKETS_PER_PAIR
) -> DataFrame:
    """Compute lift and confidence in both directions for pairs found in at least ``min_baskets`` baskets."""
    pairs = count_product_pairs(baskets, min_baskets)
    for side in "ab":
        pairs = lookup(
            pairs,
            baskets.item_supports.toDF(f"produto_{side}", f"cestas_{side}"),
            f"produto_{side}",
        )
    return pairs.selectExpr(
        "produto_a",
        "produto_b",
        "cestas",
        "cestas_a",
        "cestas_b",
        "cestas / cestas_a AS confianca_a_b",
        "cestas / cestas_b AS confianca_b_a",
        f"double(cestas) * {baskets.count} / (double(cestas_a) * cestas_b) AS lift",
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BASKETS_PER_PAIR
) -> DataFrame:
    """Return product pairs that customers buy on the same day, with confidence and lift, for cross-selling."""
    return compute_pair_affinities(
        build_daily_baskets(Silver.at(spark, data_dir).sales), min_baskets
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = MIN_BASKETS_PER_SET
) -> DataFrame:
    """Find all itemsets of two or more products in at least ``min_baskets`` baskets, with their relative support."""
    return union_by_name(baskets.frequent_sets(min_baskets)).select(
        F.array_join("items", ",").alias("produtos"),
        F.size("items").alias("tamanho"),
        F.col("support").alias("cestas"),
        F.try_divide("support", F.lit(baskets.count)).alias("suporte"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BASKETS_PER_SET
) -> DataFrame:
    """Mine frequent itemsets from daily baskets, with no size limit, to identify bundle candidates."""
    return find_frequent_itemsets(
        build_daily_baskets(Silver.at(spark, data_dir).sales), min_baskets
    )
