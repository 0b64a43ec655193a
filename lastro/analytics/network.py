"""Product co-purchase graph: one edge per frequent pair, weighted by the number of shared baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.analytics.baskets import build_daily_baskets, count_product_pairs
from lastro.analytics.sales import with_category
from lastro.operators.communities import communities
from lastro.operators.joins import lookup
from lastro.operators.pagerank import symmetrize_edges, pagerank
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized


def build_co_purchase_edges(sales: DataFrame) -> DataFrame:
    return materialized(
        symmetrize_edges(
            count_product_pairs(build_daily_baskets(sales)),
            "produto_a",
            "produto_b",
            "cestas",
        )
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's degree, total edge weight and weighted PageRank in the co-purchase graph."""
    scores = pagerank(build_co_purchase_edges(Silver.at(spark, data_dir).sales))
    return scores.toDF("id_produto", "vizinhos", "peso", "centralidade")


def compare_communities_to_categories(
    edges: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per product in the graph, comparing its detected community with its category.

    ``comunidade`` is the community's smallest product id and ``tamanho`` is its product count.
    ``categoria_dominante`` is its most frequent category and ``pureza`` is that category's share of its
    products with a known category. ``fora_da_categoria`` flags products in a different category.
    """
    members = materialized(
        with_category(
            communities(edges).withColumnRenamed("node", "id_produto"), products, "left"
        )
    )
    community_stats = (
        members.groupBy("community", "categoria")
        .agg(
            F.min("id_produto").alias("first"),
            F.count("*").alias("all"),
            F.count("categoria").alias("known"),
        )
        .groupBy("community")
        .agg(
            F.min("first").alias("comunidade"),
            F.sum("all").alias("tamanho"),
            F.min(F.struct(-F.col("known"), "categoria"))["categoria"].alias(
                "categoria_dominante"
            ),
            F.try_divide(F.max("known"), F.sum("known")).alias("pureza"),
        )
    )
    return lookup(members, community_stats, "community").select(
        "id_produto",
        "categoria",
        *community_stats.columns[1:],
        F.expr("(categoria != categoria_dominante) IS TRUE").alias("fora_da_categoria"),
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run community detection on the co-purchase graph to validate the manually curated category tree."""
    silver = Silver.at(spark, data_dir)
    return compare_communities_to_categories(
        build_co_purchase_edges(silver.sales), silver.catalog
    )
