"""Product analytics: best sellers, ABC classification, supplier metrics and price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.analytics.sales import sale_month, with_category
from lastro.functions.numbers import cents, round_to_cents, total
from lastro.gold.views import view
from lastro.operators.frames import top_per_group
from lastro.operators.joins import lookup
from lastro.operators.ranks import compute_running_measures
from lastro.operators.sequences import total_before
from lastro.schemas import TRANSACOES
from lastro.silver.frames import Silver
from lastro.silver.rules import CANCELLED, COMPLETED
from lastro.sources.workspace import materialized


def rank_best_sellers(sales: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by revenue per month and category, breaking ties by smallest id."""
    monthly = sales.groupBy("id_produto", sale_month()).agg(
        F.sum("quantidade").alias("quantidade"),
        round_to_cents("sum(valor_total)").alias("receita"),
    )
    enriched = lookup(
        monthly, products.select("id_produto", "nome", "categoria"), "id_produto"
    )
    ranked = top_per_group(
        enriched, ["mes", "categoria"], ["receita DESC", "id_produto"], count, "posicao"
    )
    return ranked.select(
        "mes", "categoria", "posicao", "id_produto", "nome", "quantidade", "receita"
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products by revenue in each category and month."""
    silver = Silver.at(spark, data_dir)
    return rank_best_sellers(silver.sales, silver.catalog, count)


def assign_abc_classes(performance: DataFrame) -> DataFrame:
    """Classify products by the revenue share of all higher-ranked products: A under 80%, B under 95%, otherwise C.

    Sums use whole cents, so they are exact. A product that crosses a threshold stays in the higher class.
    """
    revenues = materialized(
        performance.select(
            "id_produto", cents("receita_total").cast("decimal(25, 0)").alias("cents")
        )
    )
    total_cents = F.lit(revenues.agg(total("cents")).first()[0])
    ranked = compute_running_measures(
        revenues.withColumn("descending", -F.col("cents")),
        ["descending", "id_produto"],
        products_before=total_before(F.lit(1)),
        cents_before=total_before("cents"),
    )
    product_cents = F.col("cents")
    prior_cents = F.col("cents_before")
    return ranked.select(
        "id_produto",
        (product_cents.cast("double") / 100).alias("receita"),
        (F.col("products_before") + 1).alias("posicao"),
        F.try_divide(
            (prior_cents + product_cents).cast("double"), total_cents.cast("double")
        ).alias("participacao_acumulada"),
        F.when(prior_cents * 100 < total_cents * 80, "A")
        .when(prior_cents * 100 < total_cents * 95, "B")
        .otherwise("C")
        .alias("classe"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative share."""
    return assign_abc_classes(view("performance_produtos", Silver.at(spark, data_dir)))


def compute_supplier_metrics(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute catalog and sales metrics per supplier, aggregated separately to avoid double-counting stock."""
    is_sale = F.col("status") == COMPLETED
    catalog_metrics = products.groupBy("fornecedor").agg(
        F.count("*").alias("produtos"),
        F.count_if(F.col("quantidade_estoque") == 0).alias("esgotados"),
        total(F.col("quantidade_estoque") * F.col("custo")).alias("valor_estoque"),
    )
    sales_metrics = (
        lookup(transactions, products.select("id_produto", "fornecedor"), "id_produto")
        .groupBy("fornecedor")
        .agg(
            F.count_if(is_sale).alias("vendas"),
            total("valor_total", is_sale).alias("receita"),
            F.count_distinct(F.when(is_sale, F.col("id_cliente"))).alias(
                "clientes_unicos"
            ),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        )
    )
    return (
        catalog_metrics.join(
            sales_metrics.withColumnRenamed("fornecedor", "seller"),
            F.expr("fornecedor <=> seller"),
            "left",
        )
        .fillna(0, ["vendas", "receita", "clientes_unicos"])
        .withColumn(
            "taxa_cancelamento",
            F.try_divide("cancelled", F.col("cancelled") + F.col("vendas")),
        )
        .drop("seller", "cancelled")
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers on product count, stockouts, stock value, revenue, distinct buyers and cancellation rate."""
    silver = Silver.at(spark, data_dir)
    return compute_supplier_metrics(
        silver.table(TRANSACOES, through="status"), silver.produtos
    )


def estimate_price_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log units on log price with product fixed effects.

    The fit needs only each product's centred sums of squares and cross-products, so sales are scanned once.
    """
    log_price = F.log("preco_unitario")
    log_units = F.log("quantidade")
    moments = sales.groupBy("id_produto").agg(
        F.count("*").alias("sales"),
        F.regr_sxy(log_units, log_price).alias("xy"),
        F.regr_sxx(log_units, log_price).alias("xx"),
        (F.min("preco_unitario") < F.max("preco_unitario")).alias("price_varies"),
    )
    return (
        with_category(moments.filter("price_varies"), products)
        .groupBy("categoria")
        .agg(
            F.sum("sales").alias("vendas"),
            F.count("*").alias("produtos"),
            F.round(F.try_divide(F.sum("xy"), F.sum("xx")), 9).alias("elasticidade"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sale, using only within-product price variation."""
    silver = Silver.at(spark, data_dir)
    return estimate_price_elasticities(silver.sales, silver.catalog)
