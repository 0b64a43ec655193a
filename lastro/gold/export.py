"""A denormalized sales fact table for reporting tools, partitioned by purchase month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.operators.broadcasts import materialize_dimension
from lastro.operators.joins import lookup
from lastro.schemas import TRANSACOES
from lastro.silver.frames import Silver
from lastro.sources.stores import PartitionedTable, partition_by_period
from lastro.sources.workspace import new_output_folder

_CUSTOMER_ATTRIBUTES = ["cidade", "estado", "segmento_cliente"]
_PRODUCT_ATTRIBUTES = ["categoria", "subcategoria", "fornecedor", "custo"]


def build_sales_fact(silver: Silver) -> DataFrame:
    """Enrich Silver transactions of every status with customer and product attributes, rebalanced by month.

    If the product dimension can be broadcast, it is joined after the rebalance to avoid shuffling its attributes.
    """
    customers = silver.clientes.select(
        "id_cliente", *_CUSTOMER_ATTRIBUTES, F.lit(True).alias("cliente_conhecido")
    )
    products = silver.produtos.select(
        "id_produto", *_PRODUCT_ATTRIBUTES, F.lit(True).alias("produto_conhecido")
    )
    product_dim = materialize_dimension(products)
    with_customers = lookup(silver.by_month(), customers, "id_cliente", "left")
    if product_dim.is_broadcast:
        enriched = lookup(
            with_customers.hint("rebalance", "mes"),
            product_dim.rows,
            "id_produto",
            "left",
        )
    else:
        enriched = lookup(with_customers, product_dim.rows, "id_produto", "left").hint(
            "rebalance", "mes"
        )
    return enriched.select(
        *TRANSACOES.columns,
        "mes",
        *_CUSTOMER_ATTRIBUTES,
        *_PRODUCT_ATTRIBUTES,
        *[
            F.isnotnull(flag).alias(flag)
            for flag in ("cliente_conhecido", "produto_conhecido")
        ],
    )


def export_fact(
    sales_fact: DataFrame, path: str, month: date | None = None
) -> DataFrame:
    """Overwrite the export, or one month's partition, with a ``build_sales_fact`` result and return the stored table."""
    table = PartitionedTable(
        sales_fact.sparkSession,
        path,
        sales_fact.schema,
        partition_by_period(F.col("mes"), "month"),
    )
    if month:
        table.overwrite_period(month.replace(day=1), sales_fact)
    else:
        table.overwrite(sales_fact, is_gathered=True)
    return table.read()


def sales_fact_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Export transactions with customer and product attributes by month; ``month`` backfills a single partition."""
    path = f"{output or new_output_folder(spark, 'export')}/fato_vendas"
    return export_fact(build_sales_fact(Silver.at(spark, data_dir)), path, month)
