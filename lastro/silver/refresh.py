"""Full refresh jobs for the Silver layer.

``data_dir`` is the Bronze location and ``output`` the Silver location. If ``output`` is omitted, the job
writes to a new folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.operators.frames import union_by_name
from lastro.schemas import CLIENTES, ENTITIES, PRODUTOS, TRANSACOES, Entity
from lastro.session import map_concurrently
from lastro.silver.rules import is_valid
from lastro.silver.store import SilverTable
from lastro.sources.tables import read_bronze
from lastro.sources.workspace import new_output_folder


def refresh_table(
    spark: SparkSession, data_dir: str, output: str | None, entity: Entity
) -> SilverTable:
    table = SilverTable(spark, output or new_output_folder(spark, "silver"), entity)
    table.refresh(read_bronze(spark, data_dir, table.entity))
    return table


def refresh_all(spark: SparkSession, data_dir: str, output: str) -> list[SilverTable]:
    return map_concurrently(
        spark, lambda entity: refresh_table(spark, data_dir, output, entity), ENTITIES
    )


def silver_clientes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild Silver customers: drop incomplete rows, normalize text and keep the latest version per id."""
    return (
        refresh_table(spark, data_dir, output, CLIENTES)
        .read()
        .select(CLIENTES.silver_columns)
    )


def silver_produtos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild Silver products: validate price and stock, keep the latest version per id and add the margin."""
    return (
        refresh_table(spark, data_dir, output, PRODUTOS)
        .read()
        .select(PRODUTOS.silver_columns)
    )


def silver_transacoes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild Silver transactions: validate status and amounts, and keep the latest version per id."""
    return (
        refresh_table(spark, data_dir, output, TRANSACOES)
        .read()
        .select(TRANSACOES.silver_columns)
    )


def silver_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all three Silver tables and return the read, rejected, duplicate and written row counts of each."""

    def count_rows(table: SilverTable) -> DataFrame:
        bronze_counts_df = read_bronze(spark, data_dir, table.entity).agg(
            F.count("*").alias("lidas"),
            F.count_if(is_valid(table.entity)).alias("validas"),
        )
        silver_counts_df = table.read().agg(F.count("*").alias("gravadas"))
        return union_by_name([bronze_counts_df, silver_counts_df]).withColumn(
            "tabela", F.lit(table.entity.name)
        )

    read_count = F.sum("lidas")
    valid_count = F.sum("validas")
    written_count = F.sum("gravadas")
    return (
        union_by_name(
            map(
                count_rows,
                refresh_all(
                    spark, data_dir, output or new_output_folder(spark, "silver")
                ),
            )
        )
        .groupBy("tabela")
        .agg(
            read_count.alias("linhas_lidas"),
            (read_count - valid_count).alias("linhas_rejeitadas"),
            (valid_count - written_count).alias("linhas_duplicadas"),
            written_count.alias("linhas_gravadas"),
        )
    )
