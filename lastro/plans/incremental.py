"""Jobs that incrementally update stored tables from newly landed files, without a full rebuild.

``data_dir`` contains Bronze and the ``landing_files`` table; ``output`` is a lakehouse root. Bronze is
read only to bootstrap a table that does not exist yet.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.bronze.documents import extract_bronze_rows, judge
from lastro.functions.numbers import zero_if_null
from lastro.gold.summaries import DailySales
from lastro.operators.frames import repartition_small_scan, union_by_name
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import CLIENTES, PRODUTOS, TRANSACOES, Entity
from lastro.session import map_concurrently, run_concurrently
from lastro.silver.store import UNCHANGED, SilverTable
from lastro.sources.tables import read_landing
from lastro.sources.workspace import materialized


def _load_tables_and_documents(
    lakehouse: Lakehouse, data_dir: str, *entities: Entity
) -> tuple[list[SilverTable], DataFrame]:
    """Return the entities' Silver tables and the validated landing documents containing their records."""

    def load_documents() -> DataFrame:
        declared_entities = [lakehouse.silver(entity).entity for entity in entities]
        documents = judge(
            repartition_small_scan(read_landing(lakehouse.spark, data_dir)),
            declared=declared_entities,
        )
        return materialized(
            documents.select(
                "arquivo", "recebido_em", *[entity.name for entity in entities]
            )
        )

    bootstrap_tasks = [
        partial(lakehouse.starting_silver, data_dir, entity) for entity in entities
    ]
    *tables, documents = run_concurrently(
        lakehouse.spark, *bootstrap_tasks, load_documents
    )
    return tables, documents


def silver_transacoes_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert landed transactions into Silver and return the table with each row's change type.

    ``acao`` indicates whether the row was inserted, updated or unchanged since the last full refresh.
    """
    (silver,), documents = _load_tables_and_documents(
        Lakehouse.at(spark, output), data_dir, TRANSACOES
    )
    silver.merge(extract_bronze_rows(documents, TRANSACOES))
    changes_df = (
        silver.net_changes()
        .filter(F.col("acao") != UNCHANGED)
        .selectExpr("id AS id_transacao", "acao")
    )
    merged_df = (
        silver.read().drop("atualizado_em").join(changes_df, "id_transacao", "left")
    )
    return merged_df.fillna({"acao": UNCHANGED})


def silver_dimensions_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert landed customers and products into Silver and return the ids with net changes.

    Each id is compared with its row at the last full refresh, so reverted changes are not listed.
    """
    tables, documents = _load_tables_and_documents(
        Lakehouse.at(spark, output), data_dir, CLIENTES, PRODUTOS
    )

    def upsert(silver: SilverTable) -> DataFrame:
        silver.merge(extract_bronze_rows(documents, silver.entity))
        return (
            silver.net_changes()
            .filter(F.col("acao") != UNCHANGED)
            .withColumn("tabela", F.lit(silver.entity.name))
        )

    changes_df = union_by_name(map_concurrently(spark, upsert, tables))
    return changes_df.select(
        "tabela", "id", "acao", "campos_alterados", "depois.carregado_em"
    )


def vendas_diarias_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily sales table for only the days affected by landed transactions.

    Returns the table with ``transacoes_antes``, each day's transaction count before this run.
    """
    lakehouse = Lakehouse.at(spark, output)
    (silver,), documents = _load_tables_and_documents(lakehouse, data_dir, TRANSACOES)
    daily_sales = DailySales(silver, lakehouse.gold.location)
    if not daily_sales.table.exists():
        daily_sales.catch_up()
    before_df = materialized(
        daily_sales.read().select(
            "data_venda", F.col("total_transacoes").alias("transacoes_antes")
        )
    )
    daily_sales.absorb(extract_bronze_rows(documents, TRANSACOES))
    return (
        daily_sales.read()
        .join(before_df, "data_venda", "left")
        .withColumn("transacoes_antes", zero_if_null("transacoes_antes"))
    )
