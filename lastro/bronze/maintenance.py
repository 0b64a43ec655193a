"""Bronze table maintenance: compaction into a separate copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import utc_date, utc_month
from lastro.operators.frames import union_by_name
from lastro.schemas import ENTITIES, Entity
from lastro.session import map_concurrently
from lastro.sources.files import is_same_path
from lastro.sources.stores import PartitionedTable, partition_by_period
from lastro.sources.tables import resolve_bronze_path, bronze_path, read_bronze
from lastro.sources.workspace import new_output_folder


def bronze_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of Bronze, partitioned by load month, and report row counts before and after.

    Only exact duplicates are dropped. Every distinct version is kept, valid or not, so Silver built
    from the copy is unchanged.
    """
    output = output or new_output_folder(spark, "compacted")
    if any(
        is_same_path(
            spark,
            bronze_path(output, entity),
            resolve_bronze_path(spark, data_dir, entity),
        )
        for entity in ENTITIES
    ):
        raise ValueError(
            "Compaction writes a copy; give it an output other than its input."
        )
    load_month = utc_month("carregado_em").alias("mes_carga")

    def compact(entity: Entity) -> DataFrame:
        source = read_bronze(spark, data_dir, entity)
        partitioning = partition_by_period(
            utc_date("carregado_em"), "month", "mes_carga"
        )
        target = PartitionedTable(
            spark, bronze_path(output, entity), entity.bronze_schema, partitioning
        )
        target.overwrite(source.distinct())
        before = source.select(load_month)
        after = target.read().select(load_month, F.col("carregado_em").alias("carga"))
        return union_by_name([before, after]).withColumn("tabela", F.lit(entity.name))

    return (
        union_by_name(map_concurrently(spark, compact, ENTITIES))
        .groupBy("tabela", "mes_carga")
        .agg(
            F.count_if(F.col("carga").isNull()).alias("linhas_antes"),
            F.count("carga").alias("linhas_depois"),
            F.count_distinct("carga").alias("cargas"),
        )
    )
