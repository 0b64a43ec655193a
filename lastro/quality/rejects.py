"""Reports on the Bronze rows dropped by Silver validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.operators.frames import union_by_name
from lastro.operators.joins import lookup
from lastro.schemas import ENTITIES, TRANSACOES, Entity
from lastro.silver.rules import build_violation_flags, is_valid, get_valid_rows
from lastro.sources.tables import read_bronze
from lastro.sources.workspace import new_output_folder, saved


def count_rule_violations(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the violations of each of the entity's rules in a single pass, returning one row per rule."""
    violations = build_violation_flags(entity)
    flags_df = bronze_df.select(
        *[flag.alias(rule) for rule, flag in violations.items()]
    )
    fails_one_rule = " + ".join(f"int({rule})" for rule in violations) + " = 1"
    exprs = [
        f"struct('{rule}' AS regra, count_if({rule}) AS falhas, count_if({rule} AND alone) AS falhas_exclusivas,"
        f" try_divide(count_if({rule}), count(*)) AS taxa)"
        for rule in violations
    ]
    counts_df = flags_df.withColumn("alone", F.expr(fails_one_rule)).selectExpr(
        f"array({', '.join(exprs)}) AS rules"
    )
    return counts_df.select(F.lit(entity.name).alias("tabela"), F.inline("rules"))


def silver_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many Bronze rows violate each Silver rule, and how many violate only that rule."""
    return union_by_name(
        count_rule_violations(read_bronze(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )


def get_rejected_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rejected rows, unchanged, with the rules they violate and the state of their id in Silver.

    ``versao_silver`` is 'nenhuma' if the id has no valid row, 'anterior' if its valid rows are all
    older (Silver is stale), and 'atual' otherwise.
    """
    latest_df = (
        get_valid_rows(bronze_df, entity)
        .groupBy(entity.key)
        .agg(F.max("carregado_em").alias("newest_valid"))
    )
    reasons = F.concat_ws(
        ",",
        *[F.when(flag, rule) for rule, flag in build_violation_flags(entity).items()],
    )
    silver_version = (
        F.when(F.isnull("newest_valid"), "nenhuma")
        .when(F.col("newest_valid") < F.col("carregado_em"), "anterior")
        .otherwise("atual")
    )
    rejected_df = lookup(
        bronze_df.filter(~is_valid(entity)), latest_df, entity.key, "left"
    )
    return rejected_df.select(
        *bronze_df.columns,
        reasons.alias("motivos"),
        silver_version.alias("versao_silver"),
    )


def transacoes_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the rejected transaction rows and all their rejection reasons."""
    rejected_df = get_rejected_rows(
        read_bronze(spark, data_dir, TRANSACOES), TRANSACOES
    )
    return saved(
        rejected_df,
        f"{output or new_output_folder(spark, 'quarantine')}/transacoes_rejeitadas",
    )


def find_duplicate_ids(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's ids that have more than one valid row, with a summary of how those rows differ.

    Rows are compared by two independent 64-bit hashes to avoid shuffling their contents. They are first
    aggregated by content and by load, which spreads a hot key over many groups and keeps the final
    aggregation per id small.
    """
    # Spark's hash functions skip nulls, so hash a null indicator for each column as well.
    hash_inputs = [
        part for name in entity.columns[1:] for part in (F.isnull(name), name)
    ]
    hash_cols = {
        f"print_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)
    }
    has_conflict = F.min("print_1") != F.max("print_1")
    return (
        get_valid_rows(bronze_df, entity)
        .withColumns(
            {"id": F.col(entity.key), "carga": F.col("carregado_em"), **hash_cols}
        )
        .groupingSets([["id", *hash_cols], ["id", "carga"]], "id", *hash_cols, "carga")
        .agg(F.count("*").alias("rows"), has_conflict.alias("differ"))
        .groupBy(F.lit(entity.name).alias("tabela"), "id")
        .agg(
            F.sum(F.when(F.isnotnull("carga"), F.col("rows"))).alias("linhas"),
            F.count("carga").alias("cargas"),
            F.count_if(F.isnull("carga")).alias("conteudos"),
            F.min("carga").alias("primeira_carga"),
            F.max("carga").alias("ultima_carga"),
            F.max_by("differ", "carga").alias("empate"),
        )
        .filter("linhas > 1")
    )


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ids that Silver deduplicates: exact duplicates, updates, and conflicts within a load."""
    return union_by_name(
        find_duplicate_ids(read_bronze(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )
