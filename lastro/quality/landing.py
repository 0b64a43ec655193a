"""Data quality reports for landing file producers: field errors, schema drift and missing upload notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lastro.bronze.documents import (
    BAD_TYPE,
    EMPTY,
    LOADED,
    MISSING_FIELD,
    ROOT_LEVEL,
    judge,
    extract_json_objects,
)
from lastro.bronze.notices import has_file_reference
from lastro.functions.json_text import cast_value_sql, unmark_string_sql
from lastro.operators.frames import any_of, repartition_small_scan
from lastro.operators.joins import lookup
from lastro.schemas import ENTITIES, Entity
from lastro.sources.tables import read_landing, read_upload_events
from lastro.sources.workspace import materialized


def _field_error_sql(field: StructField) -> str:
    value = f"membros['{field.name}']"
    cases = f"WHEN {value} IS NOT NULL AND {cast_value_sql(value, field.dataType)} IS NULL THEN 'tipo'"
    if not field.nullable:
        cases += f" WHEN NOT map_contains_key(membros, '{field.name}') THEN 'ausente' WHEN {value} IS NULL THEN 'nulo'"
    return f"struct('{field.name}' AS campo, CASE {cases} END AS erro)"


def _field_errors_array(entity: Entity) -> Column:
    return F.expr(
        f"IF(nivel = '{entity.name}', array({', '.join(map(_field_error_sql, entity.fields))}), NULL)"
    )


def find_field_errors(files: DataFrame) -> DataFrame:
    """Return one row per invalid field. Only files rejected for missing fields or type errors are inspected."""
    rejected_df = judge(files).filter(F.col("motivo").isin(MISSING_FIELD, BAD_TYPE))
    checks = F.inline(F.coalesce(*map(_field_errors_array, ENTITIES)))
    fields_df = extract_json_objects(rejected_df).select(
        "arquivo", F.col("nivel").alias("entidade"), "posicao", checks
    )
    return fields_df.filter(F.isnotnull("erro"))


def landing_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every missing or null required field and every type mismatch, with its location."""
    return find_field_errors(repartition_small_scan(read_landing(spark, data_dir)))


def compute_key_usage(files: DataFrame) -> DataFrame:
    """Return usage counts and first and last seen timestamps for each JSON key in accepted files, by level."""
    accepted_df = judge(files, keep_content=True).filter(
        F.col("status").isin(LOADED, EMPTY)
    )
    declared_keys = {ROOT_LEVEL: [entity.name for entity in ENTITIES]} | {
        entity.name: entity.columns for entity in ENTITIES
    }
    is_declared = any_of(
        (F.col("nivel") == level) & F.col("key").isin(keys)
        for level, keys in declared_keys.items()
    )
    metrics = {
        "ocorrencias": F.count("*"),
        "nulos": F.count_if(F.isnull("value")),
        "arquivos": F.count_distinct("arquivo"),
        "primeira_vez": F.min("recebido_em"),
        "ultima_vez": F.max("recebido_em"),
    }
    return (
        extract_json_objects(accepted_df)
        .select("arquivo", "recebido_em", "nivel", F.explode("membros"))
        .groupBy("nivel", "key")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(
            "nivel",
            F.expr(unmark_string_sql("key")).alias("chave"),
            is_declared.alias("conhecida"),
            *metrics,
        )
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys that producers send, including those silently dropped at ingestion."""
    return compute_key_usage(repartition_small_scan(read_landing(spark, data_dir)))


def reconcile_uploads(files: DataFrame, events: DataFrame) -> DataFrame:
    """Match files to upload notifications by name, and detect duplicate files by SHA-256 content hash."""
    file_hashes = materialized(
        files.select(
            "arquivo", "recebido_em", F.unhex(F.sha2("conteudo", 256)).alias("digest")
        )
    )
    originals = (
        file_hashes.groupBy("digest")
        .agg(
            F.min(F.struct("recebido_em", "arquivo"))["arquivo"].alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    event_counts = (
        events.filter(has_file_reference())
        .groupBy("arquivo")
        .agg(
            F.count_distinct("id_evento").alias("eventos"),
            F.count("*").alias("entregas"),
        )
    )
    status = (
        F.when(F.isnull("recebido_em"), "sem_arquivo")
        .when(F.col("eventos") == 0, "sem_evento")
        .when(F.col("eventos") > 1, "varios_eventos")
        .otherwise("ok")
    )
    return (
        lookup(file_hashes, originals, "digest", "left")
        .join(event_counts, "arquivo", "full")
        .fillna(0, ["eventos", "entregas"])
        .withColumns({"situacao": status, "copia_de": F.nullif("original", "arquivo")})
        .select("arquivo", "eventos", "entregas", "situacao", "copia_de")
    )


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with no upload event or several, missing files, and duplicates uploaded under another name."""
    return reconcile_uploads(
        read_landing(spark, data_dir), read_upload_events(spark, data_dir)
    )
