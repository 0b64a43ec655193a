"""Batch jobs that load landing files into Bronze.

``data_dir`` holds the ``landing_files`` table and ``output`` is the Bronze location. If ``output``
is omitted, the job writes to a new folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.bronze.documents import COUNT_COLUMNS
from lastro.bronze.store import BronzeStore
from lastro.operators.frames import repartition_small_scan
from lastro.operators.joins import semi_join
from lastro.schemas import CLIENTES, PRODUTOS, TRANSACOES, Entity
from lastro.sources.landing import read_landing_folder
from lastro.sources.tables import read_landing
from lastro.sources.workspace import new_output_folder

_OUTCOME_COLUMNS = ["arquivo", "status", *COUNT_COLUMNS, "linhas_carregadas"]


def _open_store(spark: SparkSession, output: str | None) -> BronzeStore:
    return BronzeStore(spark, output or new_output_folder(spark, "bronze"))


def bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the landing table into all three Bronze tables and report the outcome of each new file."""
    return (
        _open_store(spark, output)
        .load(repartition_small_scan(read_landing(spark, data_dir)), strict)
        .audit.select(_OUTCOME_COLUMNS)
    )


def ingest_folder(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load a folder of UTF-8 files, one document per file, and report the outcome of each new file."""
    return (
        _open_store(spark, output)
        .load(read_landing_folder(spark, folder), strict)
        .audit.select(_OUTCOME_COLUMNS)
    )


def ingest_entity(files: DataFrame, store: BronzeStore, entity: Entity) -> DataFrame:
    """Load any unprocessed files and return the entity's Bronze rows for all input files.

    A file is loaded into all three tables or none, so all jobs track processed files in the same audit log.
    """
    is_initial_load = not store.audit.exists()
    result = store.load(files)
    table = store.table(entity)
    if is_initial_load:
        return table.read_batch(result.batch)
    file_keys = files.selectExpr("arquivo", "recebido_em AS carregado_em")
    return semi_join(table.read(), file_keys, file_keys.columns).select(
        table.schema.names
    )


def ingest_clientes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append typed, timestamped customer rows from valid landing files to Bronze and return them."""
    return ingest_entity(
        repartition_small_scan(read_landing(spark, data_dir)),
        _open_store(spark, output),
        CLIENTES,
    )


def ingest_produtos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append typed, timestamped product rows from valid landing files to Bronze and return them."""
    return ingest_entity(
        repartition_small_scan(read_landing(spark, data_dir)),
        _open_store(spark, output),
        PRODUTOS,
    )


def ingest_transacoes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append typed, timestamped transaction rows from valid landing files to Bronze and return them."""
    return ingest_entity(
        repartition_small_scan(read_landing(spark, data_dir)),
        _open_store(spark, output),
        TRANSACOES,
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid files with their rejection reasons, without loading the valid files."""
    rejected = _open_store(spark, output).set_aside(
        repartition_small_scan(read_landing(spark, data_dir)), strict
    )
    return rejected.select(
        "arquivo",
        "recebido_em",
        "motivo",
        F.octet_length("conteudo").cast("long").alias("tamanho"),
    )
