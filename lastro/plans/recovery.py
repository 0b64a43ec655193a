"""Recovery from lost upload notifications, using the bucket contents as the source of truth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.bronze.notices import has_file_reference
from lastro.bronze.store import FILE_KEY_COLUMNS
from lastro.operators.frames import repartition_small_scan, union_by_name
from lastro.operators.joins import semi_join
from lastro.periods import LANDING_END
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import ENTITIES, Entity
from lastro.silver.rules import get_valid_rows, deduplicate_latest
from lastro.sources.landing import read_landing_folder
from lastro.sources.tables import read_landing, read_upload_events
from lastro.sources.workspace import materialized

BY_NOTICE, BY_SWEEP = "evento", "varredura"


def load_missed_files(
    lakehouse: Lakehouse, files: DataFrame, as_of: date | None = None
) -> None:
    """Load the files missing from the audit log, then sync Silver and Gold with Bronze."""
    lakehouse.bronze.load(files)
    lakehouse.catch_up()
    lakehouse.publish(as_of)


def _get_row_lineage(lakehouse: Lakehouse, entity: Entity) -> DataFrame:
    """Return the source file of each ingested row, flagged by layer. Ties between versions go to the first file."""
    silver = lakehouse.silver(entity)
    bronze_df = lakehouse.bronze.table(entity).read()
    landed_df = bronze_df.filter(F.isnotnull("arquivo"))
    version_keys = [entity.key, "carregado_em"]
    current_versions = materialized(
        semi_join(silver.read(), landed_df, version_keys).select(version_keys)
    )
    candidates_df = get_valid_rows(
        semi_join(bronze_df, current_versions, version_keys), silver.entity
    )
    latest_df = deduplicate_latest(
        candidates_df, silver.entity, last_resort="arquivo NULLS FIRST"
    )
    file_cols = "arquivo", "carregado_em AS recebido_em"
    return union_by_name(
        [
            landed_df.selectExpr(*file_cols, "1L AS linhas_bronze"),
            latest_df.selectExpr(*file_cols, "1L AS linhas_silver"),
        ]
    )


def reconcile_files(lakehouse: Lakehouse, files: DataFrame) -> DataFrame:
    """Return each file's audit status and the number of rows it contributed to Bronze and Silver."""
    lineage_df = union_by_name(
        _get_row_lineage(lakehouse, entity) for entity in ENTITIES
    )
    counts = lineage_df.groupBy(FILE_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in ("linhas_bronze", "linhas_silver")]
    )
    statuses = (
        lakehouse.bronze.audit.read().select(*FILE_KEY_COLUMNS, "status").distinct()
    )
    report_df = (
        files.select(FILE_KEY_COLUMNS)
        .join(statuses, FILE_KEY_COLUMNS, "left")
        .join(counts, FILE_KEY_COLUMNS, "left")
    )
    return report_df.fillna(0)


def landing_recovery_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    as_of: date | None = LANDING_END,
) -> DataFrame:
    """Load files missed by upload notifications, update Silver and Gold, and reconcile every file in the bucket.

    Files are read from the ``landing`` directory if given, otherwise from the landing files table. A lakehouse
    with no prior loads is bootstrapped from the Bronze history and the files referenced by notifications.
    """
    lakehouse = Lakehouse.at(spark, output)
    files = (
        read_landing_folder(spark, landing)
        if landing
        else repartition_small_scan(read_landing(spark, data_dir))
    )
    notified_files = materialized(
        read_upload_events(spark, data_dir)
        .filter(has_file_reference())
        .select("arquivo")
        .distinct()
    )
    lakehouse.bronze.import_history(data_dir)
    if not lakehouse.bronze.audit.progress():
        lakehouse.catch_up()
        lakehouse.bronze.load(semi_join(files, notified_files, "arquivo"))
    load_missed_files(lakehouse, files, as_of)

    report_df = reconcile_files(lakehouse, files).join(
        notified_files.withColumn("origem", F.lit(BY_NOTICE)), "arquivo", "left"
    )
    return report_df.fillna({"origem": BY_SWEEP}).select(
        "arquivo", "origem", "status", "linhas_bronze", "linhas_silver"
    )
