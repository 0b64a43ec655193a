"""Streaming ingestion from landing files or upload notifications into Bronze, Silver and Gold."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.bronze.notices import NotificationLedger
from lastro.bronze.store import BronzeStore, filter_new_files
from lastro.functions.dates import utc_date
from lastro.operators.frames import repartition_small_scan, union_by_name
from lastro.periods import LANDING_END
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import ENTITIES
from lastro.sources.landing import read_skipped_files, stream_landing_folder
from lastro.sources.tables import read_landing, stream_landing, stream_upload_events
from lastro.sources.workspace import new_output_folder
from lastro.streaming.runner import CATCH_UP, Pace, follow


def ingest_landing_stream(
    files_df: DataFrame, store: BronzeStore, pace: Pace = CATCH_UP
) -> None:
    """Load a stream of landing files into Bronze, each file exactly once across stops and restarts."""
    follow(
        files_df,
        lambda batch_df, batch: store.load_streamed(
            repartition_small_scan(batch_df), batch
        ),
        store.location,
        "arquivos",
        pace,
    )


def summarize_daily_loads(store: BronzeStore) -> DataFrame:
    """Count rows, source files and distinct ids per Bronze table and UTC load date."""
    bronze_df = union_by_name(
        store.table(entity)
        .read()
        .withColumns({"tabela": F.lit(entity.name), "id": F.col(entity.key)})
        for entity in ENTITIES
    )
    return bronze_df.groupBy(
        "tabela", utc_date("carregado_em").alias("data_carga")
    ).agg(
        F.count("*").alias("linhas"),
        F.count_distinct("arquivo").alias("arquivos"),
        F.count_distinct("id").alias("ids_distintos"),
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Load the landing files that have arrived since the last run, and report all loads by day."""
    store = BronzeStore(spark, output or new_output_folder(spark, "bronze"))
    ingest_landing_stream(
        stream_landing(spark, data_dir, pace.files_per_batch), store, pace
    )
    return summarize_daily_loads(store)


def ingest_on_upload_event(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Load the file referenced by each upload notification into Bronze, and return every notification's outcome."""
    ledger = NotificationLedger(
        BronzeStore(spark, output or new_output_folder(spark, "bronze"))
    )

    def process_batch(notifications_df: DataFrame, batch: str) -> None:
        ledger.handle(notifications_df, read_landing(spark, data_dir), batch)

    follow(
        stream_upload_events(spark, data_dir, pace.files_per_batch),
        process_batch,
        ledger.store.location,
        "eventos",
        pace,
    )
    return ledger.outcomes()


def run_pipeline(
    files_df: DataFrame,
    lakehouse: Lakehouse,
    as_of: date | None = None,
    pace: Pace = CATCH_UP,
    get_skipped_files: Callable[[], DataFrame | None] = lambda: None,
) -> None:
    """Process each batch of incoming files through Bronze and Silver, then publish the views.

    Silver merges every unprocessed Bronze batch, including those from other jobs, so it matches a full rebuild
    without rereading old Bronze data. A batch is committed only after its last stage, so a restart replays an
    unfinished one from the start. ``get_skipped_files`` returns the files that the stream source skips, if any.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        lakehouse.bronze.load_streamed(repartition_small_scan(batch_df), batch)
        if lakehouse.catch_up():
            lakehouse.publish(as_of)

    def backfill_and_publish() -> None:
        if (skipped_df := get_skipped_files()) is not None and not filter_new_files(
            skipped_df, lakehouse.bronze.audit.read()
        ).isEmpty():
            lakehouse.bronze.load(skipped_df)
        lakehouse.catch_up()
        lakehouse.publish(as_of)

    follow(
        files_df,
        process_batch,
        lakehouse.bronze.location,
        "cadeia",
        pace,
        between=backfill_and_publish,
    )


def run_folder_pipeline(
    folder: str, lakehouse: Lakehouse, as_of: date | None = None, pace: Pace = CATCH_UP
) -> None:
    """Call ``run_pipeline`` on all files in a landing folder, regardless of name or size."""
    files_df = stream_landing_folder(lakehouse.spark, folder, pace.files_per_batch)
    run_pipeline(
        files_df,
        lakehouse,
        as_of,
        pace,
        lambda: read_skipped_files(lakehouse.spark, folder),
    )


def landing_to_gold_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = LANDING_END,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Import the Bronze history, stream the landing files through all layers and return sales by category."""
    lakehouse = Lakehouse.at(spark, output)
    lakehouse.bronze.import_history(data_dir)
    run_pipeline(
        stream_landing(spark, data_dir, pace.files_per_batch), lakehouse, as_of, pace
    )
    return lakehouse.gold.read("vendas_por_categoria")


def rebuild_on_notification(
    lakehouse: Lakehouse, as_of: date | None = None, pace: Pace = CATCH_UP
) -> None:
    """Run the standalone Silver job, which rebuilds Silver and Gold whenever ingestion signals new rows.

    All pending notifications are handled by a single rebuild.
    """
    announcements = lakehouse.bronze.announcements
    reader = lakehouse.spark.readStream.schema(announcements.schema).option(
        "recursiveFileLookup", "true"
    )
    stream_df = reader.parquet(f"{announcements.path}/lote=*")
    follow(
        stream_df,
        lambda batch_df, batch: lakehouse.rebuild(as_of),
        lakehouse.silver_location,
        "anuncios",
        pace,
    )
