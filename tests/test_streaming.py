"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import pytest

from lastro.bronze.notices import NotificationLedger
from lastro.bronze.store import BronzeStore
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import ENTITIES, TRANSACOES
from lastro.silver.store import SilverTable
from lastro.sources.landing import read_landing_folder, stream_landing_folder
from lastro.sources.stores import BatchLog
from lastro.sources.tables import stream_landing
from lastro.specs import get_spec_sql
from lastro.streaming import alerts, ingest, sales
from lastro.streaming.runner import STATE_PARTITIONS_SETTING, Pace
from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    at,
    customer,
    append_table_files,
    document,
    create_df,
    landing_file,
    upload_event,
    product,
    collect_records,
    sale,
)
from tests.stops import match_table, stopped_at

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# (streaming job, source tables, table after whose write the micro-batch is interrupted)
STREAMS = [
    (sales.stream_silver_transacoes, ["bronze_transacoes"], "transacoes"),
    (sales.stream_vendas_diarias, ["bronze_transacoes"], "transacoes"),
    (sales.stream_customer_value, ["bronze_transacoes"], "valor_clientes"),
    (sales.stream_category_windows, ["bronze_transacoes"], "janelas"),
    (alerts.stream_stock_alerts, ["bronze_produtos"], "alertas_estoque"),
    (alerts.stream_pending_timeouts, ["bronze_transacoes"], "pagamentos_vencidos"),
    (
        alerts.stream_late_customer_match,
        ["bronze_transacoes", "bronze_clientes"],
        "compras_adiantadas",
    ),
    (ingest.ingest_on_upload_event, ["upload_events"], "eventos"),
    (ingest.landing_to_gold_stream, ["landing_files"], "produtos"),
]


def test_each_landing_file_is_ingested_exactly_once(
    spark, awkward_rows, awkward_dir, tmp_path
):
    files = awkward_rows["landing_files"]
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    with stopped_at(BatchLog, "write", match_table("auditoria")):
        ingest.ingest_landing_stream(
            stream_landing(
                spark, append_table_files(tmp_path / "in", landing_files=files[::2])
            ),
            store,
        )
    ingest.ingest_landing_stream(
        stream_landing(
            spark, append_table_files(tmp_path / "in", landing_files=files[1::2])
        ),
        store,
    )

    assert store.audit.read().count() == len(files)
    for entity in ENTITIES:
        assert_same_rows(
            store.table(entity).read(),
            run_sql(get_spec_sql(f"ingest_{entity.name}"), awkward_dir),
        )


def test_empty_batch_skips_silver_merge(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "entrada"
    landing_dir.mkdir()
    lakehouse = Lakehouse(spark, str(tmp_path / "loja"), "cadeia_")
    (landing_dir / "a.json").write_text(document([customer()], [product()], [sale()]))
    ingest.run_pipeline(stream_landing_folder(spark, str(landing_dir)), lakehouse)

    (landing_dir / "b.json").write_text(document())
    monkeypatch.delattr(SilverTable, "merge")
    ingest.run_pipeline(stream_landing_folder(spark, str(landing_dir)), lakehouse)
    assert sorted(
        row["status"] for row in collect_records(lakehouse.bronze.audit.read())
    ) == ["sucesso", "vazio"]
    assert [
        row["receita_total"]
        for row in collect_records(lakehouse.gold.read("vendas_diarias"))
    ] == [10.0]


@pytest.mark.parametrize("earlier", ["ingest", "stopped run"])
def test_pipeline_processes_bronze_backlog_and_hidden_or_empty_files(
    spark, tmp_path, earlier
):
    landing_dir = tmp_path / "entrada"
    lakehouse = Lakehouse(spark, str(tmp_path / "loja"), "atrasado_")
    landing_dir.mkdir()
    lakehouse.rebuild()
    (landing_dir / "a.json").write_text(
        document([customer()], [product()], [sale("a")])
    )
    if earlier == "ingest":
        lakehouse.bronze.load(read_landing_folder(spark, str(landing_dir)))
    else:
        with stopped_at(Lakehouse, "rebuild"):
            lakehouse.run(read_landing_folder(spark, str(landing_dir)))
    for name in ("b", "_c", ".d"):
        (landing_dir / f"{name}.json").write_text(document(transacoes=[sale(name)]))
    (landing_dir / "vazio.json").touch()

    ingest.run_folder_pipeline(str(landing_dir), lakehouse)
    assert sorted(
        row["status"] for row in collect_records(lakehouse.bronze.audit.read())
    ) == ["erro", *["sucesso"] * 4]
    assert lakehouse.bronze.table(TRANSACOES).read().count() == 4
    assert [
        row["receita_total"]
        for row in collect_records(lakehouse.gold.read("vendas_por_categoria"))
    ] == [40.0]


def corrupt_files(folder, pattern: str) -> None:
    """Corrupt the matching files so that any job that reads them fails."""
    assert [file.write_bytes(b"spoiled") for file in folder.glob(pattern)]


def test_in_order_snapshot_does_not_scan_catalog_history(spark, tmp_path):
    def process_snapshot(day: int, stock: int) -> None:
        snapshot = product(quantidade_estoque=stock, carregado_em=at(f"2025-01-0{day}"))
        stock_alerts.absorb(create_df(spark, "bronze_produtos", [snapshot]), str(day))

    stock_alerts = alerts.StockAlerts(spark, str(tmp_path))
    process_snapshot(1, 99)
    process_snapshot(2, 30)
    corrupt_files(tmp_path, "_state/catalogo/**/*.parquet")
    process_snapshot(3, 0)
    assert [
        row["status_anterior"] for row in collect_records(stock_alerts.table.read())
    ] == ["Estoque Médio"]


def test_new_customers_do_not_trigger_scan_of_existing_customers(spark, tmp_path):
    def process_batch(customer_id: str) -> None:
        customers_df = create_df(
            spark,
            "bronze_clientes",
            [customer(customer_id, carregado_em=at("2025-01-03"))],
        )
        early_purchases.absorb(
            early_purchases.arrivals(
                create_df(spark, "bronze_transacoes", [sale(id_cliente=customer_id)]),
                customers_df,
            ),
            customer_id,
        )

    early_purchases = alerts.EarlyPurchases(spark, str(tmp_path))
    process_batch("C1")
    process_batch("C2")
    corrupt_files(tmp_path, "_state/clientes_vistos/mes=*/*.parquet")
    process_batch("C3")
    assert [
        row["espera_horas"] for row in collect_records(early_purchases.table.read())
    ] == [24.0] * 3


def test_new_notifications_do_not_trigger_scan_of_ledger_or_history(spark, tmp_path):
    ledger = NotificationLedger(BronzeStore(spark, str(tmp_path)))
    files_df = create_df(
        spark, "landing_files", [landing_file("a.json", document(transacoes=[sale()]))]
    )
    for i in range(2):
        ledger.handle(
            create_df(spark, "upload_events", [upload_event(i, "a.json")]),
            files_df,
            f"avisos-{i}",
        )
    corrupt_files(tmp_path, "eventos/*/*.parquet")
    corrupt_files(tmp_path, "_state/avisos/mes=*/*.parquet")
    assert (
        ledger.handle(
            create_df(spark, "upload_events", [upload_event(2, "a.json")]),
            files_df,
            "avisos-2",
        ).rows
        == 1
    )


def test_silver_rebuild_processes_each_notification_once(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path), "anunciado_")
    ingest.rebuild_on_notification(lakehouse)
    assert not lakehouse.silver(TRANSACOES).table.exists()

    lakehouse.bronze.load(
        create_df(
            spark,
            "landing_files",
            [landing_file("a.json", document(transacoes=[sale()]))],
        )
    )
    ingest.rebuild_on_notification(lakehouse)
    rebuilt_rows = collect_records(lakehouse.silver(TRANSACOES).read())
    ingest.rebuild_on_notification(lakehouse)
    assert (
        len(rebuilt_rows) == 1
        and collect_records(lakehouse.silver(TRANSACOES).read()) == rebuilt_rows
    )


def test_timeout_is_triggered_by_other_keys_and_retracted_by_late_update(
    spark, tmp_path
):
    def ingest_and_get_timeouts(row: dict) -> list[str]:
        source_dir = append_table_files(tmp_path / "in", bronze_transacoes=[row])
        timeouts_df = alerts.stream_pending_timeouts(
            spark, source_dir, str(tmp_path / "out")
        )
        return [timeout["id_transacao"] for timeout in collect_records(timeouts_df)]

    assert (
        ingest_and_get_timeouts(
            sale("slow", status="pending", carregado_em=at("2025-01-01"))
        )
        == []
    )
    assert ingest_and_get_timeouts(sale("other", carregado_em=at("2025-01-04"))) == [
        "slow"
    ]
    assert ingest_and_get_timeouts(sale("slow", carregado_em=at("2025-01-04"))) == []


def test_state_partition_count_is_applied_without_changing_session_config(
    spark, setting, tmp_path
):
    setting(STATE_PARTITIONS_SETTING, 3)
    original_conf = spark.conf.getAll
    alerts.stream_pending_timeouts(
        spark,
        append_table_files(tmp_path / "in", bronze_transacoes=[sale()]),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("_checkpoints/pagamentos/state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_large_backlog_scales_state_partitions_above_default_parallelism(
    spark, monkeypatch, tmp_path
):
    expected_partitions = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        "lastro.streaming.runner.estimated_bytes",
        lambda backlog: expected_partitions * 16 * 2**20,
    )
    source_dir = append_table_files(
        tmp_path / "in", bronze_transacoes=[sale()], bronze_produtos=[product()]
    )
    assert sales.stream_category_windows(spark, source_dir, str(tmp_path)).count() == 4
    assert (
        len(list(tmp_path.glob("_checkpoints/janelas/state/0/[0-9]*")))
        == expected_partitions
    )
