"""Tests for Bronze ingestion, quarantine, compaction and replay."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest

from lastro.bronze.documents import judge
from lastro.bronze.ingest import (
    bronze_ingest,
    ingest_folder,
    ingest_transacoes,
    landing_quarantine,
)
from lastro.bronze.maintenance import bronze_compaction
from lastro.bronze.store import BronzeStore, RejectedFilesError
from lastro.schemas import CLIENTES, ENTITIES, TRANSACOES
from lastro.sources.stores import BatchLog
from lastro.sources.tables import read_bronze
from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    customer,
    document,
    create_df,
    landing_file,
    collect_records,
    sale,
    write_tables,
)
from tests.stops import match_table, stopped_at

VALID_DOCUMENT = document([customer()], transacoes=[sale("T1"), sale("T2")])

# Synthetic test input, deliberately truncated.
TRUNCATED_DOCUMENT = VALID_DOCUMENT[:40]


def get_status_by_file(audit_df) -> dict[str, str]:
    return {row["arquivo"]: row["status"] for row in collect_records(audit_df)}


def test_ingest_folder_processes_each_file_independently(spark, tmp_path):
    landing_dir = tmp_path / "entrada 1"
    output_dir = str(tmp_path / "bronze")
    (landing_dir / "julho").mkdir(parents=True)
    contents = {
        "lote (1) [a] 100%.json": VALID_DOCUMENT.encode(),
        "julho/sem linhas.json": document().encode(),
        "lote.JSON": VALID_DOCUMENT.encode(),
        "bom.json": VALID_DOCUMENT.encode("utf-8-sig"),
        "latin.json": VALID_DOCUMENT.replace("Ana", "Zé").encode("latin-1"),
    }
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)

    first_run_statuses = get_status_by_file(
        ingest_folder(spark, str(landing_dir), output_dir)
    )
    (landing_dir / "novo.json").write_text(VALID_DOCUMENT)
    second_run_statuses = get_status_by_file(
        ingest_folder(spark, str(landing_dir), output_dir)
    )

    assert first_run_statuses == dict(
        zip(contents, ["sucesso", "vazio", "ignorado", "erro", "erro"])
    )
    assert second_run_statuses == {"novo.json": "sucesso"}
    assert read_bronze(spark, output_dir, TRANSACOES).count() == 4


def test_empty_files_and_files_hidden_by_spark_are_audited(spark, tmp_path):
    landing_dir = tmp_path / "entrada"
    output_dir = str(tmp_path / "bronze")
    (landing_dir / "_velhos").mkdir(parents=True)
    valid_files = [
        "a.json",
        "_b é [1] 100%.json",
        ".c.json",
        "_velhos/d.json",
        "_e=1.json",
    ]
    for name, content in (
        dict.fromkeys(valid_files, VALID_DOCUMENT) | {"vazio.json": "", "_SUCCESS": ""}
    ).items():
        (landing_dir / name).write_text(content)
    with pytest.raises(RejectedFilesError, match="vazio.json: json_invalido"):
        ingest_folder(spark, str(landing_dir), output_dir, strict=True)

    expected = dict.fromkeys(valid_files, "sucesso") | {
        "vazio.json": "erro",
        "_SUCCESS": "ignorado",
    }
    audit_df = ingest_folder(spark, str(landing_dir), output_dir)
    assert get_status_by_file(audit_df) == expected and audit_df.count() == len(
        expected
    )
    assert get_status_by_file(ingest_folder(spark, str(landing_dir), output_dir)) == {}


def test_retrying_interrupted_load_does_not_write_duplicates(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        landing_files=[
            landing_file("a.json", VALID_DOCUMENT),
            landing_file("b.json", TRUNCATED_DOCUMENT),
        ],
    )
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    with stopped_at(BatchLog, "write", match_table("auditoria")):
        bronze_ingest(spark, input_dir, store.location)
    bronze_ingest(spark, input_dir, store.location)

    assert [store.table(entity).read().count() for entity in ENTITIES] == [1, 0, 2]
    assert get_status_by_file(store.audit.read()) == {
        "a.json": "sucesso",
        "b.json": "erro",
    }
    assert [row["conteudo"] for row in collect_records(store.quarantine.read())] == [
        TRUNCATED_DOCUMENT
    ]
    assert [
        row["linhas_carregadas"] for row in collect_records(store.announcements.read())
    ] == [3]


def test_empty_load_writes_no_notification(spark, tmp_path):
    store = BronzeStore(spark, str(tmp_path))
    load_result = store.load(
        create_df(
            spark,
            "landing_files",
            [
                landing_file("a.json", document()),
                landing_file("b.json", TRUNCATED_DOCUMENT),
            ],
        )
    )
    assert load_result.rows == 0
    assert not Path(store.announcements.path).exists()


@pytest.mark.parametrize("job", [bronze_ingest, landing_quarantine])
def test_strict_mode_fails_before_writing_bronze_rows(spark, tmp_path, job):
    input_dir = write_tables(
        tmp_path / "in",
        landing_files=[
            landing_file("a.json", VALID_DOCUMENT),
            landing_file("b.json", TRUNCATED_DOCUMENT),
        ],
    )
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    with pytest.raises(RejectedFilesError, match="b.json: json_invalido"):
        job(spark, input_dir, store.location, strict=True)
    assert store.table(CLIENTES).read().isEmpty()
    assert store.quarantine.read().count() == 1


@pytest.mark.parametrize("order", [1, -1])
def test_jobs_sharing_a_store_write_each_file_once(spark, tmp_path, order):
    input_dir = write_tables(
        tmp_path / "in",
        landing_files=[
            landing_file("a.json", VALID_DOCUMENT),
            landing_file("b.json", TRUNCATED_DOCUMENT),
        ],
    )
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    jobs = [landing_quarantine, ingest_transacoes, bronze_ingest][::order]
    row_counts = {job: job(spark, input_dir, store.location).count() for job in jobs}
    assert (row_counts[landing_quarantine], row_counts[ingest_transacoes]) == (1, 2)
    assert [
        log.read().count() for log in (*map(store.table, ENTITIES), store.quarantine)
    ] == [1, 0, 2, 1]


def test_compaction_preserves_distinct_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    bronze_compaction(spark, awkward_dir, str(tmp_path))
    for entity in ENTITIES:
        distinct_rows = run_sql(
            f"SELECT DISTINCT * FROM bronze_{entity.name}", awkward_dir
        )
        assert_same_rows(read_bronze(spark, str(tmp_path), entity), distinct_rows)
    assert (tmp_path / "bronze_transacoes.parquet" / "mes_carga=2025-04-01").is_dir()
    assert (
        bronze_compaction(spark, str(tmp_path))
        .filter("linhas_antes != linhas_depois")
        .isEmpty()
    )


def test_compaction_refuses_to_overwrite_its_input(spark, awkward_dir):
    with pytest.raises(ValueError, match="copy"):
        bronze_compaction(spark, awkward_dir, f"{awkward_dir}/")


def test_late_arriving_file_is_loaded(spark, tmp_path):
    store = BronzeStore(spark, str(tmp_path))
    files = [
        landing_file("a.json", VALID_DOCUMENT, "2025-07-09"),
        landing_file("atrasado.json", VALID_DOCUMENT, "2025-07-01"),
    ]
    store.load(create_df(spark, "landing_files", files[:1]))
    assert get_status_by_file(
        store.load(create_df(spark, "landing_files", files)).audit
    ) == {"atrasado.json": "sucesso"}
