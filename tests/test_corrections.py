"""Tests for load rollback, customer erasure, schema evolution and recovery sweeps, including interrupted runs."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from lastro.functions.text import WHITE_SPACE
from lastro.gold.summaries import CustomerValue
from lastro.plans.corrections import (
    customer_data_erasure,
    load_rollback,
    transacoes_schema_evolution,
)
from lastro.plans.incremental import silver_dimensions_upsert, silver_transacoes_upsert
from lastro.plans.lakehouse import Lakehouse
from lastro.plans.recovery import landing_recovery_sweep
from lastro.schemas import CLIENTES, ENTITIES, TRANSACOES
from lastro.silver.store import SilverTable
from lastro.sources import files
from lastro.sources.tables import read_bronze
from lastro.sources.upserts import KeyedTable
from lastro.specs import get_spec_sql
from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    at,
    customer,
    document,
    create_df,
    landing_file,
    upload_event,
    collect_records,
    sale,
    write_tables,
)
from tests.stops import match_table, stopped_at


def picked(df, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row[column] for column in columns) for row in collect_records(df)),
        key=str,
    )


def test_upserts_report_no_change_when_a_later_run_reverts_it(spark, tmp_path):
    history = {
        "bronze_clientes": [customer(cidade="A")],
        "bronze_transacoes": [sale("T1"), sale("T2")],
    }
    update_doc = document(
        [customer(cidade="B"), customer("C2", cidade="B")],
        [],
        [sale("T1", 2), sale("T2", 2), sale("T3")],
    )
    revert_doc = document(
        [customer(cidade="A"), customer("C2", cidade="A")],
        [],
        [sale("T1"), sale("T3", 2)],
    )
    output = str(tmp_path / "loja")
    for day, content in enumerate((update_doc, revert_doc), 1):
        source = write_tables(
            tmp_path / str(day),
            landing_files=[landing_file("a.json", content, f"2025-07-0{day}")],
            **history,
        )
        change_feed_df, transactions_df = (
            job(spark, source, output)
            for job in (silver_dimensions_upsert, silver_transacoes_upsert)
        )
    assert picked(change_feed_df, "id", "acao", "campos_alterados", "carregado_em") == [
        ("C2", "inserido", None, at("2025-07-02"))
    ]
    assert picked(transactions_df, "id_transacao", "acao") == [
        ("T1", "inalterado"),
        ("T2", "atualizado"),
        ("T3", "inserido"),
    ]


def test_successive_rollbacks_keep_loads_out_of_silver_and_summaries(spark, tmp_path):
    good_load = at("2025-01-02")
    first_bad_load = at("2025-02-01 23:59:59")
    second_bad_load = at("2025-03-01")
    later_load = at("2025-03-02")
    versions = {
        "reverted": [(good_load, 1), (first_bad_load, 2), (second_bad_load, 3)],
        "same": [(good_load, 1), (first_bad_load, 1)],
        "gone": [(first_bad_load, 1), (second_bad_load, 1), (later_load, 0)],
        "mended": [(first_bad_load, 9), (later_load, 1)],
    }
    rows = [
        sale(key, units, carregado_em=loaded_at)
        for key, history in versions.items()
        for loaded_at, units in history
    ]
    source = write_tables(tmp_path / "in", bronze_transacoes=rows)
    output = str(tmp_path / "loja")
    silver = Lakehouse(spark, output).silver(TRANSACOES)
    customer_value = CustomerValue(silver, output)
    load_rollback(spark, source, output, [second_bad_load.date()])
    customer_value.catch_up()
    with stopped_at(KeyedTable, "upsert", match_table("transacoes"), after=True):
        load_rollback(spark, source, output, [first_bad_load.date()])

    assert picked(
        load_rollback(spark, source, output, [first_bad_load.date()]),
        "id",
        "acao",
        "carga_retirada",
        "carga_restaurada",
    ) == [
        ("gone", "removido", second_bad_load, None),
        ("reverted", "revertido", second_bad_load, good_load),
        ("same", "inalterado", first_bad_load, good_load),
    ]
    customer_value.catch_up()
    assert picked(customer_value.read(), "numero_transacoes", "valor_vida") == [
        (3, 30.0)
    ]
    for write_to_silver in (silver.merge, silver.refresh):
        write_to_silver(read_bronze(spark, source, TRANSACOES))
        assert picked(silver.read(), "id_transacao", "quantidade") == [
            ("mended", 1),
            ("reverted", 1),
            ("same", 1),
        ]


def test_resumed_erasure_removes_pii_from_all_files(spark, tmp_path):
    pii = {
        "nome": "Sigilo",
        "email": "sigilo@loja.example",
        "telefone": "sigilo",
        "endereco": "Rua Sigilo",
    }
    customers = [
        customer("old", **pii),
        customer("old", **pii | {"nome": None}),
        customer("just in"),
        customer(None),
    ]
    sales = [
        sale(id_cliente="old", data_transacao=at("2024-06-29 23:59:59")),
        sale("T2", 0, id_cliente="just in", data_transacao=at("2024-06-30")),
    ]
    source = write_tables(
        tmp_path / "in", bronze_clientes=customers, bronze_transacoes=sales
    )
    root = tmp_path / "loja"
    lakehouse = Lakehouse(spark, str(root))
    lakehouse.bronze.import_history(source)
    lakehouse.update(CLIENTES)
    lakehouse.bronze.load(
        create_df(
            spark,
            "landing_files",
            [landing_file("a.json", document([customer("old", **pii)]))],
        )
    )
    lakehouse.update(CLIENTES)
    with stopped_at(
        files, "write_note", lambda spark, path, text: path.endswith("_SUCCESS")
    ):
        customer_data_erasure(spark, source, str(root))

    assert picked(
        customer_data_erasure(spark, source, str(root)),
        "id_cliente",
        "nome",
        "ultima_atividade",
        "apagado",
    ) == [
        ("just in", "Ana Lima", date(2024, 6, 30), False),
        *[
            ("old", name, date(2024, 6, 29), True)
            for name in ("removido", "removido", None)
        ],
        (None, "Ana Lima", None, False),
    ]
    assert picked(lakehouse.silver(CLIENTES).read(), "id_cliente", "nome") == [
        ("just in", "Ana Lima"),
        ("old", "removido"),
    ]
    assert not any(
        "sigilo" in str(pq.ParquetFile(file).read().to_pylist()).lower()
        for file in root.glob("**/part-*.parquet")
    )
    assert picked(spark.read.parquet(f"{root}/bronze/apagados"), "id_cliente") == [
        ("old",)
    ]


def test_promoted_keys_accept_only_strings_and_are_populated_by_later_loads(
    spark, tmp_path
):
    sales = [
        sale(
            "both",
            canal=' "lója"\\\n',
            cupom={"codigo": "~10", "valor": {"codigo": "no"}},
        ),
        sale("digits", canal="12", cupom={"codigo": 12}),
        sale("others", canal=True, Canal="app", cupom='{"codigo": "text"}'),
        sale("repeated", canal="first", second_canal="last", cupom=[{"codigo": "x"}]),
        *[sale("tied", canal=channel) for channel in (None, "web", " app")],
        sale("outdated", canal="web"),
    ]
    landing_files = [
        landing_file(
            "a.json", document(transacoes=sales).replace("second_canal", "canal")
        )
    ]
    landing_files.append(
        landing_file("b.json", document(transacoes=[sale("outdated")]), "2025-07-02")
    )
    source = write_tables(
        tmp_path / "in", bronze_transacoes=[sale("given")], landing_files=landing_files
    )
    lakehouse = Lakehouse(spark, str(tmp_path / "loja"))
    with stopped_at(
        files, "write_note", lambda spark, path, text: path.endswith("_SUCCESS")
    ):
        transacoes_schema_evolution(spark, source, lakehouse.root)

    assert picked(
        transacoes_schema_evolution(spark, source, lakehouse.root),
        "id_transacao",
        "canal",
        "cupom",
    ) == [
        ("both", '"lója"\\', "~10"),
        ("digits", "12", None),
        ("given", None, None),
        ("others", None, None),
        ("outdated", None, None),
        ("repeated", "last", None),
        ("tied", "app", None),
    ]
    assert lakehouse.bronze.table(TRANSACOES).read().count() == len(sales) + 2
    lakehouse.bronze.load(
        create_df(
            spark,
            "landing_files",
            [landing_file("c.json", document(transacoes=[sale("new", canal="tel")]))],
        )
    )
    lakehouse.update(TRANSACOES)
    assert picked(
        lakehouse.silver(TRANSACOES).read().filter("id_transacao = 'new'"), "canal"
    ) == [("tel",)]
    with pytest.raises(ValueError, match="status"):
        transacoes_schema_evolution(spark, source, lakehouse.root, ["status=estado"])


def test_directory_sweep_completes_interrupted_run_without_new_files(spark, tmp_path):
    landing_dir = tmp_path / "entrada"
    output = str(tmp_path / "loja")
    landing_dir.mkdir()
    contents = {
        "a.json": document(transacoes=[sale("T1")] * 2),
        "_b.json": document([customer()]),
        "c.json": "",
    }
    for name, content in contents.items():
        (landing_dir / name).write_text(content)
    source = write_tables(
        tmp_path / "in",
        upload_events=[
            upload_event(1, "a.json"),
            upload_event(2, "a.json"),
            upload_event(3, "_b.json", ""),
        ],
    )
    with stopped_at(SilverTable, "merge"):
        landing_recovery_sweep(spark, source, output, str(landing_dir))
    report_df = landing_recovery_sweep(spark, source, output, str(landing_dir))
    assert picked(report_df, *report_df.columns) == [
        ("_b.json", "varredura", "sucesso", 1, 1),
        ("a.json", "evento", "sucesso", 2, 1),
        ("c.json", "varredura", "erro", 0, 0),
    ]


def test_sweep_matches_full_run_and_attributes_each_silver_row_to_one_file(
    spark, awkward_dir, tmp_path
):
    def normalize_value(column: str, value):
        if not isinstance(value, str) or column.startswith("id_"):
            return value
        return {"email": str.lower, "estado": str.upper}.get(column, str)(
            value.strip(WHITE_SPACE)
        )

    def run_spec(name: str) -> list[dict]:
        return collect_records(run_sql(get_spec_sql(name), awkward_dir))

    silver_counts_by_file = Counter()
    for entity, versions_spec in zip(
        ENTITIES, ("customer_versions", "product_versions", "transaction_versions")
    ):
        columns = entity.bronze_schema.names
        candidates = run_spec(versions_spec) + sorted(
            run_spec(f"ingest_{entity.name}"), key=lambda row: row["arquivo"]
        )
        first_source = {
            tuple(normalize_value(column, row[column]) for column in columns): row.get(
                "arquivo"
            )
            for row in candidates[::-1]
        }
        latest_by_key = {
            row[entity.key]: row
            for row in sorted(
                run_spec(f"landed_{versions_spec}"), key=lambda row: row["carregado_em"]
            )
        }
        silver_counts_by_file.update(
            first_source[tuple(row[column] for column in columns)]
            for row in latest_by_key.values()
        )

    report_df = landing_recovery_sweep(spark, awkward_dir, str(tmp_path))
    expected = [
        (
            row["arquivo"],
            row["status"],
            row["linhas_carregadas"],
            silver_counts_by_file[row["arquivo"]],
        )
        for row in run_spec("bronze_ingest")
    ]
    assert picked(
        report_df, "arquivo", "status", "linhas_bronze", "linhas_silver"
    ) == sorted(expected, key=str)
    assert_same_rows(
        Lakehouse(spark, str(tmp_path)).report(),
        run_sql(get_spec_sql("landed_layer_totals"), awkward_dir),
    )
