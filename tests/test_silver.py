"""Test silver cleaning rules on handwritten rows, and silver table refreshes, merges and failure recovery."""

from __future__ import annotations

import math

import pytest

from lastro.schemas import CLIENTES, ENTITIES, PRODUTOS, TRANSACOES
from lastro.silver.rules import get_current_rows
from lastro.silver.store import DAILY_FOLDERS_SETTING, SilverTable
from lastro.sources import files
from lastro.sources.stores import BatchLog
from lastro.sources.upserts import PENDING_BYTES_SETTING, KeyedTable
from lastro.specs import get_spec_sql
from tests.compare import assert_same_rows, run_sql
from tests.shop import at, customer, create_df, product, collect_records, sale
from tests.stops import stopped_at

LATER = at("2025-03-01")


def bronze(spark, entity, rows):
    return create_df(spark, f"bronze_{entity.name}", rows)


def get_silver_rows_by_key(spark, entity, rows) -> dict[str, dict]:
    return {
        row[entity.key]: row
        for row in collect_records(
            get_current_rows(bronze(spark, entity, rows), entity)
        )
    }


def test_trims_and_normalizes_text_case_but_preserves_ids(spark):
    dirty = customer(
        " C1",
        nome="　Ana  Sá\xa0\r\n",
        email="\tÉVA@X.example ",
        estado=" çp",
        cidade=" ",
        pais="​",
    )
    row = get_silver_rows_by_key(
        spark, CLIENTES, [dirty, customer("C2", email=None)]
    ).popitem()[1]
    cleaned = {
        "id_cliente": " C1",
        "nome": "Ana  Sá",
        "email": "éva@x.example",
        "estado": "ÇP",
        "cidade": "",
    }
    assert row == row | cleaned | {"pais": "​", "telefone": None}


def test_validates_product_price_and_stock_and_computes_margin(spark):
    valid = [
        product("a", custo=12.0),
        product("b", quantidade_estoque=0),
        product("c", preco=29.9, custo=15.0),
    ]
    invalid = [
        product("x", preco=0.0),
        product("y", preco=math.nan),
        product("z", quantidade_estoque=-1),
    ]
    margins = {
        key: row["margem_lucro"]
        for key, row in get_silver_rows_by_key(spark, PRODUTOS, valid + invalid).items()
    }
    assert margins == {"a": -0.2, "b": None, "c": 0.4983}


def test_one_cent_tolerance_is_evaluated_in_double_precision(spark):
    rows = [
        sale("ten", price=10.0, valor_total=10.01),
        sale("twenty", price=20.0, valor_total=20.01),
        sale("half up", price=20.125, valor_total=20.13),
        sale("padded", status=" completed\t"),
        sale("shouted", status="COMPLETED"),
        sale("refunded", status="refunded"),
    ]
    assert set(get_silver_rows_by_key(spark, TRANSACOES, rows)) == {
        "ten",
        "half up",
        "padded",
    }


def test_deduplication_keeps_latest_valid_row_and_breaks_ties_by_code_point_nulls_last(
    spark,
):
    rows = [
        sale("newer", metodo_pagamento="a"),
        sale("newer", metodo_pagamento="b", carregado_em=LATER),
        sale("spoiled", metodo_pagamento="a"),
        sale("spoiled", metodo_pagamento="b", valor_total=0.0, carregado_em=LATER),
        *[
            sale("tied", metodo_pagamento=method)
            for method in (None, "\U0001f600", " Ａ")
        ],
    ]
    methods = {
        key: row["metodo_pagamento"]
        for key, row in get_silver_rows_by_key(spark, TRANSACOES, rows).items()
    }
    assert methods == {"newer": "b", "spoiled": "a", "tied": "Ａ"}


def test_refresh_overwrites_all_partitions(spark, setting, tmp_path):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    silver.refresh(bronze(spark, TRANSACOES, [sale("old")]))
    (old_row,) = collect_records(silver.read())
    silver.refresh(bronze(spark, TRANSACOES, [sale("new", data_transacao=LATER)]))
    (new_row,) = collect_records(silver.read())
    assert (
        new_row["id_transacao"] == "new"
        and new_row["atualizado_em"] > old_row["atualizado_em"]
    )


def test_null_in_required_column_fails_refresh_and_preserves_table(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path), CLIENTES)
    silver.refresh(bronze(spark, CLIENTES, [customer()]))
    with pytest.raises(Exception, match="clientes.data_cadastro is null"):
        silver.refresh(bronze(spark, CLIENTES, [customer(data_cadastro=None)]))
    assert silver.read().count() == 1


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_out_of_order_merges_match_full_refresh(
    spark, awkward_dir, awkward_rows, tmp_path, entity
):
    rows = awkward_rows[f"bronze_{entity.name}"]
    silver = SilverTable(spark, str(tmp_path), entity)
    for batch_index in range(3):
        silver.merge(bronze(spark, entity, rows[batch_index::3]))
    assert_same_rows(
        silver.read().select(entity.silver_columns),
        run_sql(get_spec_sql(f"silver_{entity.name}"), awkward_dir),
    )

    snapshot = silver.read().toArrow()
    change_count = silver.changes().count()
    silver.merge(bronze(spark, entity, rows))
    assert_same_rows(silver.read(), snapshot)
    assert silver.changes().count() == change_count


def test_table_keeps_daily_partitioning_after_config_change(spark, setting, tmp_path):
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    setting(DAILY_FOLDERS_SETTING, "true")
    silver.refresh(bronze(spark, TRANSACOES, [sale("old")]))
    setting(DAILY_FOLDERS_SETTING, "false")
    silver.merge(
        bronze(spark, TRANSACOES, [sale("new", data_transacao=at("2025-01-09"))])
    )
    silver.table.compact()
    assert sorted(folder.name for folder in tmp_path.glob("transacoes/*=*")) == [
        "dia=2025-01-01",
        "dia=2025-01-09",
    ]


MERGE_FAILURE_POINTS = {
    "before the feed": (BatchLog, "write"),
    "before the table": (KeyedTable, "upsert"),
    "while compacting": (BatchLog, "start_over"),
    "at the very end": (
        files,
        "write_note",
        lambda spark, path, text: path.endswith("_changes/note") and not text,
    ),
}


@pytest.mark.parametrize("stop", MERGE_FAILURE_POINTS)
def test_retrying_interrupted_merge_records_each_change_exactly_once(
    spark, setting, tmp_path, stop
):
    setting(PENDING_BYTES_SETTING, 0)
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    silver.refresh(bronze(spark, TRANSACOES, [sale("moved")]))
    updates_df = bronze(
        spark,
        TRANSACOES,
        [
            sale(key, data_transacao=LATER, carregado_em=LATER)
            for key in ("moved", "new")
        ],
    )
    with stopped_at(*MERGE_FAILURE_POINTS[stop]):
        silver.merge(updates_df)
    silver.merge(updates_df)

    assert_same_rows(silver.read().drop("atualizado_em"), updates_df)
    change_feed = sorted(
        (row["id"], row["acao"], row["campos_alterados"])
        for row in collect_records(silver.changes())
    )
    assert change_feed == [
        ("moved", "atualizado", "data_transacao"),
        ("new", "inserido", None),
    ]


def test_failed_refresh_preserves_table_and_pending_merges(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    silver.refresh(bronze(spark, TRANSACOES, [sale("old")]))
    silver.merge(bronze(spark, TRANSACOES, [sale("merged")]))
    failing_expr = "IF(id_transacao = 'new', raise_error('unreadable'), metodo_pagamento) AS metodo_pagamento"
    with pytest.raises(Exception, match="unreadable"):
        silver.refresh(
            bronze(spark, TRANSACOES, [sale("new")]).selectExpr(
                "* EXCEPT (metodo_pagamento)", failing_expr
            )
        )
    assert sorted(row.id_transacao for row in spark.sql(silver.sql()).collect()) == [
        "merged",
        "old",
    ]

    silver.refresh(bronze(spark, TRANSACOES, [sale("new")]))
    assert [row.id_transacao for row in spark.sql(silver.sql()).collect()] == ["new"]
    assert silver.changes().isEmpty()


def test_partially_committed_refresh_is_not_treated_as_existing_table(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    silver.refresh(
        bronze(spark, TRANSACOES, [sale("old", data_transacao=at("2024-05-05"))])
    )
    replacement_df = bronze(
        spark, TRANSACOES, [sale("january"), sale("march", data_transacao=LATER)]
    )
    with stopped_at(files, "move", after=True):
        silver.refresh(replacement_df)
    assert not silver.exists()

    silver.refresh(replacement_df)
    assert_same_rows(silver.read().drop("atualizado_em"), replacement_df)
    assert not list(tmp_path.glob("_staging/**/*.parquet"))
