"""Tests for gold views (against hand-computed values), view publishing, materialized summaries and the export."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from lastro.bronze.store import RejectedFilesError
from lastro.gold.export import sales_fact_export
from lastro.gold.summaries import CustomerValue, DailySales
from lastro.gold.views import VIEWS, status_inventario, valor_vida_cliente
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import ENTITIES, TRANSACOES
from lastro.silver.store import SilverTable
from tests.shop import (
    at,
    customer,
    document,
    create_df,
    landing_file,
    product,
    collect_records,
    sale,
    write_tables,
)
from tests.stops import stopped_at

SAMPLE_DOCUMENT = document(
    [customer("C1"), customer("C2", data_cadastro=date(2024, 3, 9)), customer("C3")],
    [
        product("P1", preco=80.0, custo=60.0, subcategoria="Malas"),
        product("P2", quantidade_estoque=0),
    ],
    [
        sale("T1", 1, 80.0, data_transacao=at("2024-04-01 23:30")),
        sale("T2", 3, 70.0, data_transacao=at("2024-04-02 00:00")),
        sale(
            "T3",
            1,
            5.0,
            id_cliente="C2",
            id_produto="P9",
            data_transacao=at("2024-04-02 09:15"),
        ),
        sale("T4", 1, 10.0, id_cliente="C3", id_produto="P2", status="pending"),
    ],
)


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in collect_records(df.select(*columns or "*"))
    )


def test_pipeline_resumes_after_interruption_and_populates_all_views(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path / "loja d'água"), "amostra_")
    files_df = create_df(
        spark, "landing_files", [landing_file("amostra.json", SAMPLE_DOCUMENT)]
    )
    with stopped_at(SilverTable, "refresh"):
        lakehouse.run(files_df)
    assert not spark.catalog.databaseExists("amostra_analytics")
    lakehouse.run(files_df, as_of=date(2024, 4, 8))

    read_view = lakehouse.gold.read
    assert lakehouse.bronze.table(TRANSACOES).read().count() == 4
    customers_df = read_view("resumo_clientes")
    products_df = read_view("performance_produtos")
    assert collect_sorted_tuples(
        customers_df,
        "id_cliente",
        "total_transacoes",
        "valor_total_gasto",
        "ultima_transacao",
    ) == [
        ("C1", 2, 290.0, at("2024-04-02")),
        ("C2", 1, 5.0, at("2024-04-02 09:15")),
        ("C3", 0, 0.0, None),
    ]
    assert collect_sorted_tuples(
        products_df,
        "id_produto",
        "margem_lucro",
        "receita_total",
        "preco_medio_vendido",
    ) == [
        ("P1", 0.25, 290.0, 75.0),
        ("P2", None, 0.0, None),
    ]
    assert collect_sorted_tuples(read_view("vendas_por_categoria")) == [
        ("Viagem", "Malas", 2, 4, 290.0, 145.0, 1)
    ]
    assert collect_sorted_tuples(read_view("vendas_diarias")) == [
        (date(2024, 4, 1), 1, 1, 80.0, 1, 80.0),
        (date(2024, 4, 2), 2, 2, 215.0, 4, 107.5),
    ]
    assert collect_sorted_tuples(
        read_view("valor_vida_cliente"),
        "id_cliente",
        "dias_desde_cadastro",
        "dias_desde_ultima_compra",
    ) == [
        ("C1", 84, 6),
        ("C2", 30, 6),
        ("C3", 84, None),
    ]
    assert collect_sorted_tuples(
        read_view("status_inventario"), "status_estoque", "vendido_ultimos_30_dias"
    ) == [
        ("Esgotado", 0),
        ("Estoque Médio", 4),
    ]


def test_label_thresholds_and_thirty_day_window_boundaries(spark, tmp_path):
    segments = {0: "Sem Compras", 1: "Baixo Valor", 5: "Baixo Valor"}
    segments |= {6: "Valor Médio", 10: "Valor Médio", 11: "Alto Valor"}
    stock_levels = {
        1: "Estoque Baixo",
        10: "Estoque Baixo",
        11: "Estoque Médio",
        50: "Estoque Médio",
        51: "Bem Estoqueado",
    }
    sale_dates_by_units = {
        1: "2025-05-30 23:59:59.999999",
        2: "2025-05-31",
        4: "2025-12-01",
    }
    data_dir = write_tables(
        tmp_path,
        bronze_clientes=[customer(f"C{count}") for count in segments],
        bronze_produtos=[
            product(f"S{units}", quantidade_estoque=units) for units in stock_levels
        ],
        bronze_transacoes=[
            sale(f"T{count}.{n}", id_cliente=f"C{count}")
            for count in segments
            for n in range(count)
        ]
        + [
            sale(day, units, id_cliente="?", id_produto="S1", data_transacao=at(day))
            for units, day in sale_dates_by_units.items()
        ],
    )
    inventory_df = status_inventario(spark, data_dir)
    assert (
        dict(
            collect_sorted_tuples(
                valor_vida_cliente(spark, data_dir),
                "numero_transacoes",
                "segmento_valor_cliente",
            )
        )
        == segments
    )
    assert (
        dict(
            collect_sorted_tuples(inventory_df, "quantidade_estoque", "status_estoque")
        )
        == stock_levels
    )
    assert (
        dict(
            collect_sorted_tuples(inventory_df, "id_produto", "vendido_ultimos_30_dias")
        )["S1"]
        == 2 + 4
    )


def test_views_reflect_silver_changes_and_current_date_without_republishing(
    spark, tmp_path
):
    lakehouse = Lakehouse(spark, str(tmp_path), "ao_vivo_")
    lakehouse.rebuild()
    assert collect_sorted_tuples(lakehouse.gold.control_totals()) == sorted(
        (name, 0, 0.0) for name in VIEWS
    )

    signup_date = datetime.now(timezone.utc).date()
    for entity, row in zip(
        ENTITIES, (customer(data_cadastro=signup_date), product(), sale())
    ):
        lakehouse.silver(entity).refresh(
            create_df(spark, f"bronze_{entity.name}", [row])
        )
    ((lifetime_value, days_since_signup),) = collect_sorted_tuples(
        lakehouse.gold.read("valor_vida_cliente"), "valor_vida", "dias_desde_cadastro"
    )
    assert (
        lifetime_value == 10.0
        and 0
        <= days_since_signup
        <= (datetime.now(timezone.utc).date() - signup_date).days
    )

    updated_sale = sale(units=3, carregado_em=at("2025-02-01"))
    lakehouse.silver(TRANSACOES).merge(
        create_df(spark, "bronze_transacoes", [updated_sale])
    )
    assert collect_sorted_tuples(
        lakehouse.gold.read("valor_vida_cliente"), "numero_transacoes", "valor_vida"
    ) == [(1, 30.0)]


def test_failed_ingest_skips_downstream_stages(spark, tmp_path):
    with pytest.raises(RejectedFilesError):
        Lakehouse(spark, str(tmp_path)).run(
            create_df(spark, "landing_files", [landing_file("a.json", "")]), strict=True
        )
    assert not (tmp_path / "silver").exists()


def test_daily_sales_recomputes_only_affected_days(spark, tmp_path):
    daily_sales = DailySales(
        SilverTable(spark, str(tmp_path), TRANSACOES), str(tmp_path)
    )
    initial_sales = [
        sale("kept", data_transacao=at("2023-05-05")),
        sale("moved"),
        sale("gone", data_transacao=at("2024-01-09")),
    ]
    daily_sales.absorb(create_df(spark, "bronze_transacoes", initial_sales))
    unaffected_files = set(tmp_path.glob("*/*=2023-*/*.parquet"))

    later_load = {"carregado_em": at("2025-06-01")}
    corrections = [
        initial_sales[1] | later_load | {"data_transacao": at("2025-02-02")},
        initial_sales[2] | later_load | {"status": "cancelled"},
    ]
    daily_sales.absorb(create_df(spark, "bronze_transacoes", corrections))
    assert collect_sorted_tuples(
        daily_sales.read(), "data_venda", "total_transacoes"
    ) == [(date(2023, 5, 5), 1), (date(2025, 2, 2), 1)]
    assert len(unaffected_files) == 2 and unaffected_files == set(
        tmp_path.glob("*/*=2023-*/*.parquet")
    )


def test_customer_is_removed_when_their_only_sale_is_reassigned(spark, tmp_path):
    customer_value = CustomerValue(
        SilverTable(spark, str(tmp_path), TRANSACOES), str(tmp_path)
    )
    for row in (sale(), sale(id_cliente="C2", carregado_em=at("2025-06-01"))):
        customer_value.absorb(create_df(spark, "bronze_transacoes", [row]))
    assert collect_sorted_tuples(customer_value.read(), "id_cliente", "valor_vida") == [
        ("C2", 10.0)
    ]


def test_customer_value_rereads_silver_only_when_latest_sale_is_retracted(
    spark, tmp_path, monkeypatch
):
    def merge_and_collect(*rows: dict) -> list[tuple]:
        customer_value.absorb(create_df(spark, "bronze_transacoes", list(rows)))
        return collect_sorted_tuples(
            customer_value.read(), "numero_transacoes", "valor_vida", "ultima_compra"
        )

    customer_value = CustomerValue(
        SilverTable(spark, str(tmp_path), TRANSACOES), str(tmp_path)
    )
    first, second, third = (
        sale(f"T{month}", month, data_transacao=at(f"2025-0{month}-01"))
        for month in (1, 2, 3)
    )
    cancelled = {"status": "cancelled", "carregado_em": at("2025-06-01")}
    merge_and_collect(first, second)
    with monkeypatch.context() as patch:
        patch.delattr(SilverTable, "read")
        assert merge_and_collect(first | cancelled, third) == [
            (2, 50.0, at("2025-03-01"))
        ]
    assert merge_and_collect(third | cancelled) == [(1, 20.0, at("2025-02-01"))]


def test_summaries_catch_up_with_merges_and_refreshes_from_other_writers(
    spark, tmp_path
):
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    daily_sales = DailySales(silver, str(tmp_path))
    customer_value = CustomerValue(silver, str(tmp_path))
    daily_sales.absorb(create_df(spark, "bronze_transacoes", [sale("T1")]))
    customer_value.absorb(
        create_df(
            spark, "bronze_transacoes", [sale("T2", data_transacao=at("2025-03-01"))]
        )
    )
    daily_sales.absorb(create_df(spark, "bronze_transacoes", [sale("T3")]))
    assert collect_sorted_tuples(
        daily_sales.read(), "data_venda", "total_transacoes"
    ) == [(date(2025, 1, 1), 2), (date(2025, 3, 1), 1)]

    silver.refresh(create_df(spark, "bronze_transacoes", [sale(id_cliente="C9")]))
    customer_value.catch_up()
    assert collect_sorted_tuples(customer_value.read(), "id_cliente", "valor_vida") == [
        ("C9", 10.0)
    ]


def test_backfill_overwrites_only_target_month_even_when_empty(spark, tmp_path):
    def write_source(name: str, months: list[int]) -> str:
        rows = [
            sale(f"{name}{month}", data_transacao=at(f"2025-0{month}-01"))
            for month in months
        ]
        return write_tables(tmp_path / name, bronze_transacoes=rows)

    output = str(tmp_path / "export")
    new_source = write_source("new", [1, 2])
    sales_fact_export(spark, write_source("old", [1, 2, 3]), output)
    sales_fact_export(spark, new_source, output, month=date(2025, 2, 14))
    backfilled_df = sales_fact_export(spark, new_source, output, month=date(2025, 3, 1))
    assert collect_sorted_tuples(backfilled_df, "id_transacao") == [
        ("new2",),
        ("old1",),
    ]
    assert collect_sorted_tuples(
        sales_fact_export(spark, new_source, output), "id_transacao"
    ) == [("new1",), ("new2",)]
