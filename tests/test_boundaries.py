"""Boundary tests for report business rules on small inputs. All expected rows were calculated by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from lastro.analytics import baskets, customers, inventory, payments, products, sales
from lastro.quality import landing as uploads
from lastro.quality import monitoring, reconciliation, rejects
from tests.shop import (
    at,
    customer,
    landing_file,
    upload_event,
    product,
    collect_records,
    sale,
    write_tables,
)

JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))
TICK = timedelta(microseconds=1)


def day(number: int):
    """Return midnight UTC on the given day, where day 1 is 2025-01-01. Values above 31 roll into later months."""
    return at("2025-01-01") + timedelta(days=number - 1)


def make_sales(
    *timestamps, units: int = 1, price: float = 10.0, **fields
) -> list[dict]:
    """Build one sale per timestamp, each with a unique ID."""
    return [
        sale(
            f"{index} {timestamp} {units} {price} {fields}",
            units,
            price,
            data_transacao=timestamp,
            **fields,
        )
        for index, timestamp in enumerate(timestamps)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a job on the given rows and returns the selected columns as sorted tuples."""

    def run_report(
        job, columns: str, clientes=(), produtos=(), transacoes=(), **tables
    ) -> list[tuple]:
        bronze_tables = {
            "bronze_clientes": clientes,
            "bronze_produtos": produtos,
            "bronze_transacoes": transacoes,
        }
        result_df = job(
            spark,
            write_tables(
                tmp_path,
                **{name: list(rows) for name, rows in bronze_tables.items()},
                **tables,
            ),
        )
        rows = [
            tuple(row[name] for name in columns.split())
            for row in collect_records(result_df)
        ]
        rounded_rows = [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]
        return sorted(
            rounded_rows, key=lambda row: [(value is None, value) for value in row]
        )

    return run_report


def test_load_exactly_at_month_close_is_a_restatement(report):
    rows = [
        sale("in time", carregado_em=day(32) - TICK),
        sale("late", 5, carregado_em=day(32)),
    ]
    rows += [
        sale("undone", 2),
        sale("undone", 2, status="cancelled", carregado_em=day(32)),
    ]
    columns = "mes vendas_fechamento receita_fechamento vendas_atuais receita_atual entraram sairam"
    assert report(reconciliation.month_close_restatement, columns, transacoes=rows) == [
        (JAN, 2, 30.0, 2, 60.0, 1, 1)
    ]


def test_upload_reconciliation_deduplicates_events_and_links_copies_to_first_upload(
    report,
):
    files = [
        landing_file("b", "same"),
        landing_file("c", "same"),
        landing_file("a", "same", "2025-07-02"),
        landing_file("d", None),
    ]
    events = [
        upload_event(1, "a"),
        upload_event(1, "a"),
        upload_event(2, "b"),
        upload_event(3, "b"),
        upload_event(4, "c", ""),
        upload_event(5, "e"),
    ]
    columns = "arquivo eventos entregas situacao copia_de"
    assert report(
        uploads.upload_reconciliation,
        columns,
        landing_files=files,
        upload_events=events,
    ) == [
        ("a", 1, 2, "ok", "b"),
        ("b", 2, 2, "varios_eventos", None),
        ("c", 0, 0, "sem_evento", "b"),
        ("d", 0, 0, "sem_evento", None),
        ("e", 1, 1, "sem_arquivo", None),
    ]


def test_silver_version_is_stale_only_if_rejected_row_is_strictly_newer(report):
    rows = [
        sale("A"),
        sale("A", status="refunded"),
        sale("B"),
        sale("B", quantidade=None, carregado_em=day(2) + TICK),
    ]
    assert report(
        rejects.transacoes_quarantine,
        "id_transacao motivos versao_silver",
        transacoes=[*rows, sale(None)],
    ) == [
        ("A", "status", "atual"),
        ("B", "quantidade,consistencia", "anterior"),
        (None, "id_transacao", "nenhuma"),
    ]


def test_dedupe_audit_flags_tie_only_for_conflict_in_latest_load(report):
    rows = [
        sale("padded"),
        sale("padded", status=" completed"),
        sale("tied"),
        sale("tied", 2),
        sale("single"),
        sale("single", 0),
    ]
    rows += [
        sale("settled"),
        sale("settled", 2),
        sale("settled", 2, carregado_em=day(9)),
    ]
    assert report(
        rejects.dedupe_audit, "id linhas cargas conteudos empate", transacoes=rows
    ) == [
        ("padded", 2, 1, 1, False),
        ("settled", 3, 2, 2, False),
        ("tied", 2, 1, 2, True),
    ]


def test_orphan_references_are_counted_per_dimension_as_rejected_or_unknown(report):
    rows = [sale("T1", id_produto="p1"), sale("T2", status="pending")]
    columns = "dimensao id transacoes receita causa"
    assert report(
        reconciliation.orphan_references,
        columns,
        [customer(nome=None)],
        [product()],
        rows,
    ) == [
        ("clientes", "C1", 2, 10.0, "rejeitado"),
        ("produtos", "p1", 1, 10.0, "desconhecido"),
    ]


def test_revenue_reconciliation_classifies_each_bronze_row_once(report):
    rows = [
        sale("A"),
        sale("A"),
        sale("B", 2, status="pending", id_produto="?"),
        sale("C", 3, status="cancelled"),
    ]
    rows += [sale("D", 4, id_produto="?"), sale("E", valor_total=float("inf"))]
    assert report(
        reconciliation.revenue_reconciliation,
        "destino linhas valor",
        [],
        [product()],
        rows,
    ) == [
        ("cancelada", 1, 30.0),
        ("duplicada", 1, 10.0),
        ("pendente", 1, 20.0),
        ("rejeitada", 1, 0.0),
        ("sem_produto", 1, 40.0),
        ("vendida", 1, 10.0),
    ]


def test_no_alert_at_exactly_twenty_percent_rejected_or_twice_baseline_volume(report):
    counts_by_day = {1: (4, 1), 3: (1, 1), 8: (2, 0), 9: (2, 0)}
    rows = [
        sale(units=units, data_transacao=day(2), carregado_em=day(number))
        for number, (valid_count, invalid_count) in counts_by_day.items()
        for units in [1] * valid_count + [0] * invalid_count
    ]
    daily_health = report(
        monitoring.load_health_daily,
        "data_carga atrasadas futuras linhas_7_dias alerta",
        transacoes=rows,
    )
    assert [row[1:] for row in daily_health] == [
        (0, 5, None, "ok"),
        (0, 0, None, "sem_carga"),
        (0, 0, None, "rejeicao_alta"),
        *[(0, 0, None, "sem_carga")] * 4,
        (2, 0, 7, "ok"),
        (2, 0, 4, "pico"),
    ]


def test_load_delay_share_is_null_until_threshold_has_elapsed_for_whole_month(report):
    rows = [
        sale("on the dot"),
        sale("just over", carregado_em=day(2) + TICK),
        sale("ahead", data_transacao=day(9)),
    ]
    rows.append(sale("latest", data_transacao=day(35), carregado_em=day(35)))
    columns = "mes transacoes futuras ate_1_dia ate_3_dias ate_7_dias horas_maxima"
    assert report(monitoring.load_delay_profile, columns, transacoes=rows) == [
        (JAN, 2, 1, 0.5, 1.0, None, 24.0),
        (FEB, 1, 0, None, None, None, 0.0),
    ]


def test_sale_is_outdated_only_if_rejected_row_is_loaded_later(report):
    rows = [
        sale("A", 3),
        sale("A", status="refunded", carregado_em=day(3)),
        sale("B"),
        sale("B", status="refunded"),
    ]
    columns = "mes status_posterior vendas receita"
    assert report(reconciliation.outdated_sales, columns, transacoes=rows) == [
        (JAN, "refunded", 1, 30.0)
    ]


def test_sales_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_customers(
    report,
):
    rows = [sale("T1"), sale("T2", 2, id_produto="?")]
    cube = report(
        sales.sales_cube,
        "nivel categoria estado receita clientes_unicos",
        [customer(estado="")],
        [product()],
        rows,
    )
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (4, 6, 7)] == [
        (4, "Viagem", "", 10.0, 1),
        (4, None, "", 20.0, 1),
        (6, None, "", 30.0, 1),
        (7, None, None, 30.0, 1),
    ]


def test_sales_trend_fills_missing_days_and_resets_year_to_date_total(report):
    rows = make_sales(day(1), day(366) - TICK, day(366), price=210.0)
    series = report(
        sales.daily_sales_trend,
        "data_venda media_7_dias media_30_dias acumulado_ano receita_364_dias_antes",
        transacoes=rows,
    )
    assert [series[number - 1][1:] for number in (6, 7, 8, 30, 364, 365, 366)] == [
        (None, None, 210.0, None),
        (30.0, None, 210.0, None),
        (0.0, None, 210.0, None),
        (0.0, 7.0, 210.0, None),
        (0.0, 0.0, 210.0, None),
        (30.0, 7.0, 420.0, 210.0),
        (60.0, 14.0, 210.0, 0.0),
    ]


def test_growth_is_null_when_comparison_month_is_missing(report):
    rows = (
        make_sales(at("2024-03-31 23:59:59"))
        + make_sales(day(1), units=2)
        + make_sales(day(60), units=3)
        + make_sales(day(91), units=6)
    )
    rows += make_sales(day(91), units=2, id_produto="P2")
    columns = "mes participacao razao_mes_anterior razao_ano_anterior"
    assert report(
        sales.monthly_category_growth,
        columns,
        [],
        [product(), product("P2", categoria="viagem")],
        rows,
    ) == [
        (date(2024, 3, 1), 1.0, None, None),
        (JAN, 1.0, None, None),
        (MAR, 1.0, None, 3.0),
        (APR, 0.25, None, None),
        (APR, 0.75, 2.0, None),
    ]


def test_top_products_rank_by_rounded_revenue_and_break_ties_by_id(report):
    prices = dict.fromkeys("ABCDEFGHI", 10.0) | {"a": 10.004, "z": 10.006}
    rows = [
        sale(key, price=price, valor_total=price, id_produto=key)
        for key, price in prices.items()
    ]
    top_products = report(
        products.top_products_per_category,
        "posicao id_produto",
        [],
        map(product, prices),
        rows,
    )
    assert top_products == list(enumerate("zABCDEFGHI", 1))


@pytest.mark.parametrize(
    "revenues, classes", [((80.0, 15.0, 5.0), "ABCC"), ((79.99, 15.0, 5.01), "AABC")]
)
def test_product_crossing_abc_threshold_keeps_higher_class(report, revenues, classes):
    rows = [
        sale(key, price=revenue, id_produto=key)
        for key, revenue in zip("xyz", revenues)
    ]
    assert report(
        products.product_abc_classes, "posicao classe", [], map(product, "wxyz"), rows
    ) == list(enumerate(classes, 1))


def test_gross_profit_uses_inclusive_as_of_join_without_forward_filling_cost(report):
    versions = [
        product(custo=4.0, carregado_em=day(2)),
        product(preco=12.0, carregado_em=day(5)),
    ]
    columns = (
        "categoria vendas valor_de_tabela vendas_sem_custo custo_total lucro_bruto"
    )
    assert report(
        sales.gross_profit_at_sale_time,
        columns,
        [],
        versions,
        make_sales(day(2) - TICK, day(5) - TICK, day(5)),
    ) == [
        ("Viagem", 2, 22.0, 1, 4.0, 6.0),
        (None, 1, 0.0, 1, 0.0, 0.0),
    ]


def test_sales_are_attributed_to_loyalty_level_at_sale_time(report):
    customer_versions = [
        customer(segmento_cliente=level, carregado_em=day(number))
        for number, level in ((2, "Prata"), (5, "Ouro"))
    ]
    rows = make_sales(day(1), day(5) - TICK, day(5), day(6))
    assert report(
        sales.loyalty_level_sales,
        "segmento_cliente vendas clientes_unicos",
        customer_versions,
        [],
        rows,
    ) == [
        ("Ouro", 2, 1),
        ("Prata", 1, 1),
        (None, 1, 1),
    ]


def test_supplier_stock_is_counted_once_regardless_of_sales_count(report):
    catalog = [
        product(custo=2.0),
        product("P2", quantidade_estoque=0),
        product("P3", fornecedor=" "),
    ]
    rows = (
        make_sales(day(1), day(2))
        + make_sales(day(1), id_produto="P2")
        + make_sales(day(1), status="cancelled")
        + make_sales(day(1), status="pending")
    )
    columns = "fornecedor produtos esgotados valor_estoque vendas clientes_unicos taxa_cancelamento"
    assert report(products.supplier_scorecard, columns, [], catalog, rows) == [
        ("", 1, 0, 0.0, 0, 0, None),
        (None, 2, 1, 40.0, 3, 1, 0.25),
    ]


def test_stock_cover_window_is_exactly_ninety_days(report):
    window_start = at("2025-04-02")
    window_end = at("2025-07-01")
    rows = make_sales(window_start - TICK, window_end, units=99) + make_sales(
        *[window_start + timedelta(n) for n in range(8)], window_end - TICK, units=10
    )
    columns = "vendido demanda_media demanda_desvio dias_cobertura repor parado"
    assert report(
        inventory.stock_cover, columns, [], [product(), product("P2")], rows
    ) == [
        (0, 0.0, 0.0, None, 0, True),
        (90, 1.0, 3.0, 20.0, 10, False),
    ]


def test_stockout_period_has_inclusive_start_and_ignores_invalid_snapshots(report):
    stock_by_day = {31: 0, 32: -1, 33: 0, 34: 5, 70: 0}
    snapshots = [
        product(quantidade_estoque=stock, carregado_em=day(number))
        for number, stock in stock_by_day.items()
    ]
    rows = make_sales(day(1) - TICK, day(1), day(31), day(34) - TICK, day(34), day(500))
    assert report(
        inventory.stockout_periods,
        "inicio fim cargas vendido_antes vendido_durante",
        [],
        snapshots,
        rows,
    ) == [
        (day(31), day(34), 2, 1, 2),
        (day(70), None, 1, 0, 1),
    ]


def test_stock_movements_balance_between_consecutive_snapshots(report):
    snapshots = [
        product(quantidade_estoque=stock, carregado_em=day(number))
        for number, stock in ((1, 10), (5, 6), (9, 20))
    ]
    columns = "estoque_inicial entradas vendido perdas estoque_final"
    assert report(
        inventory.stock_movements,
        columns,
        [],
        snapshots,
        make_sales(day(1), day(5), day(9)),
    ) == [(10, 15, 2, 3, 20)]


def test_elasticity_uses_only_within_product_price_variation(report):
    sales_by_product = {
        "P1": [(4, 10.0), (1, 20.0)],
        "P2": [(8, 500.0), (2, 1000.0)],
        "P3": [(1, 7.0), (50, 7.0)],
    }
    rows = [
        sale(f"{key}{units}", units, price, id_produto=key)
        for key, pairs in sales_by_product.items()
        for units, price in pairs
    ]
    assert report(
        products.price_elasticity,
        "vendas produtos elasticidade",
        [],
        map(product, sales_by_product),
        rows,
    ) == [(4, 2, -2.0)]


def test_cancellation_rate_excludes_pending_payments(report):
    outcomes = [
        ("pix", "completed"),
        ("pix ", "cancelled"),
        ("pix", "pending"),
        ("", "pending"),
        (None, "cancelled"),
    ]
    rows = [
        sale(str(outcome), metodo_pagamento=outcome[0], status=outcome[1])
        for outcome in outcomes
    ]
    columns = "metodo_pagamento concluidas valor_pendente canceladas taxa_cancelamento"
    assert report(payments.payment_method_outcomes, columns, transacoes=rows) == [
        ("", 0, 10.0, 0, None),
        ("pix", 1, 10.0, 1, 0.5),
        (None, 0, 0.0, 1, 1.0),
    ]


def test_transition_duration_is_measured_from_start_of_previous_status(report):
    rows = [
        sale(key, status="pending", carregado_em=day(number))
        for key in "AB"
        for number in (1, 2)
    ]
    rows += [
        sale("A", carregado_em=day(3)),
        sale("B", carregado_em=day(4)),
        sale("B", status="pending", carregado_em=day(5)),
    ]
    assert report(
        payments.status_transitions,
        "status_de transicoes horas_mediana horas_maxima",
        transacoes=rows,
    ) == [
        ("completed", 1, 24.0, 24.0),
        ("pending", 2, 60.0, 72.0),
    ]


def test_outliers_strictly_exceed_iqr_fence_and_require_at_least_twenty_sales(report):
    prices = [10.0] * 5 + [15.0] * 9 + [20.0] + [30.0] * 3 + [50.0, 50.01]
    rows = [sale(f"A{index}", price=price) for index, price in enumerate(prices)]
    rows += [
        sale(f"B{index}", price=price, id_produto="P2")
        for index, price in enumerate([10.0] * 18 + [999.0])
    ]
    assert report(
        payments.sale_value_outliers, "id_transacao q1 q3 limite", transacoes=rows
    ) == [("A19", 10.0, 20.0, 50.0)]


def test_double_charge_window_is_sixty_seconds_inclusive(report):
    offset_seconds = {"B": 0, "A": 0, "C": 60, "D": 120.000001}
    rows = [
        sale(key, data_transacao=day(1) + timedelta(seconds=offset))
        for key, offset in offset_seconds.items()
    ]
    columns = "id_transacao id_anterior segundos"
    assert report(
        payments.double_charge_suspects,
        columns,
        transacoes=[*rows, rows[3], sale("E", 2, 5.0)],
    ) == [
        ("B", "A", 0.0),
        ("C", "B", 60.0),
    ]


def test_tied_rfm_values_get_equal_scores(report):
    purchase_days = {"A": [1], "B": [1], "C": [2], "D": [1, 3], "E": [1, 1, 200]}
    rows = [
        row
        for key, days in purchase_days.items()
        for row in make_sales(
            *map(day, days), price=10.0 + (key == "B"), id_cliente=key
        )
    ]
    assert report(
        customers.customer_rfm_scores,
        "id_cliente nota_r nota_f nota_v",
        map(customer, "ABCDEF"),
        [],
        rows,
    ) == [
        ("A", 1, 1, 1),
        ("B", 1, 1, 3),
        ("C", 3, 1, 1),
        ("D", 4, 4, 4),
        ("E", 5, 5, 5),
    ]


def test_cohort_retention_includes_non_buyers_and_excludes_out_of_range_sales(report):
    cohort = [customer(key, data_cadastro=date(2025, 4, 30)) for key in ("C1", "C2")]
    rows = make_sales(
        at("2025-04-01") - TICK,
        at("2025-04-01"),
        at("2025-06-02"),
        at("2025-07-01") - TICK,
        at("2025-07-01"),
    )
    assert report(
        customers.cohort_retention,
        "meses tamanho retencao receita_acumulada_por_cliente",
        cohort,
        [],
        rows,
    ) == [
        (0, 2, 0.5, 5.0),
        (1, 2, 0.0, 5.0),
        (2, 2, 0.5, 15.0),
    ]


def test_customers_churn_in_month_without_sales_and_reactivate_on_next_purchase(report):
    rows = make_sales(day(32) - TICK, day(32), day(91)) + make_sales(
        day(32), id_cliente="c1"
    )
    assert report(
        customers.customer_growth_accounting,
        "mes novos retidos reativados perdidos",
        transacoes=rows,
    ) == [
        (JAN, 1, 0, 0, 0),
        (FEB, 1, 1, 0, 0),
        (MAR, 0, 0, 0, 2),
        (APR, 0, 0, 1, 0),
    ]


def test_customer_is_overdue_only_after_twice_median_repurchase_interval(report):
    purchase_days = {
        "on time": (151, 151, 153, 166),
        "overdue": (150, 152, 165),
        "once": (9, 9),
    }
    rows = [
        row
        for key, days in purchase_days.items()
        for row in make_sales(*map(day, days), id_cliente=key)
    ]
    columns = "id_cliente dias_com_compra intervalo_mediano intervalo_maximo atrasado"
    assert report(customers.repurchase_intervals, columns, transacoes=rows) == [
        ("on time", 3, 7.5, 13, False),
        ("overdue", 3, 7.5, 13, True),
    ]


def test_value_segment_changes_on_sixth_and_eleventh_sale(report):
    rows = make_sales(*[day(1)] * 5, *[at("2025-05-01")] * 5, at("2025-07-01") - TICK)
    assert report(
        customers.value_segment_migration,
        "mes segmento_de segmento_para",
        [customer(data_cadastro=APR)],
        [],
        rows,
    ) == [
        (APR, "Baixo Valor", "Baixo Valor"),
        (MAY, "Baixo Valor", "Valor Médio"),
        (JUN, "Valor Médio", "Alto Valor"),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_basket(report):
    start = at("2025-01-01 23:45")
    half_hour = timedelta(minutes=30)
    rows = make_sales(
        start, start, start + 2 * half_hour, start + 3 * half_hour + TICK
    ) + make_sales(start + half_hour, id_produto="P2")
    assert report(
        baskets.checkout_baskets, "inicio fim vendas produtos", transacoes=rows
    ) == [
        (start, start + 2 * half_hour, 4, 2),
        (start + 3 * half_hour + TICK, start + 3 * half_hour + TICK, 1, 1),
    ]
