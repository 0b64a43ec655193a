"""Test that the models recover known patterns from small synthetic datasets containing dirty records."""

from __future__ import annotations

from datetime import timedelta

import pytest

from lastro.analytics.network import product_communities
from lastro.models.buyers import churn_prediction, customer_value_forecast
from lastro.models.cancellations import cancellation_risk
from lastro.models.costs import missing_cost_estimate
from lastro.models.recommendations import product_recommendations
from lastro.models.segments import customer_clusters
from tests.shop import at, customer, product, collect_records, sale, write_tables

LATER = at("2025-08-01")


def add_dirty_records(sales: list[dict]) -> list[dict]:
    """Return the sales plus duplicates, newer invalid versions and null-ID rows, none of which should affect results."""
    invalid_rows = [
        row | {"valor_total": 0.0, "carregado_em": LATER} for row in sales[::3]
    ]
    return (
        sales
        + sales[::2]
        + invalid_rows
        + [row | {"id_transacao": None} for row in sales[::5]]
    )


def make_weekly_sales(buyer: str, weeks: range, **fields) -> list[dict]:
    """Build one sale per week, with week 0 on 2024-07-01 and week 52 on 2025-06-30."""
    timestamps = {
        week: at("2024-07-01 12:00") + timedelta(weeks=week) for week in weeks
    }
    return [
        sale(f"{buyer}.{week}", id_cliente=buyer, data_transacao=ts, **fields)
        for week, ts in timestamps.items()
    ]


def collect_as_map(df, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in collect_records(df)}


def test_predicts_low_churn_and_stable_spend_for_regular_buyers(spark, tmp_path):
    regular_buyers = {f"regular{n}": 10.0 * (n + 1) for n in range(15)} | {"": 5.0}
    sales = [
        row
        for buyer, price in regular_buyers.items()
        for row in make_weekly_sales(buyer, range(53), price=price)
    ]
    sales += [
        row for n in range(15) for row in make_weekly_sales(f"gone{n}", range(n, n + 3))
    ]
    data_dir = write_tables(tmp_path, bronze_transacoes=add_dirty_records(sales))

    churn_probs = collect_as_map(
        churn_prediction(spark, data_dir), "id_cliente", "probabilidade"
    )
    assert len(churn_probs) == 31
    assert all(
        prob < 0.2 if buyer in regular_buyers else prob > 0.8
        for buyer, prob in churn_probs.items()
    )

    forecasts = collect_as_map(
        customer_value_forecast(spark, data_dir), "id_cliente", "valor_previsto"
    )
    for buyer, forecast in forecasts.items():
        assert forecast == pytest.approx(
            13 * regular_buyers.get(buyer, 0), rel=0.1, abs=6
        )


def test_five_buyer_profiles_map_to_five_segments(spark, tmp_path):
    profiles = [
        (range(1), 5),
        (range(52, 53), 5),
        (range(52, 53), 9000),
        (range(22, 53), 300),
        (range(20), 1),
    ]
    buyers = {
        f"{i}-{n}": (weeks, price + n / 20)
        for i, (weeks, price) in enumerate(profiles)
        for n in range(6)
    }
    sales = [
        row
        for buyer, (weeks, price) in buyers.items()
        for row in make_weekly_sales(buyer, weeks, price=price)
    ]
    customers = [*map(customer, buyers), customer("never bought"), customer(None)]
    data_dir = write_tables(
        tmp_path, bronze_clientes=customers, bronze_transacoes=add_dirty_records(sales)
    )

    clusters = collect_as_map(customer_clusters(spark, data_dir), "id_cliente", "grupo")
    assert set(clusters) == set(buyers)
    assert (
        len({(buyer[0], cluster) for buyer, cluster in clusters.items()})
        == len(set(clusters.values()))
        == 5
    )


def test_identical_buyers_share_one_segment(spark, tmp_path):
    sales = [sale(buyer, id_cliente=buyer) for buyer in "abc"]
    data_dir = write_tables(
        tmp_path, bronze_clientes=[*map(customer, "abc")], bronze_transacoes=sales
    )
    assert collect_as_map(
        customer_clusters(spark, data_dir), "id_cliente", "grupo"
    ) == dict.fromkeys("abc", 0)


def test_unseen_payment_method_scores_between_high_and_low_risk_methods(
    spark, tmp_path
):
    def make_history(method: str | None, cancellations_per_ten: int) -> list[dict]:
        rows = [
            row
            for n in range(6)
            for row in make_weekly_sales(
                f"{method}{n}", range(30), metodo_pagamento=method
            )
        ]
        return [
            row | {"status": "cancelled"} if n % 10 < cancellations_per_ten else row
            for n, row in enumerate(rows)
        ]

    methods = [None, "nova", "pix"]
    pending = [
        sale(str(method), status="pending", metodo_pagamento=method, id_cliente="new")
        for method in methods
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_transacoes=add_dirty_records(
            make_history(None, 7) + make_history("pix", 1) + pending
        ),
    )
    risks = collect_as_map(
        cancellation_risk(spark, data_dir), "id_transacao", "probabilidade"
    )
    assert sorted(risks, key=risks.get, reverse=True) == list(map(str, methods))


def test_missing_cost_is_imputed_from_category_despite_outliers(spark, tmp_path):
    ratios = {"Viagem": 0.3, "": 0.8}
    catalog = [
        product(f"{name}{n}", categoria=name, custo=10 * ratios[name])
        for name in ratios
        for n in range(40)
    ]
    catalog += [
        product("free", custo=0.0),
        product("dear", custo=1e6),
        product("void", custo=float("nan")),
    ]
    catalog += [
        product(f"?{name}", categoria=name, preco=100.0, fornecedor="Nova")
        for name in ratios
    ]
    estimates = missing_cost_estimate(
        spark, write_tables(tmp_path, bronze_produtos=catalog * 2)
    )
    costs = collect_as_map(estimates, "id_produto", "custo_estimado")
    assert [costs[f"?{name}"] for name in ratios] == pytest.approx([30, 80], abs=1)


@pytest.fixture
def two_shelves(tmp_path) -> str:
    """Write two product groups where each buyer purchases all but one product in a group. Product a5 is miscategorized."""
    catalog = [
        product(f"{group}{n}", categoria=group) for group in "ab" for n in range(6)
    ]
    catalog.append(product("a5", categoria="b", carregado_em=LATER))
    purchases = [
        (group, buyer, n)
        for group in "ab"
        for buyer in range(12)
        for n in range(6)
        if n != buyer % 6
    ]
    sales = [
        sale(f"{g}{buyer}.{n}", id_cliente=f"{g}{buyer}", id_produto=f"{g}{n}")
        for g, buyer, n in purchases
    ]
    return write_tables(
        tmp_path, bronze_produtos=catalog, bronze_transacoes=add_dirty_records(sales)
    )


def test_top_recommendation_is_unpurchased_product_in_group(spark, two_shelves):
    top_products = collect_as_map(
        product_recommendations(spark, two_shelves).filter("posicao = 1"),
        "id_cliente",
        "id_produto",
    )
    assert top_products == {
        f"{group}{buyer}": f"{group}{buyer % 6}"
        for group in "ab"
        for buyer in range(12)
    }


def test_recommendation_task_count_scales_with_candidate_count(
    spark, small_dir, setting, monkeypatch, tmp_path
):
    monkeypatch.setattr("lastro.session._NARROW_ROWS_PER_TASK", 500)
    setting("spark.sql.shuffle.partitions", 1)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    original_conf = spark.conf.getAll
    product_recommendations(spark, small_dir, str(tmp_path))
    assert len(list(tmp_path.glob("recomendacoes/*.parquet"))) >= 3
    assert spark.conf.getAll == original_conf


def test_communities_flag_miscategorized_product(spark, two_shelves):
    members = product_communities(spark, two_shelves).toArrow()
    assert all(
        label == f"{key[0]}0"
        for key, label in collect_as_map(members, "id_produto", "comunidade").items()
    )
    assert [
        key
        for key, flagged in collect_as_map(
            members, "id_produto", "fora_da_categoria"
        ).items()
        if flagged
    ] == ["a5"]
