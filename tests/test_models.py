"""Test that the trained models outperform simple baselines on held-out data, without target leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lastro.analytics.network import product_centrality, product_communities
from lastro.models import (
    buyers,
    cancellations,
    confirmed_fraud,
    costs,
    demand,
    fraud,
    recommendations,
    segments,
)
from lastro.periods import FORECAST_START, QUARTER_END, QUARTER_START
from lastro.silver.frames import Silver
from lastro.specs import get_spec_sql
from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    at,
    columns,
    customer,
    product,
    collect_records,
    sale,
    write_tables,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(get_spec_sql(name), data_dir).to_pandas()


@pytest.fixture(scope="module")
def sales(medium_dir) -> pd.DataFrame:
    return run_reference_query("completed_sales", medium_dir)


@pytest.fixture(scope="module")
def known_sales(sales, medium_dir) -> pd.DataFrame:
    return sales.merge(
        run_reference_query("silver_produtos", medium_dir), on="id_produto"
    )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def spend(
    sales: pd.DataFrame, start_date: date, end_date: date, buyer_ids: pd.Index
) -> pd.Series:
    totals = (
        sales[sales.dia.between(start_date, end_date)]
        .groupby("id_cliente")
        .valor_total.sum()
    )
    return totals.reindex(buyer_ids, fill_value=0)


def test_churn_outperforms_recency_baseline_and_is_calibrated(spark, medium_dir, sales):
    pdf = (
        to_pandas(buyers.churn_prediction(spark, medium_dir))
        .set_index("id_cliente")
        .sort_index()
    )
    last_purchase_dates = (
        sales[sales.dia < QUARTER_START].groupby("id_cliente").dia.max()
    )
    assert pdf.recencia.to_dict() == {
        buyer: (QUARTER_START - day).days for buyer, day in last_purchase_dates.items()
    }
    assert pdf.saiu.equals(spend(sales, QUARTER_START, QUARTER_END, pdf.index) == 0)
    assert pdf.probabilidade.between(0, 1).all()
    assert compute_auc(pdf.probabilidade, pdf.saiu) > compute_auc(
        pdf.recencia, pdf.saiu
    )
    assert pdf.probabilidade.mean() == pytest.approx(pdf.saiu.mean(), abs=0.1)


def test_value_forecast_outperforms_mean_baseline(spark, medium_dir, sales):
    pdf = to_pandas(buyers.customer_value_forecast(spark, medium_dir)).set_index(
        "id_cliente"
    )
    assert sorted(pdf.index) == sorted(set(sales[sales.dia < QUARTER_START].id_cliente))
    assert np.allclose(
        pdf.valor_anterior, spend(sales, date(2025, 1, 1), date(2025, 3, 31), pdf.index)
    )
    assert np.allclose(
        pdf.valor_real, spend(sales, QUARTER_START, QUARTER_END, pdf.index)
    )
    assert np.isfinite(pdf.valor_previsto).all() and (pdf.valor_previsto >= 0).all()
    baseline_mae = (pdf.valor_anterior.mean() - pdf.valor_real).abs().mean()
    assert (pdf.valor_previsto - pdf.valor_real).abs().mean() <= 0.9 * baseline_mae
    assert 0.5 <= pdf.valor_previsto.sum() / pdf.valor_real.sum() <= 2


def test_segment_quality_is_close_to_reference_kmeans(spark, medium_dir, tmp_path):
    pdf = to_pandas(segments.customer_clusters(spark, medium_dir, str(tmp_path)))
    points = np.c_[
        pdf.dias_desde_ultima_compra,
        np.log(pdf.numero_transacoes),
        np.log(pdf.valor_vida),
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_lloyd_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(60):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    squared_distances = compute_squared_distances(pdf.grupo.to_numpy())
    assert set(pdf.grupo) == set(range(5))
    assert (squared_distances.argmin(axis=1) == pdf.grupo).mean() >= 0.9
    assert squared_distances[pdf.index, pdf.grupo].sum() <= 1.1 * min(
        map(compute_lloyd_inertia, range(20))
    )
    assert (
        len(PipelineModel.load(str(tmp_path / "segmentos")).stages[1].clusterCenters())
        == 5
    )


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, medium_dir, known_sales
):
    pdf = to_pandas(recommendations.product_recommendations(spark, medium_dir))
    training = known_sales[known_sales.dia < QUARTER_START]
    owned = training.groupby("id_cliente").id_produto.agg(set)
    popular = (
        training.groupby("id_produto")
        .id_cliente.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    holdout = (
        known_sales[known_sales.dia.between(QUARTER_START, QUARTER_END)]
        .groupby("id_cliente")
        .id_produto.agg(set)
    )
    new = {
        buyer: (holdout.get(buyer, set()) & set(popular)) - items
        for buyer, items in owned.items()
    }

    assert pdf.groupby("id_cliente").posicao.agg(sorted).to_dict() == dict.fromkeys(
        new, list(range(1, 11))
    )
    assert not pdf.duplicated(["id_cliente", "id_produto"]).any()
    for row in pdf.itertuples():
        assert row.id_produto not in owned[row.id_cliente] and row.comprou == (
            row.id_produto in new[row.id_cliente]
        )
    baseline_hits = sum(
        bool(new[b] & set([p for p in popular if p not in owned[b]][:10]))
        for b in new
        if new[b]
    )
    assert pdf[pdf.comprou].id_cliente.nunique() > baseline_hits


def test_recommends_all_candidates_when_fewer_than_ten_exist(spark, tmp_path):
    purchases = {"all": "abc", "one": "a", "other": "c", "lost": "?"}
    data_dir = write_tables(
        tmp_path,
        bronze_produtos=[product(key, categoria=key) for key in "abcd"],
        bronze_transacoes=[
            sale(b + key, id_cliente=b, id_produto=key)
            for b, ids in purchases.items()
            for key in ids
        ],
    )
    pdf = to_pandas(recommendations.product_recommendations(spark, data_dir))
    assert pdf.groupby("id_cliente").id_produto.agg(sorted).to_dict() == {
        "one": ["b", "c"],
        "other": ["a", "b"],
    }


def test_demand_forecast_outperforms_seasonal_naive_baseline(
    spark, medium_dir, known_sales
):
    pdf = to_pandas(demand.demand_forecast(spark, medium_dir))
    units = known_sales.groupby(["categoria", "dia"]).quantidade.sum().to_dict()
    assert (
        len(pdf)
        == 28 * known_sales[known_sales.dia < FORECAST_START].categoria.nunique()
    )
    for row in pdf.itertuples():
        baseline_date = FORECAST_START + timedelta(
            (row.data - FORECAST_START).days % 7 - 7
        )
        assert row.quantidade_real == units.get((row.categoria, row.data), 0)
        assert row.quantidade_base == units.get((row.categoria, baseline_date), 0)
    errors = (
        pdf[["quantidade_prevista", "quantidade_base"]]
        .sub(pdf.quantidade_real, axis=0)
        .abs()
        .sum()
    )
    assert (
        pdf.quantidade_prevista >= 0
    ).all() and errors.quantidade_prevista < errors.quantidade_base


def test_demand_forecast_learns_closed_days_and_ignores_outlier(spark):
    days = [
        day
        for lag in range(1, 100)
        if (day := FORECAST_START - timedelta(lag)).weekday() != 6
    ]
    daily_df = columns(
        spark,
        categoria=["a"] * len(days),
        data=days,
        units=[5000] + [40] * (len(days) - 1),
    )
    for row in collect_records(demand.forecast(daily_df, FORECAST_START)):
        assert row["quantidade_prevista"] == pytest.approx(
            0 if row["data"].weekday() == 6 else 40
        )


def test_demand_forecast_handles_intermittent_demand_and_uses_full_history(spark):
    def forecast_weekly_units(lags: range, **half_lives: float) -> float:
        days = [FORECAST_START - timedelta(lag) for lag in lags]
        daily_df = columns(
            spark, categoria=["a"] * len(days), data=days, units=[2] * len(days)
        )
        return sum(
            row["quantidade_prevista"]
            for row in collect_records(
                demand.forecast(daily_df, FORECAST_START, 7, **half_lives)
            )
        )

    assert forecast_weekly_units(range(3, 700, 5)) == pytest.approx(7 * 2 / 5, rel=0.05)
    assert forecast_weekly_units(range(401, 801), level_half_life=1e9) == pytest.approx(
        7, rel=0.05
    )


def test_value_forecasts_are_reproducible_from_saved_model(spark, small_dir, tmp_path):
    sales = Silver.from_bronze(spark, small_dir).sales
    fitted = buyers.fit_and_forecast_value(sales, QUARTER_START, str(tmp_path)).select(
        "id_cliente", "valor_previsto"
    )
    snapshots = buyers.build_buyer_snapshots(sales, QUARTER_START).where(
        "NOT rehearsal"
    )
    assert_same_rows(
        buyers.predict_customer_value(snapshots, str(tmp_path)).select(fitted.columns),
        fitted,
    )
    out_of_range_df = buyers.predict_customer_value(
        snapshots.withColumn("recencia", F.lit(10**8)), str(tmp_path)
    )
    assert out_of_range_df.where("valor_previsto >= 0").count() == fitted.count()


def test_cancellation_risk_outperforms_payment_method_baseline(spark, medium_dir):
    transactions = run_reference_query("current_transactions", medium_dir).fillna(
        {"metodo_pagamento": "(none)"}
    )
    is_training = (transactions.dia < QUARTER_START) & (
        transactions.status != "pending"
    )
    training = transactions[is_training]
    rates = (training.status == "cancelled").groupby(training.metodo_pagamento).mean()

    pdf = to_pandas(cancellations.cancellation_risk(spark, medium_dir))
    assert sorted(pdf.id_transacao) == sorted(transactions[~is_training].id_transacao)
    assert pdf.probabilidade.between(0, 1).all()
    settled = pdf[pdf.status != "pending"].merge(transactions)
    cancelled = settled.status == "cancelled"
    assert compute_auc(settled.probabilidade, cancelled) > compute_auc(
        settled.metodo_pagamento.map(rates), cancelled
    )
    assert settled.probabilidade.mean() == pytest.approx(cancelled.mean(), abs=0.03)


def test_cost_estimates_outperform_median_cost_ratio_baseline(spark, medium_dir):
    pdf = to_pandas(costs.missing_cost_estimate(spark, medium_dir))
    assert (pdf.custo_estimado >= 0).all()
    assert np.allclose(pdf.margem_estimada, 1 - pdf.custo_estimado / pdf.preco)
    ratios = pdf.custo / pdf.preco
    assert (pdf.custo_estimado / pdf.preco - ratios).abs().mean() <= 0.8 * (
        ratios - ratios.median()
    ).abs().mean()


def test_single_known_cost_is_used_only_to_estimate_other_products(spark, tmp_path):
    catalog = [
        product("known", custo=4.0),
        *[product(f"P{n}", preco=50.0, categoria=str(n)) for n in range(20)],
    ]
    rows = collect_records(
        costs.missing_cost_estimate(
            spark, write_tables(tmp_path, bronze_produtos=catalog)
        )
    )
    assert {(row["id_produto"] == "known", row["custo_estimado"]) for row in rows} == {
        (True, None),
        (False, 20.0),
    }


def test_product_cost_does_not_leak_into_its_own_estimate(spark, medium_dir):
    products = Silver.from_bronze(spark, medium_dir).produtos
    is_target = F.col("id_produto") == products.first().id_produto
    inflated = products.withColumn(
        "custo", F.when(is_target, 1e6).otherwise(F.col("custo"))
    )
    assert_same_rows(
        *[
            costs.estimate_costs(df).where(is_target).drop("custo")
            for df in (products, inflated)
        ]
    )


PREDICTIONS = {
    "churn": lambda sales, products, path: buyers.churn(
        sales, QUARTER_START, path
    ).drop("saiu"),
    "value": lambda sales, products, path: buyers.fit_and_forecast_value(
        sales, QUARTER_START, path
    ).drop("valor_real"),
    "demand": lambda sales, products, path: (
        demand.backtest(sales, products, QUARTER_START, path).drop("quantidade_real")
    ),
    "products": lambda sales, products, path: (
        recommendations.backtest_recommendations(
            sales, products, QUARTER_START, path
        ).drop("comprou")
    ),
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name
):
    silver = Silver.from_bronze(spark, awkward_dir)
    past_sales = silver.sales.where(F.col("data_transacao") < at(str(QUARTER_START)))
    full_data_predictions = PREDICTIONS[name](
        silver.sales, silver.produtos, str(tmp_path / "all")
    ).toArrow()
    assert (
        full_data_predictions.drop_null().num_rows == full_data_predictions.num_rows > 0
    )
    assert_same_rows(
        full_data_predictions,
        PREDICTIONS[name](past_sales, silver.produtos, str(tmp_path / "past")),
    )


def test_scored_row_status_does_not_leak_into_cancellation_risk(
    spark, awkward_dir, tmp_path
):
    original_df = Silver.from_bronze(spark, awkward_dir).transacoes
    is_holdout = F.col("data_transacao") >= at(str(QUARTER_START))
    masked_df = original_df.withColumn(
        "status", F.when(is_holdout, "cancelled").otherwise(F.col("status"))
    )
    original_predictions, masked_predictions = (
        cancellations.predict_cancellations(
            df, QUARTER_START, str(tmp_path / name)
        ).drop("status")
        for name, df in (("real", original_df), ("hidden", masked_df))
    )
    assert_same_rows(original_predictions, masked_predictions)


def test_injected_anomalies_get_highest_fraud_scores_and_correct_reasons(
    spark, tmp_path
):
    def make_sale(index: int, **overrides) -> dict:
        timestamp = at("2025-01-01") + timedelta(days=index % 50, hours=8 + index % 13)
        ids = {"id_cliente": f"C{index % 20}", "id_produto": f"P{index % 7}"}
        return (
            sale(
                f"T{index}",
                1 + index % 3,
                data_transacao=timestamp,
                metodo_pagamento="pix",
                **ids,
            )
            | overrides
        )

    anomalies = {
        "cliente": {
            "id_produto": "dear",
            "quantidade": 1,
            "preco_unitario": 9000.0,
            "valor_total": 9000.0,
        },
        "produto": {"quantidade": 200, "preco_unitario": 0.1, "valor_total": 20.0},
        "hora": {"data_transacao": at("2025-01-05 03:00")},
        "metodo": {"metodo_pagamento": "vale"},
        "cadastro": {"id_cliente": "new"},
    }
    dirty_fields = [{"metodo_pagamento": text} for text in (None, "", " PIX")] + [
        {"id_cliente": "nobody"},
        {"id_produto": "?"},
    ]
    injected = anomalies | {
        f"dirt{index}": fields for index, fields in enumerate(dirty_fields)
    }
    data_dir = write_tables(
        tmp_path,
        bronze_clientes=[
            customer("new", data_cadastro=date(2025, 1, 1)),
            *[customer(f"C{n}") for n in range(20)],
        ],
        bronze_produtos=[
            product("dear", preco=9000.0),
            *[product(f"P{index}") for index in range(7)],
        ],
        bronze_transacoes=[
            *map(make_sale, range(800)),
            *[make_sale(0, id_transacao=k, **v) for k, v in injected.items()],
        ],
    )
    pdf = to_pandas(fraud.fraud_scoring(spark, data_dir))
    top = pdf.nlargest(5, "pontuacao")
    assert len(pdf) == 810 and np.isfinite(pdf.pontuacao).all()
    assert dict(zip(top.id_transacao, top.motivo)) == {
        reason: reason for reason in anomalies
    }
    assert top.revisar.all() and pdf.revisar.mean() < 0.03
    assert not pdf[pdf.id_transacao.str.startswith("dirt")].revisar.any()


def test_supervised_fraud_risk_outperforms_anomaly_score_and_is_calibrated(
    spark, large_dir
):
    pdf = to_pandas(confirmed_fraud.fraud_risk(spark, large_dir))
    settled = pdf[pdf.data_transacao < at("2025-06-01")]
    assert pdf.id_transacao.is_unique and pdf.probabilidade.between(0, 1).all()
    assert (
        compute_auc(settled.probabilidade, settled.confirmada)
        > compute_auc(settled.pontuacao, settled.confirmada)
        > 0.8
    )
    assert settled.probabilidade.mean() == pytest.approx(
        settled.confirmada.mean(), rel=0.2
    )


def test_product_centrality_matches_pagerank_and_communities_have_high_modularity(
    spark, medium_dir
):
    edges = run_reference_query("products_bought_together", medium_dir)
    reverse_edges = edges.rename(
        columns={"produto_a": "produto_b", "produto_b": "produto_a"}
    )
    weights = (
        pd.concat([edges, reverse_edges])
        .pivot(index="produto_a", columns="produto_b", values="cestas")
        .fillna(0)
    )
    n_nodes = len(weights)
    matrix = weights.to_numpy()
    strengths = weights.sum().to_numpy()

    ranks = (
        to_pandas(product_centrality(spark, medium_dir))
        .set_index("id_produto")
        .sort_index()
    )
    assert list(ranks.index) == list(weights.index)
    assert (ranks.peso == strengths).all() and (
        ranks.vizinhos == (matrix > 0).sum(axis=0)
    ).all()
    solution = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * matrix / strengths, np.full(n_nodes, 0.15 / n_nodes)
    )
    assert np.allclose(ranks.centralidade, solution, rtol=1e-3, atol=0)

    members = (
        to_pandas(product_communities(spark, medium_dir))
        .set_index("id_produto")
        .sort_index()
    )
    assert list(members.index) == list(weights.index)
    same_community = np.equal.outer(
        members.comunidade.to_numpy(), members.comunidade.to_numpy()
    )
    modularity = (
        (matrix - np.outer(strengths, strengths) / matrix.sum()) * same_community
    ).sum() / matrix.sum()
    assert modularity > 0.35
    for community_id, group in members.groupby("comunidade"):
        assert community_id == group.index.min() and set(group.tamanho) == {len(group)}
        if group.categoria.notna().any():
            assert np.allclose(
                group.pureza, group.categoria.value_counts(normalize=True).max()
            )
