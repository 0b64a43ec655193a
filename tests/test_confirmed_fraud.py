"""Tests for training on fraud confirmations without shuffling the scored transactions."""

from __future__ import annotations

from lastro.models.confirmed_fraud import predict_fraud
from lastro.periods import QUARTER_START
from tests.shuffles import capture_stored_steps, count_shuffles_with_column


def test_scores_are_not_shuffled_or_rematerialized(
    spark, setting, monkeypatch, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    scored_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS id_transacao",
        "IF(id < 100, timestamp'2024-06-01', timestamp'2025-06-01') AS data_transacao",
        "10D AS valor_total",
        "double(id % 10) AS pontuacao",
        "double(id % 10) AS surpresa_hora",
    )
    confirmations_df = scored_df.filter("pontuacao = 9").selectExpr(
        "id_transacao", "data_transacao AS confirmado_em"
    )
    saved_dfs = capture_stored_steps(monkeypatch)
    predictions_df = predict_fraud(
        scored_df, confirmations_df, QUARTER_START, str(tmp_path / "model")
    )
    assert not count_shuffles_with_column(predictions_df, "pontuacao") and not any(
        "pontuacao" in df.columns for df in saved_dfs
    )
    assert [
        row.confirmada for row in predictions_df.orderBy("probabilidade").collect()
    ] == [False] * 90 + [True] * 10
