"""Tests for fraud scoring when customers and products exceed Spark's auto-broadcast threshold."""

from __future__ import annotations

import pandas as pd

from lastro.models.fraud import fraud_scoring
from lastro.operators.broadcasts import BROADCAST_BYTES_SETTING
from lastro.operators.sequences import HOT_KEY_ROWS_SETTING
from tests.shuffles import capture_stored_steps, count_shuffles_with_column


def test_transactions_are_shuffled_once_each_by_id_product_and_customer(
    spark, small_dir, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    intermediate_dfs = capture_stored_steps(monkeypatch)
    scored_df = fraud_scoring(spark, small_dir)
    assert (
        sum(
            count_shuffles_with_column(df, "id_transacao")
            for df in [*intermediate_dfs, scored_df]
        )
        == 3
    )


def test_scores_are_unchanged_with_hot_customer_keys_and_catalog_too_large_to_broadcast(
    spark, small_dir, setting
):
    def compute_scores() -> pd.DataFrame:
        return (
            fraud_scoring(spark, small_dir)
            .drop("revisar")
            .toArrow()
            .sort_by("id_transacao")
            .to_pandas()
        )

    expected = compute_scores()
    setting(HOT_KEY_ROWS_SETTING, 20)
    setting(BROADCAST_BYTES_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    assert expected.id_cliente.value_counts().max() > 20
    pd.testing.assert_frame_equal(compute_scores(), expected)
