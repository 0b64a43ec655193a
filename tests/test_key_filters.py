"""Tests for semi and anti joins against a batch of keys that is too large to broadcast."""

from __future__ import annotations

import pytest

from lastro.operators import frames, joins
from lastro.operators.joins import semi_join, anti_join
from lastro.schemas import TRANSACOES
from lastro.silver.store import SilverTable
from tests.compare import assert_same_rows
from tests.shop import at, create_df, sale


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, setting):
    monkeypatch.setattr(frames, "_SMALL_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("filter_words", [4, 2**21])
def test_semi_and_anti_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    table_df = spark.range(1_000).selectExpr("id", "nullif(id % 500, 0) AS key")
    batch_df = spark.range(0, 700, 7).selectExpr("nullif(id, 0) AS key")
    matched_ids = [
        row_id for row_id in range(1_000) if row_id % 500 and row_id % 500 % 7 == 0
    ]
    assert (
        sorted(row.id for row in semi_join(table_df, batch_df, "key").collect())
        == matched_ids
    )
    assert sorted(
        row.id for row in anti_join(table_df, batch_df, "key").collect()
    ) == sorted({*range(1_000)} - {*matched_ids})


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    words_df, might_contain = joins._build_bloom_filter(spark.range(20_000))
    assert words_df.count() <= 5_001
    assert (
        spark.range(20_000, 120_000).join(words_df, might_contain, "left_semi").count()
        < 1_000
    )


def test_anti_join_with_empty_batch_keeps_all_rows(spark):
    assert anti_join(spark.range(10), spark.range(0), "id").count() == 10


def test_large_batch_of_pending_corrections_is_merged_on_read_and_compacted(
    spark, tmp_path
):
    later_ts = at("2025-03-01")
    silver = SilverTable(spark, str(tmp_path), TRANSACOES)
    unchanged_sale = sale("kept")
    updated_sale = sale("moved", data_transacao=later_ts, carregado_em=later_ts)
    silver.refresh(
        create_df(spark, "bronze_transacoes", [unchanged_sale, sale("moved")])
    )
    silver.merge(create_df(spark, "bronze_transacoes", [updated_sale]))
    assert_same_rows(
        silver.read().drop("atualizado_em"),
        create_df(spark, "bronze_transacoes", [unchanged_sale, updated_sale]),
    )
    silver.table.compact()
    assert_same_rows(
        silver.read().drop("atualizado_em"),
        create_df(spark, "bronze_transacoes", [unchanged_sale, updated_sale]),
    )
