"""Tests for the denormalized sales export when customers and products exceed Spark's auto-broadcast threshold."""

from __future__ import annotations

from lastro.gold.export import build_sales_fact, sales_fact_export
from lastro.operators.broadcasts import BROADCAST_BYTES_SETTING
from lastro.silver.frames import Silver
from tests.compare import assert_same_rows
from tests.shuffles import count_shuffles_with_column


def test_product_attributes_are_not_shuffled_with_the_transactions(
    spark, small_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    fact_df = build_sales_fact(Silver.at(spark, small_dir))
    assert (
        count_shuffles_with_column(fact_df, "id_transacao"),
        count_shuffles_with_column(fact_df, "fornecedor"),
    ) == (3, 0)


def test_catalog_too_large_to_broadcast_gives_same_export_with_one_file_per_month(
    spark, small_dir, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected_df = sales_fact_export(spark, small_dir, str(tmp_path / "broadcast"))
    setting(BROADCAST_BYTES_SETTING, 0)
    assert_same_rows(
        sales_fact_export(spark, small_dir, str(tmp_path / "shuffled")), expected_df
    )
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("*/fato_vendas/mes=*")
    } == {1}
