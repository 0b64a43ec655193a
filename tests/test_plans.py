"""Test physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import functions as F

from lastro.analytics.identity import find_fuzzy_name_matches
from lastro.analytics.sales import sales_cube
from lastro.bronze.documents import extract_bronze_rows, judge
from lastro.gold.export import build_sales_fact
from lastro.gold.views import view, build_view
from lastro.operators.joins import lookup
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import ENTITIES, TRANSACOES
from lastro.silver import rules
from lastro.silver.frames import Silver
from lastro.silver.refresh import refresh_all
from lastro.sources.tables import read_landing
from tests.shop import create_df, sale


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture(autouse=True)
def full_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.debug.maxToStringFields", 1_000)


def test_silver_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, small_dir, monkeypatch
):
    assert (
        get_query_plan(Silver.from_bronze(spark, small_dir).transacoes).count(
            "Exchange"
        )
        == 1
    )
    monkeypatch.setattr(rules, "is_small", lambda df: False)
    post_shuffle, pre_shuffle = get_query_plan(
        Silver.from_bronze(spark, small_dir).transacoes
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle
    assert "GreaterThan(valor_total,0.0)" in pre_shuffle.split("PushedFilters")[1]


def test_view_over_stored_silver_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, small_dir, tmp_path
):
    refresh_all(spark, small_dir, str(tmp_path))
    plan = get_query_plan(
        view(
            "status_inventario", Silver.stored(spark, str(tmp_path)), date(2025, 6, 30)
        )
    )
    assert "EqualTo(status,completed), GreaterThanOrEqual(data_transacao" in plan
    assert ">= 2025-05-01)]" in plan.split("PartitionFilters: [isnotnull(mes")[1]
    assert (
        "ReadSchema: struct<id_produto:string,quantidade:bigint,data_transacao:timestamp,status:string>"
        in plan
    )


def test_backfill_and_published_view_prune_partitions_with_pending_merges(
    spark, small_dir, tmp_path
):
    lakehouse = Lakehouse(spark, str(tmp_path), "podado_")
    refresh_all(spark, small_dir, lakehouse.silver_location)
    lakehouse.silver(TRANSACOES).merge(create_df(spark, "bronze_transacoes", [sale()]))
    lakehouse.publish(date(2025, 6, 30))
    backfill = build_sales_fact(Silver.at(spark, str(tmp_path))).filter(
        F.trunc("mes", "month") == date(2025, 5, 1)
    )
    for df in (backfill, lakehouse.gold.read("status_inventario")):
        assert re.search(
            r"PartitionFilters: \[[^\]]*mes#[^\]]*2025-05-01", get_query_plan(df)
        )


def test_fuzzy_matching_distributes_common_name_pairs_across_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    accounts = spark.range(3_000).selectExpr(
        "string(id) AS id_cliente",
        "IF(id < 1500, 'maria silva', 'mario silva') AS nome",
        *[f"'a' AS {name}" for name in ("cidade", "estado", "endereco")],
    )
    matches_by_partition = (
        find_fuzzy_name_matches(accounts)
        .filter("distancia = 1")
        .groupBy(F.spark_partition_id())
    )
    pair_counts = [row[1] for row in matches_by_partition.agg(F.count("*")).collect()]
    assert sum(pair_counts) == 1_500**2 and max(pair_counts) < sum(pair_counts) / 2


def test_sales_cube_aggregates_customer_rows_before_expand(spark, small_dir):
    (expand_node,) = [
        line
        for line in get_query_plan(sales_cube(spark, small_dir)).splitlines()
        if "Expand" in line
    ]
    assert "id_cliente" not in expand_node


def test_filter_does_not_reparse_documents(spark, small_dir):
    documents = judge(read_landing(spark, small_dir))
    plan = get_query_plan(
        extract_bronze_rows(documents.filter("status = 'sucesso'"), TRANSACOES)
    )
    assert (
        plan.count("from_json(")
        == get_query_plan(documents).count("from_json(")
        == 2 + len(ENTITIES)
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "join",
    [
        lambda sales, products: lookup(sales, products, "id_produto", "left")
        .groupBy("id_produto")
        .agg(F.max("categoria"), F.max("id_cliente")),
        lambda sales, products: build_view(
            "vendas_por_categoria", transacoes=sales, produtos=products
        ),
    ],
    ids=["lookup", "view"],
)
def test_uses_skew_join_for_hot_product_when_catalog_is_too_large_to_broadcast(
    spark, setting, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    sales = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id % 500) AS id_produto",
        "md5(string(id)) AS id_cliente",
        "1 AS quantidade",
        "1D AS valor_total",
        "'completed' AS status",
    )
    products = spark.range(1000).groupBy((F.col("id") % 500).alias("id_produto"))
    result = join(
        sales,
        products.agg(F.max("id").alias("categoria"), F.min("id").alias("subcategoria")),
    )
    result.collect()
    assert "skew=true" in get_query_plan(result)
