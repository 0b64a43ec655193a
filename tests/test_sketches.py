"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from lastro.analytics import sketches
from lastro.functions.text import WHITE_SPACE
from lastro.quality.monitoring import bronze_column_profile
from lastro.schemas import ENTITIES
from lastro.specs import inline_dependencies
from tests.compare import run_sql
from tests.shop import collect_records


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(data_dir) -> list[dict]:
    sql = """SELECT dia, mes, id_cliente, id_produto, categoria, valor_total
             FROM completed_sales LEFT JOIN silver_produtos USING (id_produto)"""
    return collect_records(run_sql(inline_dependencies(sql), data_dir))


def group_values(rows: list[dict], value_col: str, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        if all(row[key] is not None for key in keys):
            groups[tuple(row[key] for key in keys)].append(row[value_col])
    return groups


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_approx_active_customers(spark, data_dir, sales):
    customers_by_day = {
        day: ids for (day,), ids in group_values(sales, "id_cliente", "dia").items()
    }
    rows = collect_records(sketches.approx_active_customers(spark, data_dir))
    assert (
        len({row["data"] for row in rows})
        == len(rows)
        == (max(customers_by_day) - min(customers_by_day)).days + 1
    )
    for row in rows:
        assert row["vendas"] == len(customers_by_day.get(row["data"], []))
        for name, days in sketches.ACTIVE_SPANS.items():
            exact = len(
                set().union(
                    *[
                        customers_by_day.get(row["data"] - timedelta(lag), [])
                        for lag in range(days)
                    ]
                )
            )
            assert is_close(row[name], exact, exact) and (row[name] == 0) == (
                exact == 0
            )


def test_approx_sale_value_quantiles(spark, data_dir, sales):
    values = group_values(sales, "valor_total", "categoria", "mes")
    rows = collect_records(sketches.approx_sale_value_quantiles(spark, data_dir))
    assert len(rows) == len(values)
    for row in rows:
        sorted_values = sorted(values[row["categoria"], row["mes"]])
        assert (
            row["vendas"] == len(sorted_values)
            and row["p50"] <= row["p90"] <= row["p99"]
        )
        for name, q in sketches.QUANTILES.items():
            lower = math.floor((q - 0.005) * len(sorted_values))
            upper = math.ceil((q + 0.005) * len(sorted_values)) + 1
            assert row[name] in sorted_values[max(lower - 1, 0) : upper]


def test_approx_best_sellers(spark, data_dir, sales):
    actual = {
        (row["mes"], row["id_produto"]): row
        for row in collect_records(sketches.approx_best_sellers(spark, data_dir))
    }
    for (month,), products in group_values(sales, "id_produto", "mes").items():
        for product, count in Counter(products).items():
            row = actual.pop((month, product), None)
            if row:
                assert (
                    count
                    >= 0.005 * len(products)
                    >= abs(row["vendas_estimadas"] - count)
                )
                assert row["vendas_mes"] == len(products)
            else:
                assert count < 0.01 * len(products)
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too few' ELSE string(id) END"
    sales_df = spark.range(300_000).selectExpr(
        f"{product_expr} AS id_produto", "timestamp_seconds(0) AS data_transacao"
    )
    (row,) = collect_records(sketches.find_heavy_hitters(sales_df))
    assert (
        row["id_produto"] == "one percent"
        and abs(row["vendas_estimadas"] - 3000) <= 1500
    )


def test_approx_category_overlap(spark, data_dir, sales):
    customer_sets = {
        category: set(ids)
        for (category,), ids in group_values(sales, "id_cliente", "categoria").items()
    }
    rows = collect_records(sketches.approx_category_overlap(spark, data_dir))
    assert sorted((row["categoria_a"], row["categoria_b"]) for row in rows) == list(
        combinations(sorted(customer_sets), 2)
    )
    for row in rows:
        customers_a = customer_sets[row["categoria_a"]]
        customers_b = customer_sets[row["categoria_b"]]
        assert is_close(
            row["clientes_uniao"],
            len(customers_a | customers_b),
            len(customers_a | customers_b),
        )
        assert is_close(
            row["clientes_comuns"],
            len(customers_a & customers_b),
            len(customers_a | customers_b),
        )
        assert row["jaccard"] == row["clientes_comuns"] / row["clientes_uniao"] <= 1


def test_column_profile(spark, data_dir):
    rows = collect_records(bronze_column_profile(spark, data_dir))
    tables = {
        entity.name: run_sql(f"FROM bronze_{entity.name}", data_dir)
        for entity in ENTITIES
    }
    assert len(rows) == 31
    for row in rows:
        column = tables[row["tabela"]][row["coluna"]]
        exact = len(column.drop_null().unique())
        assert (row["linhas"], row["nulos"]) == (len(column), column.null_count)
        assert is_close(row["distintos"], exact, exact)
        string_stats = (None, None, None)
        if column.type == "string":
            values = column.drop_null().to_pylist()
            trimmed = [value.strip(WHITE_SPACE) for value in values]
            string_stats = (
                trimmed.count(""),
                sum(map(str.__ne__, values, trimmed)),
                max(map(len, values)),
            )
        assert (
            row["em_branco"],
            row["com_espacos"],
            row["comprimento_maximo"],
        ) == string_stats
