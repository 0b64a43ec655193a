"""End-to-end CLI tests, from ingesting a landing directory to querying all three layers with SQL."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lastro.cli import build_parser, main
from lastro.jobs import all_jobs
from tests.shop import customer, document, product, sale, write_tables

# Expected row counts for reports that return a fixed set of rows even on empty input.
FIXED_REPORTS = {
    "silver_refresh": 3,
    "publish_gold_views": 6,
    "landing_to_gold_batch": 12,
    "silver_reject_report": 16,
    "bronze_column_profile": 31,
}


@pytest.fixture
def lastro(spark, tmp_path_factory):
    def run_cli(*args) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        main([*map(str, args), "--save", str(output_dir)])
        return pq.read_table(output_dir).to_pylist()

    return run_cli


def test_batch_and_streaming_loads_are_available_to_sql_and_jobs(lastro, tmp_path):
    landing_dir = tmp_path / "entrada"
    root = tmp_path / "loja"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(
        document([customer(nome=" Ana ")], [product()], [sale("T1")])
    )
    report = lastro("run", landing_dir, root)
    assert {row["linhas"] for row in report} == {1} and len(report) == 12

    (landing_dir / "b.json").write_text(document(transacoes=[sale("T2", units=2)]))
    lastro("follow", landing_dir, root, "--files-per-batch", 1)
    query = """
        SELECT (SELECT count(*) FROM bronze.transacoes) AS loaded, (SELECT nome FROM silver.clientes) AS name,
               (SELECT receita_total FROM analytics.vendas_diarias) AS revenue
    """
    assert lastro("sql", root, query) == [{"loaded": 2, "name": "Ana", "revenue": 30.0}]
    assert lastro("ingest", landing_dir, root) == []

    (customer_row,) = lastro("valor_vida_cliente", root, "--as-of", "2025-01-11")
    assert (customer_row["valor_vida"], customer_row["dias_desde_ultima_compra"]) == (
        30.0,
        10,
    )
    main(["compact", str(root)])
    assert pq.read_table(root / "silver" / "transacoes").num_rows == 2


def test_publish_fails_on_missing_root_without_creating_it(lastro, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Silver tables"):
        lastro("publish", tmp_path / "lojja")
    assert not (tmp_path / "lojja").exists()


def test_help_lists_every_job():
    assert set(all_jobs()) <= set(build_parser().format_help().split())


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_input(spark, tmp_path, name):
    assert all_jobs()[name](spark, write_tables(tmp_path)).count() == FIXED_REPORTS.get(
        name, 0
    )
