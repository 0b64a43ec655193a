"""Register the six Gold views over the persisted Silver tables in the session catalog."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lastro.functions.numbers import total
from lastro.gold.views import VIEWS, render_view_sql
from lastro.operators.totals import ControlTotalCheck, control_totals
from lastro.silver.store import silver_sql
from lastro.sources.catalog import ViewSchema
from lastro.sources.tables import GOLD

log = logging.getLogger(__name__)

# The column summed as each view's control total, used as a quick sanity check.
CONTROL_COLUMNS = {
    "resumo_clientes": "valor_total_gasto",
    "performance_produtos": "receita_total",
    "vendas_por_categoria": "receita_total",
    "vendas_diarias": "receita_total",
    "valor_vida_cliente": "valor_vida",
    "status_inventario": "vendido_ultimos_30_dias",
}


class GoldSchema(ViewSchema):
    """The catalog schema that holds the six analytic views."""

    def publish(self, silver_location: str, as_of: date | None = None) -> None:
        """Create the views over the persisted Silver tables.

        The views reference Silver by path, so they reflect later refreshes and merges without being
        republished. If ``as_of`` is omitted, they use the current UTC date at query time.
        """
        subqueries = {
            name: f"({sql})"
            for name, sql in silver_sql(self.spark, silver_location).items()
        }
        self.define(
            {view: render_view_sql(view, as_of).format(**subqueries) for view in VIEWS}
        )
        log.info(
            "Published %d views in schema %s over %s",
            len(VIEWS),
            self.name,
            silver_location,
        )

    def checks(self) -> list[ControlTotalCheck]:
        return [
            ControlTotalCheck(GOLD, view, partial(self.read, view), total(column))
            for view, column in CONTROL_COLUMNS.items()
        ]

    def control_totals(self) -> DataFrame:
        """Return each view's row count and control total, queried through the catalog."""
        return (
            control_totals(self.spark, self.checks())
            .drop("camada")
            .withColumnRenamed("objeto", "visao")
        )
