"""Customer value segments and stock level labels, as SQL expressions for views and as columns for jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map each label to its inclusive upper bound; the last bucket is unbounded.
VALUE_SEGMENTS = {
    "Sem Compras": 0,
    "Baixo Valor": 5,
    "Valor Médio": 10,
    "Alto Valor": None,
}
STOCK_LEVELS = {
    "Esgotado": 0,
    "Estoque Baixo": 10,
    "Estoque Médio": 50,
    "Bem Estoqueado": None,
}


def label_sql(value_expr: str, upper_bounds: dict[str, int | None]) -> str:
    *bounded_labels, default_label = upper_bounds
    when_clauses = " ".join(
        f"WHEN {value_expr} <= {upper_bounds[label]} THEN '{label}'"
        for label in bounded_labels
    )
    return f"CASE {when_clauses} ELSE '{default_label}' END"


def value_segment(sales_count: str) -> Column:
    """Return the customer's value segment, based on sales count rather than revenue."""
    return F.expr(label_sql(sales_count, VALUE_SEGMENTS))


def stock_level(units: str) -> Column:
    return F.expr(label_sql(units, STOCK_LEVELS))
