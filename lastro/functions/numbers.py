"""Numeric helpers for monetary amounts, which are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def cents_sql(amount: str) -> str:
    """Return SQL that converts an amount to whole cents as a double, rounding half away from zero.

    Uses floating-point arithmetic because Spark's ``round`` converts every value through a decimal string.
    """
    scaled = f"(({amount}) * 100D)"
    return f"IF(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({scaled}) / 2, rint({scaled}))"


def cents(amount: str) -> Column:
    """Return ``cents_sql`` as a column; ``amount`` is a column name or any SQL expression."""
    return F.expr(cents_sql(amount))


def round_to_cents(amount: str) -> Column:
    return F.expr(f"{cents_sql(amount)} / 100")


def is_finite(column: Column | str) -> Column:
    return F.abs(column) < float("inf")


def zero_if_null(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum the column over rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(column if condition is None else F.when(condition, as_column(column)))
    )
