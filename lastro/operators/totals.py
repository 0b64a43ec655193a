"""Row counts and control totals for sanity-checking tables and views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.session import map_concurrently


@dataclass(frozen=True)
class ControlTotalCheck:
    """A table or view in a layer, with its reader and the aggregate that computes its control total."""

    layer: str
    name: str
    read: Callable[[], DataFrame]
    control: Column


def control_totals(spark: SparkSession, checks: list[ControlTotalCheck]) -> DataFrame:
    """Return one row per check. Totals are computed eagerly, so a later run does not change the report."""

    def run_check(check: ControlTotalCheck) -> Column:
        row_count, control_total = check.read().agg(F.count("*"), check.control).first()
        return F.struct(
            F.lit(check.layer).alias("camada"),
            F.lit(check.name).alias("objeto"),
            F.lit(row_count).cast("long").alias("linhas"),
            F.lit(control_total).cast("double").alias("total_controle"),
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map_concurrently(spark, run_check, checks)))
    )
