"""Materialize one step of an iterative job and collect its metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from lastro.sources.workspace import materialized


def step(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame to truncate its lineage, computing aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialized(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get
