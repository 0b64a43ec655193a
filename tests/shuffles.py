"""Helpers for inspecting shuffles in a physical plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.sources import workspace


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan whose schema includes the column."""

    def count_exchanges(node) -> int:
        children = node.children()
        descendant_count = sum(
            count_exchanges(children.apply(index)) for index in range(children.size())
        )
        return descendant_count + (
            node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return count_exchanges(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def capture_stored_steps(monkeypatch) -> list[DataFrame]:
    """Patch ``workspace.saved`` and return a list that records each intermediate DataFrame it materializes."""
    saved_dfs, original_save = [], workspace.saved

    def record_and_save(df: DataFrame, path: str) -> DataFrame:
        saved_dfs.append(df)
        return original_save(df, path)

    monkeypatch.setattr(workspace, "saved", record_and_save)
    return saved_dfs
