"""Helpers for inspecting DataFrame query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_output_rows(df: DataFrame) -> int:
    """Return the largest output row count of any plan node. ``df`` must already have been collected."""
    plan = df._jdf.queryExecution().executedPlan()
    metrics = (node.metrics().get("numOutputRows") for node in _iter_plan_nodes(plan))
    return max(metric.get().value() for metric in metrics if metric.isDefined())


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include ``column``. ``df`` must already have been collected."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )


@contextmanager
def recorded_scans() -> Iterator[Counter]:
    """Count scans by file name for DataFrames collected or written in the block. Populated on exit."""

    def spy(cls: type, method: str):
        return patch.object(
            cls, method, autospec=True, side_effect=getattr(cls, method)
        )

    scan_counts = Counter()
    with spy(ClassicDataFrame, "collect") as collect_spy, spy(
        DataFrameWriter, "parquet"
    ) as write_spy:
        yield scan_counts
    collected_dfs = [call.args[0] for call in collect_spy.call_args_list]
    written_dfs = [call.args[0]._df for call in write_spy.call_args_list]
    for df in collected_dfs + written_dfs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scan_counts[
                    leaf.relation().location().rootPaths().head().getName()
                ] += 1


def _iter_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    for child_index in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(child_index))
