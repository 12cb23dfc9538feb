"""Exact ranking, medians and top-N for groups that may be too large for a single task.

A large group is split into *chunks*: contiguous ranges of the sort order, with ids that increase
in that order. Each chunk is sorted independently, and the window over the whole group processes
only one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftally.operators.joins import join_summary
from shelftally.operators.skew import HotKeys


def rank_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    chunk_id: Column,
    weight_col: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each row's ``rank``, its group's ``total`` and the ``previous`` row's sort key.

    If ``weight_col`` is set, each row counts as that many rows and gets the highest of their ranks.
    If ``hot`` is set, only hot groups are split into chunks; the rest use a regular window.
    """
    is_chunked = F.lit(True) if hot is None else hot.is_hot
    row_weight = F.lit(1) if weight_col is None else F.col(weight_col)
    chunked = df.withColumn("_chunk", F.when(is_chunked, chunk_id).otherwise(0))
    summaries = _summarize_chunks(
        chunked.filter(is_chunked), group_by, order_by, row_weight
    )

    chunk_window = Window.partitionBy(*group_by, "_chunk")
    ordered_window = chunk_window.orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return chunked.join(summaries, [*group_by, "_chunk"], "left").select(
        *df.columns,
        (F.zeroifnull("_before") + F.sum(row_weight).over(running_window)).alias(
            "rank"
        ),
        F.coalesce("total", F.sum(row_weight).over(chunk_window)).alias("total"),
        F.coalesce(F.lag(F.struct(*order_by)).over(ordered_window), "_previous").alias(
            "previous"
        ),
    )


def compute_medians(
    frequencies: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    hot: HotKeys | None = None,
    chunk_width: int = 4096,
) -> DataFrame:
    """Compute each group's exact ``median`` and ``total`` from the ``count`` of each value."""
    ranked = rank_within_groups(
        frequencies,
        group_by,
        [value_col],
        F.floor(F.col(value_col) / chunk_width),
        "count",
        hot,
    )
    lower = f"min(double({value_col})) FILTER (WHERE 2 * rank >= total)"
    upper = f"min(double({value_col})) FILTER (WHERE 2 * rank > total)"
    return ranked.groupBy(*group_by, "total").agg(
        F.expr(f"({lower} + {upper}) / 2 AS median")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    chunk_id: Column,
    limit_expr: str,
) -> DataFrame:
    """Return the first N rows of each group, along with the group's ``total``.

    ``limit_expr`` is a SQL expression for N and may reference ``total``. Only chunks that contain
    top-N rows are shuffled and sorted.
    """
    chunked = df.withColumn("_chunk", chunk_id)
    summaries = _summarize_chunks(chunked, group_by, order_by, F.lit(1)).drop(
        "_previous"
    )
    top_chunks = summaries.filter(f"_before < {limit_expr}")
    ordered_window = Window.partitionBy(*group_by, "_chunk").orderBy(*order_by)
    return (
        join_summary(chunked, top_chunks, [*group_by, "_chunk"], "inner")
        .withColumn("_rank", F.col("_before") + F.row_number().over(ordered_window))
        .filter(f"_rank <= {limit_expr}")
        .select(*df.columns, "total")
    )


def _summarize_chunks(
    chunked: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row_weight: Column,
) -> DataFrame:
    """Return each chunk's rank offset (``_before``), preceding sort key and group ``total``."""
    chunk_stats = chunked.groupBy(*group_by, "_chunk").agg(
        F.sum(row_weight).alias("_size"), F.max(F.struct(*order_by)).alias("_last")
    )
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy("_chunk")
    return chunk_stats.select(
        *group_by,
        "_chunk",
        (F.sum("_size").over(ordered_window) - F.col("_size")).alias("_before"),
        F.lag("_last").over(ordered_window).alias("_previous"),
        F.sum("_size").over(group_window).alias("total"),
    )
