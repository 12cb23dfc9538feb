"""Deterministic deduplication by key, using an explicit sort order rather than arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first_wins(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, nulls first, breaking ties on the other columns.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _dedup_by_aggregate("min", df, key, order_by)


def dedup_last_wins(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, using the same ordering as ``dedup_first_wins``."""
    return _dedup_by_aggregate("max", df, key, order_by)


def _dedup_by_aggregate(
    agg_func: str, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in {*key, *order_by}),
    ]
    if not sort_cols:
        return df.distinct()
    deduped = df.groupBy(*key).agg(
        F.expr(f"{agg_func}(struct({', '.join(sort_cols)})) AS winner")
    )
    return deduped.selectExpr(
        *(name if name in key else f"winner.{name}" for name in columns)
    )
