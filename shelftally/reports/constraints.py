"""Checks for unique key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.schemas import Table


def check_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count total rows, duplicates by key and rows with a null required column in each table.

    Loads never violate these constraints, so a violation indicates concurrent writers or an
    external edit.
    """
    return reduce(
        DataFrame.unionByName, (_count_violations(t, df) for t, df in tables.items())
    )


def _count_violations(table: Table, df: DataFrame) -> DataFrame:
    has_null_sql = " OR ".join(f"{name} IS NULL" for name in table.required)
    key_stats = df.groupBy(*table.key).agg(
        F.count("*").alias("copies"), F.expr(f"count_if({has_null_sql}) AS incomplete")
    )
    return key_stats.select(
        F.lit(table.name).alias("table_name"),
        F.expr("coalesce(sum(copies), 0) AS row_count"),
        F.expr("coalesce(sum(copies - 1), 0) AS repeated_rows"),
        F.expr("coalesce(sum(incomplete), 0) AS incomplete_rows"),
    )
