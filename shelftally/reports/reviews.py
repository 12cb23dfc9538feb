"""Review reports: open counts by location, backlog, turnaround time and correction audits.

``assessed_counts`` is the result of ``plans.reconcile.assess_counts``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import DEPOTS, DepotMapping, needs_review
from shelftally.functions.times import calendar_day, seconds_between
from shelftally.operators.ordered import rank_within_groups
from shelftally.plans.reconcile import (
    attach_metrics,
    compute_daily_metrics,
    exclude_corrected,
)
from shelftally.schemas import COUNT_KEY


def place_rollup(assessed_counts: DataFrame) -> DataFrame:
    """Roll up counts by site, location and section.

    ``depth`` is the number of those columns a row is grouped by (0 for the grand total).
    """
    location_cols = ["site", "location", "section"]
    grouping_sets = [
        ["sku", *location_cols[:depth]] for depth in range(len(location_cols) + 1)
    ]
    by_sku = assessed_counts.groupingSets(grouping_sets, "sku", *location_cols).agg(
        F.expr(f"{len(location_cols)} - bit_count(grouping_id()) AS depth"),
        F.count("*").alias("count_rows"),
        F.sum("qty").alias("counted_qty"),
        F.count_if("is_open").alias("open_rows"),
    )
    # Add a placeholder row so the grand total is returned even when the input is empty.
    placeholder = assessed_counts.sparkSession.sql("SELECT 0 AS depth")
    return (
        by_sku.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("depth", *location_cols)
        .agg(
            F.expr("coalesce(sum(count_rows), 0) AS count_rows"),
            F.expr("count(sku) AS skus"),
            F.expr("coalesce(sum(counted_qty), 0) AS counted_qty"),
            F.expr("coalesce(sum(open_rows), 0) AS open_rows"),
        )
    )


def compute_review_backlog(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    today: date,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Aggregate discrepancy report rows by site and age in whole weeks.

    Counts with the same SKU, site and day share metrics, so they are aggregated before the join.
    """
    uncorrected = (
        exclude_corrected(counts, corrections)
        .groupBy("sku", "site", calendar_day("counted_at").alias("count_date"))
        .agg(F.count("*").alias("count_rows"), F.min("counted_at").alias("oldest"))
    )
    metrics = compute_daily_metrics(counts, products, snapshots, depots).filter(
        needs_review()
    )
    age_weeks = F.floor(F.datediff(F.lit(today), "count_date") / 7).cast("int")
    return (
        uncorrected.join(metrics, ["sku", "site", "count_date"])
        .groupBy("site", age_weeks.alias("age_weeks"))
        .agg(
            F.sum("count_rows").alias("open_rows"),
            F.count_distinct("sku").alias("skus"),
            F.expr("sum(if(discrepancy IS NULL, count_rows, 0)) AS no_book_rows"),
            F.min("oldest").alias("oldest_counted_at"),
        )
    )


def compute_review_turnaround(counts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Summarize the hours between a count and the load of its correction, per site.

    The median and 90th percentile are exact. Durations are ranked in one-minute buckets, so no
    single task has to sort a whole site.
    """
    durations = (
        counts.join(corrections.filter("loaded_at IS NOT NULL"), list(COUNT_KEY))
        .groupBy("site", seconds_between("counted_at", "loaded_at").alias("seconds"))
        .count()
    )
    ranked = rank_within_groups(
        durations, ["site"], ["seconds"], F.expr("floor(seconds / 60)"), "count"
    )
    agg_exprs = {
        "mean_hours": "double(sum(seconds * count)) / sum(count)",
        "median_hours": "min(seconds) FILTER (WHERE 2 * rank >= total)",
        "p90_hours": "min(seconds) FILTER (WHERE 10 * rank >= 9 * total)",
        "max_hours": "max(seconds)",
    }
    return ranked.groupBy("site").agg(
        F.sum("count").alias("corrections"),
        *(
            F.expr(f"double({seconds_expr}) / 3600 AS {name}")
            for name, seconds_expr in agg_exprs.items()
        ),
    )


def audit_corrections(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Assign each correction a ``finding``: 'orphan', 'no_book', 'balanced' or 'still_off'."""
    key_cols = list(COUNT_KEY)
    metrics = compute_daily_metrics(counts, products, snapshots, depots)
    corrected_counts = corrections.drop("note").join(counts, key_cols, "left")
    return attach_metrics(corrected_counts, metrics, corrections).selectExpr(
        *key_cols,
        "loaded_at",
        """CASE WHEN qty IS NULL THEN 'orphan'
                WHEN discrepancy IS NULL THEN 'no_book'
                WHEN discrepancy = 0 THEN 'balanced'
                ELSE 'still_off' END AS finding""",
        "qty AS counted_qty",
        "discrepancy",
    )


def build_operator_scorecard(assessed_counts: DataFrame) -> DataFrame:
    """Compute each operator's workload and discrepancy rate."""
    return (
        assessed_counts.groupBy("operator")
        .agg(
            F.count("*").alias("count_rows"),
            F.count_distinct("sku").alias("skus"),
            F.count_distinct("count_date").alias("active_days"),
            F.count("discrepancy").alias("compared_rows"),
            F.expr("count_if(discrepancy != 0) AS off_rows"),
            F.count_if("corrected").alias("corrected_rows"),
        )
        .withColumn("off_rate", F.try_divide("off_rows", "compared_rows"))
    )
