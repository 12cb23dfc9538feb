"""Diagnostics and as-of reconciliation for counts with no book quantity on their count date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import DEPOTS, DepotMapping, needs_review
from shelftally.operators.joins import join_as_of, join_summary
from shelftally.plans.reconcile import (
    attach_metrics,
    compute_discrepancy,
    compute_daily_metrics,
    compute_daily_totals,
    exclude_corrected,
)
from shelftally.schemas import COUNT_KEY


def explain_unmatched_rows(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return report rows that have no book quantity, with the ``reason`` it is missing."""
    deliveries = snapshots.selectExpr(
        "depot", "snapshot_date AS count_date", "true AS delivered"
    )
    depot_exprs = (
        F.when(F.bool_or(F.col("depot") == code), code) for code in depots.codes
    )
    sku_depots = snapshots.groupBy("sku").agg(
        F.array_compact(F.array(*depot_exprs)).alias("booked_in")
    )
    unmatched = compute_daily_metrics(counts, products, snapshots, depots).filter(
        "book_qty IS NULL"
    )
    reasons = (
        join_summary(unmatched, deliveries.distinct(), ["depot", "count_date"])
        .join(sku_depots, "sku", "left")
        .selectExpr(
            "sku",
            "site",
            "count_date",
            "depot AS expected_depot",
            """CASE WHEN NOT has_product THEN 'no_product'
                    WHEN delivered IS NULL THEN 'no_delivery'
                    WHEN booked_in IS NULL THEN 'unknown_sku'
                    WHEN NOT array_contains(booked_in, depot) THEN 'other_depot'
                    ELSE 'not_listed_that_day' END AS reason""",
        )
    )
    unmatched_counts = attach_metrics(counts, reasons, counts).filter(
        "reason IS NOT NULL"
    )
    return exclude_corrected(unmatched_counts, corrections).select(
        *COUNT_KEY, "count_date", "expected_depot", "reason"
    )


def reconcile_as_of(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Reconcile each count against the latest snapshot on or before its count date.

    This keeps Sundays and missed snapshot deliveries from filling the report with unmatched
    counts. ``age_days`` is the age of the snapshot on the count date.
    """
    book_stock = snapshots.withColumnRenamed("qty", "book_qty")
    daily_totals = compute_daily_totals(counts, products, depots)
    joined = join_as_of(
        daily_totals, book_stock, ["sku", "depot"], "count_date", "snapshot_date"
    )
    metrics = compute_discrepancy(joined, "total_counted_qty")
    counts_with_metrics = attach_metrics(
        exclude_corrected(counts, corrections), metrics, counts
    )
    return (
        counts_with_metrics.filter(needs_review())
        .withColumn("snapshot_date", F.expr("if(has_product, snapshot_date, NULL)"))
        .selectExpr(
            *COUNT_KEY,
            "counted_at",
            "total_counted_qty",
            "snapshot_date",
            "datediff(count_date, snapshot_date) AS age_days",
            "book_qty",
            "discrepancy",
        )
    )
