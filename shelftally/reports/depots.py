"""Reports on counts aggregated by depot, the grain at which book stock is recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import (
    DEPOTS,
    DepotMapping,
    needs_review,
    signed_discrepancy,
    site_to_depot,
)
from shelftally.functions.times import calendar_day
from shelftally.plans.reconcile import match_snapshot
from shelftally.reports.count_quality import (
    detect_count_outliers,
    find_double_counted_shelves,
)

# A discrepancy over 100 times the absolute book quantity (floored at 10 units) is implausible.
_IS_IMPLAUSIBLE_SQL = "abs(discrepancy) > 100.0 * greatest(abs(book_qty), 10)"


def compute_depot_totals(counts: DataFrame, depots: DepotMapping = DEPOTS) -> DataFrame:
    """Return ``sites``, ``counted_qty`` and the first and latest count dates per SKU and depot."""
    count_date = calendar_day("counted_at")
    return counts.groupBy("sku", site_to_depot(depots).alias("depot")).agg(
        F.count_distinct("site").alias("sites"),
        F.sum("qty").alias("counted_qty"),
        F.min(count_date).alias("first_date"),
        F.max(count_date).alias("count_date"),
    )


def compare_depot_totals(
    counts: DataFrame, snapshots: DataFrame, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Compare depot totals with book stock on the latest count date. No product row is needed."""
    matched = match_snapshot(compute_depot_totals(counts, depots), snapshots)
    return matched.withColumn("discrepancy", signed_discrepancy("counted_qty"))


def reconcile_by_depot(compared: DataFrame) -> DataFrame:
    """Return the ``compare_depot_totals`` rows that have a discrepancy or no book quantity."""
    return compared.filter(needs_review()).select(
        "sku", "depot", "sites", "counted_qty", "count_date", "book_qty", "discrepancy"
    )


def suggest_depot_transfers(compared: DataFrame) -> DataFrame:
    """Suggest a book transfer per SKU from the largest-shortage depot to the largest-surplus depot.

    ``compared`` is the result of ``compare_depot_totals``.
    """
    extremes = compared.groupBy("sku").agg(
        F.expr("max(struct(discrepancy, depot)).depot AS from_depot"),
        F.expr("max(struct(-discrepancy, depot)).depot AS to_depot"),
        F.expr("max(discrepancy) AS shortage_qty"),
        F.expr("max(-discrepancy) AS surplus_qty"),
    )
    return extremes.filter("shortage_qty > 0 AND surplus_qty > 0").selectExpr(
        "*",
        "least(shortage_qty, surplus_qty) AS transfer_qty",
        "shortage_qty - surplus_qty AS remaining",
    )


def compute_book_adjustments(
    counts: DataFrame, snapshots: DataFrame, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Compute the stocktake's closing adjustment for each SKU and depot with a discrepancy.

    Stock may have moved since it was counted, so the counted quantity cannot overwrite book stock.
    The difference found on the count date is applied to the latest book quantity instead.

    An adjustment that needs a recount gets the first matching ``hold_reason``: 'outlier' (a count
    is an outlier for its SKU, or the discrepancy is implausibly large relative to book stock),
    'double_count' (multiple operators counted the same shelf) or 'negative_stock' (the adjusted
    quantity would be negative).
    """
    join_keys = ["sku", "depot"]
    discrepancies = compare_depot_totals(counts, snapshots, depots).filter(
        "discrepancy != 0"
    )
    adjustments = discrepancies.selectExpr(
        *join_keys,
        "count_date",
        "-discrepancy AS adjustment",
        f"{_IS_IMPLAUSIBLE_SQL} AS huge",
    )
    quality_flags = (
        detect_count_outliers(counts)
        .selectExpr("sku", "site", "true AS outlying")
        .unionByName(
            find_double_counted_shelves(counts).selectExpr(
                "sku", "site", "false AS outlying"
            )
        )
        .groupBy("sku", site_to_depot(depots).alias("depot"))
        .agg(F.bool_or("outlying").alias("outlying"))
    )
    hold_reason_sql = """CASE WHEN huge OR outlying THEN 'outlier'
                          WHEN NOT outlying THEN 'double_count'
                          WHEN adjusted_qty < 0 THEN 'negative_stock' END"""
    return (
        adjustments.join(_get_latest_snapshots(snapshots), join_keys)
        .withColumn("adjusted_qty", F.expr("book_qty + adjustment"))
        .join(quality_flags, join_keys, "left")
        .withColumn("hold_reason", F.expr(hold_reason_sql))
        .drop("huge", "outlying")
    )


def find_uncounted_stock(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return the latest non-zero book stock with no counts, which the discrepancy report omits."""
    latest_snapshots = _get_latest_snapshots(snapshots)
    return (
        latest_snapshots.filter("book_qty != 0")
        .join(compute_depot_totals(counts, depots), ["sku", "depot"], "left_anti")
        .join(products, "sku", "left")
        .select(*latest_snapshots.columns, "description")
    )


def compute_count_coverage(
    counts: DataFrame, snapshots: DataFrame, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Compute how much of each depot's book stock had been counted as of each snapshot date."""
    is_stocked = "qty > 0"
    is_covered = "qty > 0 AND first_date <= snapshot_date"
    return (
        snapshots.join(compute_depot_totals(counts, depots), ["sku", "depot"], "left")
        .groupBy("depot", "snapshot_date")
        .agg(
            F.expr(f"count_if({is_stocked}) AS stocked_skus"),
            F.expr(f"sum(if({is_stocked}, qty, 0)) AS stocked_qty"),
            F.expr(f"count_if({is_covered}) AS covered_skus"),
            F.expr(f"sum(if({is_covered}, qty, 0)) AS covered_qty"),
        )
        .withColumn("coverage", F.try_divide("covered_skus", "stocked_skus"))
    )


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("sku", "depot").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("qty", "snapshot_date").alias("book_qty"),
    )
