"""Risk scores for prioritizing stock counts and discrepancy reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import DEPOTS, DepotMapping, needs_review
from shelftally.functions.times import calendar_day
from shelftally.models.logistic import predict_probability
from shelftally.plans.reconcile import (
    attach_metrics,
    compute_daily_metrics,
    flag_corrected,
)
from shelftally.reports.books import compute_snapshot_deltas
from shelftally.reports.depots import compare_depot_totals, compute_depot_totals
from shelftally.schemas import COUNT_KEY
from shelftally.storage.scratch import materialize_if_large


def predict_discrepancy_risk(
    counts: DataFrame, snapshots: DataFrame, cutoff: date, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Predict the discrepancy ``risk`` of each SKU and depot not counted before ``cutoff``.

    Trains on the counted pairs, using depot, stock level and stock movement as features. Data
    dated on or after ``cutoff`` is excluded.
    """
    key_cols = ["sku", "depot"]
    counts = counts.filter(calendar_day("counted_at") < cutoff)
    snapshots = snapshots.filter(F.col("snapshot_date") < cutoff)
    latest_qty = "max_by(qty, snapshot_date)"
    features = (
        compute_snapshot_deltas(snapshots)
        .groupBy(*key_cols)
        .agg(
            F.expr(latest_qty).alias("book_qty"),
            _log_magnitude(latest_qty).alias("stock_size"),
            _log_magnitude("avg(abs(movement))").alias("movement_size"),
            F.expr("round(coalesce(avg(int(movement != 0)), 0), 1) AS moving_share"),
            F.expr("min(qty) < 0 AS was_negative"),
        )
    )
    labels = (
        compare_depot_totals(counts, snapshots, depots)
        .filter("book_qty IS NOT NULL")
        .selectExpr(*key_cols, "discrepancy != 0 AS wrong")
    )
    scored = predict_probability(
        features.join(labels, key_cols),
        features.join(compute_depot_totals(counts, depots), key_cols, "left_anti"),
        outcome="wrong",
        numbers=["stock_size", "movement_size", "moving_share", "was_negative"],
        categories=["depot"],
        result="risk",
    )
    return scored.select(*key_cols, "book_qty", "risk")


def predict_correction_likelihood(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    cutoff: date,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Predict the correction ``likelihood`` of each unbalanced count on or after ``cutoff``.

    Trains on earlier unbalanced counts, using site, discrepancy magnitude and sign, and presence
    of an operator note as features. Only corrections to those earlier counts are used.
    """
    daily_metrics = materialize_if_large(
        compute_daily_metrics(counts, products, snapshots, depots)
    )
    features = {
        "size": _log_magnitude("discrepancy"),
        "is_shortage": F.expr("coalesce(discrepancy > 0, false)"),
        "has_no_book": F.isnull("discrepancy"),
        "has_note": F.isnotnull("note"),
    }
    review_df = (
        attach_metrics(counts, daily_metrics, counts)
        .filter(needs_review())
        .withColumns(features)
    )
    is_before_cutoff = F.col("count_date") < cutoff
    scored = predict_probability(
        flag_corrected(review_df.filter(is_before_cutoff), corrections),
        review_df.filter(~is_before_cutoff),
        outcome="corrected",
        numbers=list(features),
        categories=["site"],
        result="likelihood",
    )
    return scored.select(*COUNT_KEY, "discrepancy", "likelihood")


def _log_magnitude(value: str) -> Column:
    """Return ``log2(1 + abs(value))`` rounded to the nearest 0.5, or 0 for null."""
    return F.expr(f"round(2 * log2(1 + abs(double(coalesce({value}, 0))))) / 2")
