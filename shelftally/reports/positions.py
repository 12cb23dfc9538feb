"""Reports on stock positions.

A position is one SKU at one site, compared with book stock on its latest count date. The
discrepancy report repeats a discrepancy on every contributing count row. These reports have one
row per position, so discrepancies can be summed and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftally.functions.stock import DEPOTS, DepotMapping, needs_review, site_to_depot
from shelftally.operators.joins import join_skewed
from shelftally.operators.keys import dedup_last_wins
from shelftally.operators.skew import HotKeys
from shelftally.plans.reconcile import (
    compare_totals,
    exclude_corrected,
    compute_site_totals,
)
from shelftally.storage.scratch import materialize_if_large


def compare_positions(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return every position with its totals, product, depot, book quantity and discrepancy."""
    return compare_totals(compute_site_totals(counts), products, snapshots, depots)


def classify_positions(positions: DataFrame) -> DataFrame:
    """Assign each position a ``status``: 'balanced', 'shortage', 'surplus' or 'no_book'."""
    status_sql = """CASE WHEN discrepancy IS NULL THEN 'no_book'
                     WHEN discrepancy = 0 THEN 'balanced'
                     WHEN discrepancy > 0 THEN 'shortage'
                     ELSE 'surplus' END AS status"""
    return positions.selectExpr(
        "sku",
        "site",
        "counted_qty",
        "count_date",
        "book_qty",
        "discrepancy",
        "count_rows",
        status_sql,
    )


def site_accuracy(positions: DataFrame) -> DataFrame:
    """Compute the share of balanced positions and the shortage and surplus quantities per site.

    The row with a null site is the grand total.
    """
    metrics = {
        "positions": "count(*)",
        "balanced": "count_if(discrepancy = 0)",
        "shortages": "count_if(discrepancy > 0)",
        "surpluses": "count_if(discrepancy < 0)",
        "no_book": "count_if(discrepancy IS NULL)",
        "shortage_qty": "sum(greatest(discrepancy, 0))",
        "surplus_qty": "sum(greatest(-discrepancy, 0))",
    }
    by_site = positions.groupBy("site").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    overall = by_site.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics)
    )
    return by_site.unionByName(overall, allowMissingColumns=True).withColumn(
        "accuracy", F.expr("try_divide(balanced, positions - no_book)")
    )


def find_open_positions(
    positions: DataFrame, counts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return positions with a non-zero discrepancy and uncorrected counts (``open_counts``)."""
    uncorrected = exclude_corrected(counts, corrections)
    open_counts = uncorrected.groupBy("sku", "site").agg(
        F.count("*").alias("open_counts")
    )
    return positions.filter("discrepancy != 0").join(open_counts, ["sku", "site"])


def get_top_discrepancies(
    positions: DataFrame, counts: DataFrame, corrections: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each site's ``top_n`` largest open discrepancies, with their rank as ``priority``.

    Spark applies the rank limit before the shuffle, so a task emits at most ``top_n`` rows per site.
    """
    rank_window = Window.partitionBy("site").orderBy(F.abs("discrepancy").desc(), "sku")
    metric_cols = ("counted_qty", "book_qty", "discrepancy", "open_counts")
    return (
        find_open_positions(positions, counts, corrections)
        .withColumn("priority", F.row_number().over(rank_window))
        .filter(F.col("priority") <= top_n)
        .select("site", "priority", "sku", "description", *metric_cols)
    )


def estimate_discrepancy_quantiles(
    positions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate absolute discrepancy quantiles per site, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(F.abs("discrepancy"), [0.5, 0.9, 0.99], accuracy)
    return (
        positions.filter("discrepancy != 0")
        .groupBy("site")
        .agg(F.count("*").alias("positions"), quantiles.alias("q"))
        .selectExpr("site", "positions", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_positions_with_movements(
    counts: DataFrame, snapshots: DataFrame, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Return positions whose book stock changed between their first and last count dates.

    ``within_range`` is true if the counted total is between the minimum and maximum book
    quantities, in which case timing alone may explain the discrepancy. Join fan-out is limited to
    one snapshot per day for the position's SKU and depot.
    """
    site_totals = compute_site_totals(counts).withColumnRenamed(
        "count_date", "last_date"
    )
    return (
        site_totals.filter("first_date < last_date")
        .withColumn("depot", site_to_depot(depots))
        .join(snapshots, ["sku", "depot"])
        .filter("snapshot_date BETWEEN first_date AND last_date")
        .groupBy("sku", "depot", "site", "first_date", "last_date", "counted_qty")
        .agg(F.min("qty").alias("min_book_qty"), F.max("qty").alias("max_book_qty"))
        .filter("min_book_qty < max_book_qty")
        .withColumn(
            "within_range", F.expr("counted_qty BETWEEN min_book_qty AND max_book_qty")
        )
        .drop("depot")
    )


def reconcile_latest_counts(
    valid_counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return positions that do not balance using only the latest count per SKU and shelf.

    The load ignores recounts and sums counts from different operators on the same shelf. A
    discrepancy that is in the report but not here comes from those two rules, not from the stock.
    """
    sku_shelf_key = ["sku", "site", "location", "section"]
    order_cols = ["counted_at", "modified_at", "qty"]
    latest = dedup_last_wins(
        valid_counts.select(*sku_shelf_key, *order_cols), sku_shelf_key, order_cols
    )
    return (
        compare_positions(latest, products, snapshots, depots)
        .filter(needs_review())
        .withColumnRenamed("count_rows", "shelves")
        .select(
            "sku",
            "site",
            "shelves",
            "counted_qty",
            "count_date",
            "book_qty",
            "discrepancy",
        )
    )


def find_swapped_skus(positions: DataFrame, counts: DataFrame) -> DataFrame:
    """Return pairs of SKUs on the same shelf whose shortage and surplus offset exactly.

    The absolute discrepancy is part of the join key, so the join produces only offsetting pairs.
    """
    shelf_key = ["site", "location", "section"]
    position_key = ["sku", "site"]
    discrepancies = positions.filter("discrepancy != 0").select(
        *position_key, "discrepancy"
    )
    sku_shelves = counts.select("sku", *shelf_key).distinct()
    joined = join_skewed(
        sku_shelves,
        discrepancies,
        position_key,
        "inner",
        hot=HotKeys(counts, position_key),
    )
    candidates = materialize_if_large(joined).withColumn("qty", F.abs("discrepancy"))
    shortages = candidates.filter("discrepancy > 0").selectExpr(
        *shelf_key, "qty", "sku AS short_sku"
    )
    surpluses = candidates.filter("discrepancy < 0").selectExpr(
        *shelf_key, "qty", "sku AS over_sku"
    )
    return (
        join_skewed(shortages, surpluses, [*shelf_key, "qty"], "inner")
        .groupBy("site", "short_sku", "over_sku", "qty")
        .agg(F.count("*").alias("shared_places"))
    )
