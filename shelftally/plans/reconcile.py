"""Reconcile counts against book stock and build the discrepancy report.

Totals, products and book stock are joined after aggregating by SKU and site, which avoids skew.
Individual counts are shuffled once, with hot SKUs salted, to join the results and corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftally.functions.stock import (
    DEPOTS,
    DepotMapping,
    needs_review,
    signed_discrepancy,
    site_to_depot,
)
from shelftally.functions.text import truncate_description
from shelftally.functions.times import calendar_day
from shelftally.operators.joins import CoPartitioner, apply_bloom_filter, join_skewed
from shelftally.operators.sizing import is_small
from shelftally.operators.skew import HotKeys
from shelftally.schemas import COUNT_KEY, FINAL_REPORT, SNAPSHOTS
from shelftally.storage.scratch import materialize_if_large

REPORT_COLUMNS = tuple(FINAL_REPORT.columns)

_DAILY_KEY = ("sku", "site", "count_date")


def reconcile(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return uncorrected counts whose same-day book stock is missing or differs from the site total.

    The total covers all days, locations and operators for the SKU and site, including corrected
    counts. ``discrepancy`` is therefore repeated across counts and must not be summed.
    """
    # A single scan of the counts provides the totals, the required snapshot dates and the hot SKUs.
    reportable = counts.filter("sku IS NOT NULL AND site IS NOT NULL")
    daily_counts = materialize_if_large(aggregate_daily_counts(reportable, depots))
    discrepancies = compute_daily_metrics(
        counts, products, snapshots, depots, daily_counts
    ).filter(needs_review())
    if is_small(corrections):
        joined = attach_metrics(counts, discrepancies, counts, "inner", daily_counts)
        flagged = flag_corrected(joined, corrections)
    else:
        partitioner = CoPartitioner(counts, ["sku", "site"], COUNT_KEY, daily_counts)
        dated_counts = partitioner.by_key(counts).withColumn(
            "count_date", calendar_day("counted_at")
        )
        joined = dated_counts.join(
            partitioner.by_group(discrepancies), [*_DAILY_KEY, partitioner.PARTITION]
        )
        flagged = flag_corrected(
            joined, partitioner.by_key(corrections), partitioner.PARTITION
        )
    return project_report(flagged.filter("NOT corrected"))


def format_report_for_display(report: DataFrame) -> DataFrame:
    """Truncate long descriptions so the report fits on screen."""
    return report.withColumn("description", truncate_description("description"))


def compute_site_totals(counts: DataFrame) -> DataFrame:
    """Compute ``counted_qty``, ``count_rows`` and the first and last count dates per SKU and site."""
    count_date = calendar_day("counted_at")
    return counts.groupBy("sku", "site").agg(
        F.sum("qty").alias("counted_qty"),
        F.count("*").alias("count_rows"),
        F.min(count_date).alias("first_date"),
        F.max(count_date).alias("count_date"),
    )


def compare_totals(
    totals: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Compare each ``compute_site_totals`` row with the book stock on its latest count date."""
    enriched = attach_products(totals, products).withColumn(
        "depot", site_to_depot(depots)
    )
    return compute_discrepancy(match_snapshot(enriched, snapshots), "counted_qty")


def aggregate_daily_counts(
    counts: DataFrame, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Aggregate ``day_qty`` and row ``count`` by SKU, site and ``count_date``, and add ``depot``."""
    count_date = calendar_day("counted_at").alias("count_date")
    daily_counts = counts.groupBy("sku", "site", count_date).agg(
        F.sum("qty").alias("day_qty"), F.count("*").alias("count")
    )
    return daily_counts.withColumn("depot", site_to_depot(depots))


def compute_daily_totals(
    counts: DataFrame, products: DataFrame, depots: DepotMapping = DEPOTS
) -> DataFrame:
    """Return the depot, product and total across all days for each SKU, site and ``count_date``."""
    return _with_total_and_product(aggregate_daily_counts(counts, depots), products)


def compute_daily_metrics(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    depots: DepotMapping = DEPOTS,
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``compute_daily_totals`` rows with each day's ``book_qty`` and ``discrepancy``.

    Pass a materialized ``aggregate_daily_counts`` result as ``daily_counts`` to avoid recomputing it.
    """
    if daily_counts is None:
        daily_counts = aggregate_daily_counts(counts, depots)
        snapshot_keys = counts.select(
            "sku", calendar_day("counted_at"), site_to_depot(depots)
        )
    else:
        snapshot_keys = daily_counts.select("sku", "count_date", "depot")
    # Each SKU has daily snapshots, but only the few dates on which it was counted need shuffling.
    filtered_snapshots = apply_bloom_filter(
        snapshots, snapshot_keys.toDF(*SNAPSHOTS.key), SNAPSHOTS.key
    )
    # Join products last to avoid shuffling their descriptions in the snapshot join.
    matched = match_snapshot(daily_counts, filtered_snapshots)
    return compute_discrepancy(
        _with_total_and_product(matched, products), "total_counted_qty"
    )


def _with_total_and_product(daily_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the site total and product details, sharing one shuffle by SKU for the window and join."""
    total = F.sum("day_qty").over(Window.partitionBy("sku", "site"))
    totals = daily_counts.repartition("sku").withColumn("total_counted_qty", total)
    return attach_products(totals.drop("day_qty", "count"), products)


def attach_products(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Left join products on SKU to add ``alt_code``, ``description`` and ``has_product``."""
    product_details = products.selectExpr(
        "sku", "alt_code", "description", "true AS has_product"
    )
    return totals.join(product_details, "sku", "left").fillna({"has_product": False})


def match_snapshot(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``book_qty`` by SKU, depot and exact ``count_date``, with no fallback to other dates."""
    book_stock = snapshots.selectExpr(
        "sku", "depot", "snapshot_date AS count_date", "qty AS book_qty"
    )
    return totals.join(book_stock, ["sku", "depot", "count_date"], "left")


def compute_discrepancy(matched: DataFrame, counted_qty_col: str) -> DataFrame:
    """Add ``discrepancy``, first setting ``book_qty`` to null for SKUs with no product record."""
    masked = matched.withColumn("book_qty", F.expr("if(has_product, book_qty, NULL)"))
    return masked.withColumn("discrepancy", signed_discrepancy(counted_qty_col))


def attach_metrics(
    counts: DataFrame,
    metrics: DataFrame,
    source_table: DataFrame,
    how: str = "left",
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``metrics`` to each count on SKU, site and count date.

    Hot SKUs are detected in ``source_table``, the stored table that ``counts`` came from, or in
    its ``aggregate_daily_counts`` result if passed as ``daily_counts``.
    """
    dated_counts = counts.withColumn("count_date", calendar_day("counted_at"))
    hot_keys = HotKeys(source_table, ["sku", "site"], daily_counts)
    return join_skewed(
        dated_counts, metrics, _DAILY_KEY, how, salt_by=COUNT_KEY, hot=hot_keys
    )


def exclude_corrected(counts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return counts with no matching correction. Corrections never expire."""
    return counts.join(corrections, list(COUNT_KEY), "left_anti")


def flag_corrected(
    counts: DataFrame, corrections: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Add a ``corrected`` flag that is true for counts with a matching correction."""
    join_keys = [*COUNT_KEY, *extra_join_keys]
    correction_flags = corrections.selectExpr(*join_keys, "true AS corrected")
    return counts.join(correction_flags, join_keys, "left").fillna({"corrected": False})


def assess_counts(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return all counts with their daily metrics and the ``corrected`` and ``is_open`` flags."""
    metrics = compute_daily_metrics(counts, products, snapshots, depots)
    joined = attach_metrics(flag_corrected(counts, corrections), metrics, counts)
    return joined.withColumn("is_open", needs_review() & ~F.col("corrected"))


def project_report(df: DataFrame) -> DataFrame:
    """Select the report columns. Depot and snapshot date are null when ``book_qty`` is null."""
    column_exprs = {
        "counted_qty": "qty",
        "depot": "if(book_qty IS NULL, NULL, depot)",
        "snapshot_date": "if(book_qty IS NULL, NULL, count_date)",
    }
    return df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in REPORT_COLUMNS)
    )
