"""Report entry points, each called with (``spark``, ``data_dir``).

``data_dir`` is a directory of Parquet tables or the root of a store.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.plans.extract import enrich_counts, load_valid_counts
from shelftally.plans.queries import RUN_TIME
from shelftally.plans.reconcile import assess_counts, reconcile
from shelftally.reports import (
    activity,
    books,
    causes,
    codes,
    constraints,
    count_audits,
    count_quality,
    depots,
    history,
    marks,
    positions,
    recounts,
    reviews,
    unmatched,
    workbook_audits,
)
from shelftally.schemas import (
    CATALOGUE,
    CORRECTIONS,
    COUNTS,
    LEDGER,
    PRODUCTS,
    REVIEW_FILES,
    SNAPSHOTS,
    SOURCE_COUNTS,
    STOCK_FILES,
    STORE_TABLES,
)
from shelftally.sources.remote import RemoteTables
from shelftally.sources.tables import read_tables

# Workbook and load audits.


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workbook cell with its column header."""
    return workbook_audits.scan_workbooks(
        *read_tables(spark, data_dir, STOCK_FILES, REVIEW_FILES)
    )


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook and report the reason if it cannot be loaded."""
    return workbook_audits.check_workbooks(
        *read_tables(spark, data_dir, STOCK_FILES, REVIEW_FILES)
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are pending, modified since loading or missing."""
    tables = read_tables(spark, data_dir, STOCK_FILES, REVIEW_FILES, LEDGER)
    return workbook_audits.classify_file_status(*tables)


def stock_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load outcomes of the rows in each new stock workbook."""
    tables = read_tables(spark, data_dir, STOCK_FILES, LEDGER, SNAPSHOTS)
    return workbook_audits.audit_stock_load(*tables)


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting book quantities across the workbooks and the store."""
    return workbook_audits.find_snapshot_conflicts(
        *read_tables(spark, data_dir, STOCK_FILES, SNAPSHOTS)
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a reset would change each day's book stock."""
    return workbook_audits.detect_snapshot_drift(
        *read_tables(spark, data_dir, STOCK_FILES, SNAPSHOTS)
    )


def daily_book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals of the stored book stock."""
    return workbook_audits.compute_daily_book_totals(
        *read_tables(spark, data_dir, SNAPSHOTS, LEDGER)
    )


def count_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load outcomes of each site's source counts."""
    (stored,) = read_tables(spark, data_dir, COUNTS)
    return count_audits.audit_count_load(_read_enriched_counts(spark, data_dir), stored)


def source_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the stored counts and the current source."""
    (stored,) = read_tables(spark, data_dir, COUNTS)
    return count_audits.detect_source_count_drift(
        _read_enriched_counts(spark, data_dir), stored
    )


def check_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unique key and not-null constraints of each table in the store."""
    tables = read_tables(spark, data_dir, *STORE_TABLES)
    return constraints.check_constraints(dict(zip(STORE_TABLES, tables)))


# Positions and depots.


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU and site with book stock, including balanced positions."""
    return positions.classify_positions(_read_compared_positions(spark, data_dir))


def site_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock record accuracy per site and overall."""
    return positions.site_accuracy(_read_compared_positions(spark, data_dir))


def top_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's 20 largest open discrepancies."""
    tables = read_tables(spark, data_dir, COUNTS, CORRECTIONS)
    return positions.get_top_discrepancies(
        _read_compared_positions(spark, data_dir), *tables
    )


def approx_discrepancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute discrepancy quantiles per site."""
    return positions.estimate_discrepancy_quantiles(
        _read_compared_positions(spark, data_dir)
    )


def moving_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs counted over several days while their book stock changed."""
    return positions.find_positions_with_movements(
        *read_tables(spark, data_dir, COUNTS, SNAPSHOTS)
    )


def mixed_up_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of SKUs on the same shelf that were probably swapped."""
    (counts,) = read_tables(spark, data_dir, COUNTS)
    return positions.find_swapped_skus(
        _read_compared_positions(spark, data_dir), counts
    )


def reconcile_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies after aggregating counts by depot."""
    return depots.reconcile_by_depot(_read_compared_depots(spark, data_dir))


def reconcile_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies using only the latest count per SKU and shelf."""
    tables = read_tables(spark, data_dir, PRODUCTS, SNAPSHOTS)
    return positions.reconcile_latest_counts(
        _read_valid_counts(spark, data_dir), *tables
    )


def offsetting_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest book transfers for SKUs with a shortage in one depot and a surplus in another."""
    return depots.suggest_depot_transfers(_read_compared_depots(spark, data_dir))


def book_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjustments that align the latest book stock with the counts, with hold reasons."""
    return depots.compute_book_adjustments(
        *read_tables(spark, data_dir, COUNTS, SNAPSHOTS)
    )


def uncounted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book stock that has not been counted."""
    return depots.find_uncounted_stock(
        *read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS)
    )


def count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stocktake coverage per depot and day."""
    return depots.compute_count_coverage(
        *read_tables(spark, data_dir, COUNTS, SNAPSHOTS)
    )


def explain_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each open discrepancy by likely cause."""
    remote = RemoteTables.from_folder(spark, data_dir)
    return causes.explain_discrepancies(
        *_read_stocktake_tables(spark, data_dir), remote
    )


# Book stock.


def unmatched_book_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why report rows have no book quantity."""
    return unmatched.explain_unmatched_rows(*_read_stocktake_tables(spark, data_dir))


def reconcile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each count with the latest snapshot on or before its count date."""
    return unmatched.reconcile_as_of(*_read_stocktake_tables(spark, data_dir))


def book_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock movements between consecutive snapshots."""
    return books.find_book_stock_movements(*read_tables(spark, data_dir, SNAPSHOTS))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book stock snapshots from which a SKU was missing."""
    return books.find_snapshot_gaps(*read_tables(spark, data_dir, SNAPSHOTS))


def negative_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which book stock was negative."""
    return books.find_negative_stock_periods(*read_tables(spark, data_dir, SNAPSHOTS))


# Review process.


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and open rows by site, location and section."""
    return reviews.place_rollup(assess_counts(*_read_stocktake_tables(spark, data_dir)))


def review_backlog(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarize open report rows by site and age."""
    return reviews.compute_review_backlog(
        *_read_stocktake_tables(spark, data_dir), run_time.date()
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnaround time from count to correction per site."""
    return reviews.compute_review_turnaround(
        *read_tables(spark, data_dir, COUNTS, CORRECTIONS)
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each correction suppresses from the report."""
    return reviews.audit_corrections(*_read_stocktake_tables(spark, data_dir))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each count entered and left the report."""
    return history.build_report_history(*_read_stocktake_tables(spark, data_dir))


def lost_review_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unapplied flags in review workbooks, with the reason for each."""
    tables = read_tables(spark, data_dir, REVIEW_FILES, LEDGER, COUNTS, CORRECTIONS)
    return marks.find_unapplied_review_flags(*tables)


def plan_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an independent operator to recount each shelf with an open discrepancy."""
    counts, *other_tables = _read_stocktake_tables(spark, data_dir)
    return recounts.plan_recounts(reconcile(counts, *other_tables), counts)


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's workload and discrepancy rate."""
    return reviews.build_operator_scorecard(
        assess_counts(*_read_stocktake_tables(spark, data_dir))
    )


# Count quality and activity.


def double_counted_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shelves where multiple operators counted the same SKU."""
    return count_quality.find_double_counted_shelves(
        *read_tables(spark, data_dir, COUNTS)
    )


def recount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recounts in the source, which the load ignores."""
    return count_quality.build_recount_history(_read_valid_counts(spark, data_dir))


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counted quantities that are outliers for their SKU."""
    return count_quality.detect_count_outliers(*read_tables(spark, data_dir, COUNTS))


def recount_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic 2% sample of each site's counts for auditors to recount."""
    return count_quality.sample_for_recount(
        *read_tables(spark, data_dir, COUNTS), seed=seed
    )


def counting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each operator's counts."""
    return activity.sessionize_counts(*read_tables(spark, data_dir, SOURCE_COUNTS))


def approx_count_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products and shelves counted at each site."""
    return activity.estimate_distinct_counts(
        *read_tables(spark, data_dir, SOURCE_COUNTS)
    )


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for a disproportionate share of all counts."""
    return activity.find_frequent_products(
        *read_tables(spark, data_dir, SOURCE_COUNTS, CATALOGUE)
    )


# Product codes.


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counted SKUs with no product row, and whether the product sync can fetch one."""
    return codes.find_missing_products(
        *read_tables(spark, data_dir, COUNTS, PRODUCTS, CATALOGUE)
    )


def ambiguous_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that match multiple catalogue entries."""
    return codes.find_ambiguous_codes(*read_tables(spark, data_dir, CATALOGUE, COUNTS))


def suggest_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches between count-only and book-only SKUs."""
    return codes.suggest_sku_matches(*read_tables(spark, data_dir, COUNTS, SNAPSHOTS))


def current_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each legacy code to its current code."""
    return codes.resolve_current_codes(*read_tables(spark, data_dir, CATALOGUE))


def reconcile_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts with book stock for each family of recoded SKUs."""
    tables = read_tables(spark, data_dir, CATALOGUE, COUNTS, SNAPSHOTS)
    return codes.reconcile_code_families(*tables)


def _read_stocktake_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS, CORRECTIONS)


def _read_compared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.compare_positions(
        *read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS)
    )


def _read_compared_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return depots.compare_depot_totals(*read_tables(spark, data_dir, COUNTS, SNAPSHOTS))


def _read_enriched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_counts(RemoteTables.from_folder(spark, data_dir))


def _read_valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_valid_counts(RemoteTables.from_folder(spark, data_dir))
