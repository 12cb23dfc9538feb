"""Entry points for individual steps of the nightly job, each taking (``spark``, ``data_dir``).

Use them to trace where a quantity came from or to preview what the next run will add.
As in ``plans.queries``, the input directory is never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.functions.file_names import is_workbook_name
from shelftally.operators import keys
from shelftally.plans import export, feeds, loads, reconcile
from shelftally.plans.extract import COUNT_ORDER, load_valid_counts
from shelftally.plans.nightly import Sources, Stage, update_store
from shelftally.plans.queries import RUN_TIME
from shelftally.schemas import (
    CATALOGUE,
    CORRECTIONS,
    COUNT_KEY,
    COUNTS,
    LEDGER,
    PRODUCTS,
    REVIEW_FILES,
    SNAPSHOTS,
    STOCK_FILES,
)
from shelftally.sources.remote import RemoteTables
from shelftally.sources.tables import read_tables
from shelftally.storage.store import Store


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks that the next run will read."""
    ledger, *file_tables = read_tables(
        spark, data_dir, LEDGER, STOCK_FILES, REVIEW_FILES
    )
    pending_files = feeds.union_feeds(
        lambda files, feed: feeds.find_new_files(files, ledger, feed), *file_tables
    )
    return pending_files.filter(is_workbook_name("file_name")).drop("content")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows from all stock workbooks, with their source file and row number."""
    (files,) = read_tables(spark, data_dir, STOCK_FILES)
    return feeds.ValidatedWorkbooks.read(files, feeds.STOCK_FEED).valid_rows()


def keep_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid flagged rows from all review workbooks, with their source file and row number."""
    (files,) = read_tables(spark, data_dir, REVIEW_FILES)
    return feeds.ValidatedWorkbooks.read(files, feeds.REVIEW_FEED).valid_rows()


def record_loaded_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the stock and review workbooks and return the updated file ledger."""
    store = Store.starting_from(spark, data_dir)
    sources = Sources(*read_tables(spark, data_dir, STOCK_FILES, REVIEW_FILES))
    update_store(store, sources, run_time, skip={Stage.COUNTS, Stage.PRODUCTS})
    return store.read(LEDGER)


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid submitted counts, keeping the earliest per key."""
    return keys.dedup_first_wins(
        _read_valid_counts(spark, data_dir), COUNT_KEY, COUNT_ORDER
    )


def append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts that the next run will append."""
    (stored_counts,) = read_tables(spark, data_dir, COUNTS)
    return loads.find_new_rows(
        _read_valid_counts(spark, data_dir), stored_counts, COUNT_KEY, COUNT_ORDER
    )


def lookup_by_either_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entries found by the product sync and the code each matched on."""
    catalogue, counts, products = read_tables(
        spark, data_dir, CATALOGUE, COUNTS, PRODUCTS
    )
    return loads.lookup_by_either_code(
        catalogue, loads.find_missing_skus(counts, products)
    )


def site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counted quantity per SKU and site."""
    return reconcile.compute_site_totals(*read_tables(spark, data_dir, COUNTS))


def match_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book quantity and discrepancy for each SKU, site and count date."""
    metrics = reconcile.compute_daily_metrics(
        *read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS)
    )
    qty_cols = ("total_counted_qty", "book_qty", "discrepancy")
    return metrics.select(
        "sku", "site", "count_date", "depot", "has_product", *qty_cols
    )


def exclude_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored counts with no matching correction, whether or not they have a discrepancy."""
    tables = read_tables(spark, data_dir, COUNTS, CORRECTIONS)
    return reconcile.exclude_corrected(*tables).select(COUNTS.columns)


def review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with review sheet headers and an empty flag column first."""
    tables = read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS, CORRECTIONS)
    return export.review_sheet(reconcile.reconcile(*tables)).toDF(
        *export.SHEET_HEADERS.values()
    )


def _read_valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_valid_counts(RemoteTables.from_folder(spark, data_dir))
