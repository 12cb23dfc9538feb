"""Job entry points that take (``spark``, ``data_dir``) and run on a directory of Parquet tables.

The input directory is never modified. Jobs that write use a scratch store in the checkpoint
directory, seeded from the stored input tables, so each call is a dry run of the nightly job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.plans import changes, closing, extract, landing, loads, merges
from shelftally.plans import reconcile as report
from shelftally.plans.feeds import (
    ValidatedWorkbooks,
    get_invalid_rows,
    find_new_files,
    union_feeds,
)
from shelftally.schemas import (
    CATALOGUE,
    CORRECTIONS,
    COUNT_REJECTS,
    COUNTS,
    LEDGER,
    PRODUCTS,
    REVIEW_FILES,
    SNAPSHOTS,
    STOCK_FILES,
    WORKBOOK_REJECTS,
)
from shelftally.sources.remote import JdbcConfig, RemoteTables
from shelftally.sources.tables import read_tables
from shelftally.storage.scratch import new_scratch_path
from shelftally.storage.store import Store

# Fixed defaults keep dry runs reproducible: the morning after the stocktake and a month-end cutoff.
RUN_TIME = datetime(2024, 4, 14, 6)
CLOSING_TIME = datetime(2024, 4, 1)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discrepancy report from the stored tables."""
    return report.reconcile(
        *read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS, CORRECTIONS)
    )


def report_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancy report with long descriptions truncated."""
    return report.format_report_for_display(reconcile(spark, data_dir))


def load_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new stock workbooks and return the updated snapshots table."""
    store = Store.starting_from(spark, data_dir)
    loads.load_snapshots(store, *read_tables(spark, data_dir, STOCK_FILES), run_time)
    return store.read(SNAPSHOTS)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load submitted counts and return the updated counts table."""
    store = Store.starting_from(spark, data_dir)
    loads.load_counts(store, RemoteTables.from_folder(spark, data_dir))
    return store.read(COUNTS)


def sync_products(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fetch product details for counted SKUs and return the updated products table."""
    store = Store.starting_from(spark, data_dir)
    loads.sync_products(store, *read_tables(spark, data_dir, CATALOGUE), run_time)
    return store.read(PRODUCTS)


def load_corrections(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new review workbooks and return the updated corrections table."""
    store = Store.starting_from(spark, data_dir)
    loads.load_corrections(store, *read_tables(spark, data_dir, REVIEW_FILES), run_time)
    return store.read(CORRECTIONS)


def close_stocktake(
    spark: SparkSession, data_dir: str, cutoff: datetime = CLOSING_TIME
) -> DataFrame:
    """Archive counts before ``cutoff`` and return the closed and current stocktake reports."""
    live_store = Store.starting_from(spark, data_dir)
    archive_store = Store(spark, new_scratch_path(spark, "archive"))
    return closing.close_stocktake(
        live_store, archive_store, RemoteTables.from_folder(spark, data_dir), cutoff
    )


def mirror_remote(
    spark: SparkSession,
    data_dir: str,
    database: JdbcConfig | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Copy the remote tables from ``database`` (or ``data_dir`` if unset) and profile the copy."""
    store = Store(spark, folder or new_scratch_path(spark, "landing"))
    source = database or RemoteTables.from_folder(spark, data_dir)
    return landing.profile_columns(landing.mirror_remote(store, source))


def extract_counts(
    spark: SparkSession, data_dir: str, database: JdbcConfig | None = None
) -> DataFrame:
    """Land and return all submitted counts from ``database`` (or ``data_dir`` if unset)."""
    source = database or RemoteTables.from_folder(spark, data_dir)
    return extract.extract_counts(spark, source, new_scratch_path(spark, "landing"))


def rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine submitted counts that fail validation."""
    enriched = extract.enrich_counts(RemoteTables.from_folder(spark, data_dir))
    store = Store.starting_from(spark, data_dir)
    return store.replace(COUNT_REJECTS, extract.filter_rejected_counts(enriched))


def invalid_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejects from the stock and review feeds and return the invalid rows."""
    store = Store.starting_from(spark, data_dir)
    rejects = union_feeds(
        lambda files, feed: ValidatedWorkbooks.read(
            find_new_files(files, store.read(LEDGER), feed), feed
        ).rejects(),
        *read_tables(spark, data_dir, STOCK_FILES, REVIEW_FILES),
    )
    return get_invalid_rows(store.replace(WORKBOOK_REJECTS, rejects))


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edits and recounts and return the updated counts table."""
    store = Store.starting_from(spark, data_dir)
    return merges.upsert_counts(store, RemoteTables.from_folder(spark, data_dir))


def upsert_products(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert catalogue changes and return the updated products table."""
    store = Store.starting_from(spark, data_dir)
    return merges.upsert_products(
        store, *read_tables(spark, data_dir, CATALOGUE), run_time
    )
