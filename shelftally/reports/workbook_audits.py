"""Audits of workbook folder contents and the load outcome of each file and row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.file_names import date_from_file_name, is_workbook_name
from shelftally.operators.joins import join_skewed
from shelftally.operators.keys import dedup_first_wins
from shelftally.plans.feeds import (
    STOCK_FEED,
    Feed,
    ValidatedWorkbooks,
    get_loaded_files,
    find_new_files,
    union_feeds,
)
from shelftally.plans.loads import SHEET_ORDER, prune_snapshots_by_date
from shelftally.schemas import LEDGER, SNAPSHOTS
from shelftally.sources.workbooks import read_cells


def scan_workbooks(stock_files: DataFrame, review_files: DataFrame) -> DataFrame:
    """Return every cell in the first sheet of each readable workbook, with its column header."""

    def read_feed_cells(files: DataFrame, feed: Feed) -> DataFrame:
        return read_cells(files.filter(is_workbook_name("file_name")))

    return union_feeds(read_feed_cells, stock_files, review_files)


def check_workbooks(stock_files: DataFrame, review_files: DataFrame) -> DataFrame:
    """Return the validation result for every workbook, whether or not it has been loaded."""
    return union_feeds(
        lambda files, feed: ValidatedWorkbooks.read(files, feed).files(),
        stock_files,
        review_files,
    )


def classify_file_status(
    stock_files: DataFrame, review_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Classify each file and ledger entry as 'new', 'loaded', 'edited', 'gone' or 'ignored'.

    A file is 'edited' if it was modified after it was loaded.
    """

    def select_file_metadata(files: DataFrame, feed: Feed) -> DataFrame:
        return files.select("file_name", "modified_at")

    status = (
        F.when(F.isnull("modified_at"), "gone")
        .when(~is_workbook_name("file_name"), "ignored")
        .when(F.isnull("recorded"), "new")
        .when(F.expr("modified_at > loaded_at"), "edited")
        .otherwise("loaded")
    )
    return (
        union_feeds(select_file_metadata, stock_files, review_files)
        .join(ledger.withColumn("recorded", F.lit(True)), list(LEDGER.key), "full")
        .select(*LEDGER.key, status.alias("status"), "modified_at", "loaded_at")
    )


def audit_stock_load(
    stock_files: DataFrame, ledger: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count the invalid, already stored, duplicate and added rows in each new stock workbook."""
    key_cols = list(SNAPSHOTS.key)
    workbooks = ValidatedWorkbooks.read(
        find_new_files(stock_files, ledger, STOCK_FEED), STOCK_FEED
    ).saved()
    valid_rows = workbooks.valid_rows()
    stored_keys = prune_snapshots_by_date(snapshots, valid_rows).selectExpr(
        *key_cols, "true AS is_stored"
    )
    valid_rows = join_skewed(valid_rows, stored_keys, key_cols)

    valid_per_file = valid_rows.groupBy("file_name").agg(
        F.count("*").alias("valid_rows"), F.count("is_stored").alias("stored_rows")
    )
    new_keys = (
        valid_rows.filter("is_stored IS NULL")
        .groupBy(*key_cols)
        .agg(F.expr("min(file_name) file_name"))
    )
    added_per_file = new_keys.groupBy("file_name").agg(F.count("*").alias("added_rows"))
    return (
        workbooks.accepted_files()
        .join(valid_per_file, "file_name", "left")
        .join(added_per_file, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "snapshot_date",
            "data_rows",
            "data_rows - valid_rows AS invalid_rows",
            "stored_rows",
            "valid_rows - stored_rows - added_rows AS repeated_rows",
            "added_rows",
        )
    )


def find_snapshot_conflicts(stock_files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find keys whose quantity differs between workbook rows or from the stored snapshot.

    A load would hide these conflicts by deduplicating on the key.
    """
    key_cols = list(SNAPSHOTS.key)
    return (
        ValidatedWorkbooks.read(stock_files, STOCK_FEED)
        .valid_rows()
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("sheet_rows"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
        )
        .join(snapshots.withColumnRenamed("qty", "stored_qty"), key_cols, "left")
        .filter("min_qty != max_qty OR stored_qty != min_qty")
    )


def detect_snapshot_drift(stock_files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the rows that a reset would keep, change, add or lose, per snapshot date.

    Run this before a reset: book stock cannot be reloaded once its workbook has been removed.
    """
    reloaded = dedup_first_wins(
        ValidatedWorkbooks.read(stock_files, STOCK_FEED).valid_rows(),
        SNAPSHOTS.key,
        SHEET_ORDER,
    )
    return (
        snapshots.withColumnRenamed("qty", "stored_qty")
        .join(reloaded, list(SNAPSHOTS.key), "full")
        .groupBy("snapshot_date")
        .agg(
            F.expr("count_if(qty = stored_qty) AS kept_rows"),
            F.expr("count_if(qty != stored_qty) AS changed_rows"),
            F.expr("count_if(stored_qty IS NULL) AS added_rows"),
            F.expr("count_if(qty IS NULL) AS lost_rows"),
        )
    )


def compute_daily_book_totals(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute control totals per snapshot date: row count, total quantity and ledger file count."""
    snapshot_date = date_from_file_name("file_name").alias("snapshot_date")
    loaded_files = (
        get_loaded_files(ledger, STOCK_FEED).select("file_name", snapshot_date).dropna()
    )
    return (
        snapshots.unionByName(loaded_files, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            F.count("sku").alias("row_count"),
            F.expr("coalesce(sum(qty), 0) AS total_qty"),
            F.count("file_name").alias("ledger_files"),
        )
    )
