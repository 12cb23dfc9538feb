"""Idempotent loads for snapshots, counts, products and corrections. Each inserts only new keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import explode_product_codes, resolve_sku
from shelftally.functions.times import stamp_load_time
from shelftally.operators.joins import join_skewed, drop_existing_keys
from shelftally.operators.keys import dedup_first_wins
from shelftally.operators.sizing import is_small
from shelftally.plans.extract import (
    COUNT_ORDER,
    load_rejected_counts,
    compute_id_frequencies,
    load_valid_counts,
)
from shelftally.plans.feeds import (
    REVIEW_FEED,
    STOCK_FEED,
    Feed,
    ValidatedWorkbooks,
    find_new_files,
)
from shelftally.schemas import (
    CORRECTIONS,
    COUNT_REJECTS,
    COUNTS,
    LEDGER,
    PRODUCTS,
    SNAPSHOTS,
    STOCKTAKE,
    WORKBOOK_REJECTS,
    Table,
)
from shelftally.session import run_concurrently
from shelftally.sources.remote import RemoteTables
from shelftally.storage.scratch import temporary_folder
from shelftally.storage.store import Store

# Deduplication order: for each key, the sheet row that sorts first is stored.
SHEET_ORDER = ("file_name", "row_no")


def load_snapshots(
    store: Store, files: DataFrame, run_time: datetime, allow_fractions: bool = False
) -> None:
    """Load new stock workbooks. Quantities must be integers unless ``allow_fractions`` is set."""

    def write_rows(df: DataFrame) -> None:
        existing = prune_snapshots_by_date(store.read(SNAPSHOTS), df)
        store.append(SNAPSHOTS, find_new_rows(df, existing, SNAPSHOTS.key, SHEET_ORDER))

    load_workbooks(store, files, STOCK_FEED, run_time, write_rows, allow_fractions)


def load_counts(store: Store, remote: RemoteTables) -> None:
    """Insert the earliest valid count for each new key.

    Every run reads the full source, so the rejects table is overwritten each time.
    """
    source = prepare_counts_load(store, remote)
    with temporary_folder(store.spark) as temp_dir:
        id_frequencies = compute_id_frequencies(source, temp_dir)
        valid_counts = load_valid_counts(source, id_frequencies)
        run_concurrently(
            store.spark,
            lambda: append_if_absent(store, COUNTS, valid_counts, COUNT_ORDER),
            lambda: store.replace(
                COUNT_REJECTS, load_rejected_counts(source, temp_dir, id_frequencies)
            ),
        )


def prepare_counts_load(store: Store, remote: RemoteTables) -> RemoteTables:
    """Return ``remote`` without the counts from closed stocktakes.

    Also enables fractional quantities in the store if the source uses them.
    """
    if remote.has_fractions:
        store.allow_fractions()
    start = get_stocktake_start(store)
    return (
        replace(remote, counts=remote.counts.filter(~is_counted_before(start)))
        if start
        else remote
    )


def get_stocktake_start(store: Store) -> datetime | None:
    """Return the cutoff at which the previous stocktake was closed, or None if there was none."""
    return store.read(STOCKTAKE).first().opened_at if store.has(STOCKTAKE) else None


def is_counted_before(cutoff: datetime) -> Column:
    """Check that ``counted_at`` is non-null and earlier than ``cutoff``."""
    return F.coalesce(F.col("counted_at") < stamp_load_time(cutoff), F.lit(False))


def sync_products(store: Store, catalogue: DataFrame, run_time: datetime) -> None:
    """Insert catalogue details for counted SKUs that are missing from the products table.

    An entry matched by its legacy code is stored under its current code, so a SKU counted before
    its code changed still has no product row.
    """
    missing_skus = find_missing_skus(store.read(COUNTS), store.read(PRODUCTS))
    matched_entries = lookup_by_either_code(catalogue, missing_skus).filter(
        "description IS NOT NULL"
    )
    products = matched_entries.withColumn("loaded_at", stamp_load_time(run_time))
    append_if_absent(store, PRODUCTS, products, order_by=["id"])


def load_corrections(store: Store, files: DataFrame, run_time: datetime) -> None:
    """Insert the count keys flagged in new review workbooks."""

    def write_rows(df: DataFrame) -> None:
        loaded_at = stamp_load_time(run_time).alias("loaded_at")
        corrections = df.select(
            *CORRECTIONS.key, loaded_at, F.expr("string(NULL) AS note")
        )
        append_if_absent(store, CORRECTIONS, corrections)

    load_workbooks(store, files, REVIEW_FEED, run_time, write_rows)


def load_workbooks(
    store: Store,
    files: DataFrame,
    feed: Feed,
    run_time: datetime,
    write_rows: Callable[[DataFrame], None],
    allow_fractions: bool = False,
) -> None:
    """Parse a feed's new files once, pass the valid rows to ``write_rows`` and update the ledger.

    The ledger is written last, so after a failure the files are reprocessed and any rows already
    stored are skipped. Rejected files are not recorded, so they are loaded once they are fixed.
    """
    if allow_fractions:
        store.allow_fractions()
    with temporary_folder(store.spark) as temp_dir:
        new_files = find_new_files(files, store.read(LEDGER), feed)
        workbooks = ValidatedWorkbooks.read(new_files, feed, allow_fractions).saved(
            temp_dir
        )
        run_concurrently(
            store.spark,
            lambda: write_rows(workbooks.valid_rows()),
            lambda: append_if_absent(store, WORKBOOK_REJECTS, workbooks.rejects()),
        )
        record_loaded_files(store, workbooks.accepted_files(), run_time)


def record_loaded_files(store: Store, files: DataFrame, run_time: datetime) -> None:
    """Append each ``feed`` and ``file_name`` to the ledger. Assumes they are not yet recorded."""
    file_keys = files.select(*LEDGER.key).distinct()
    store.append(LEDGER, file_keys.withColumn("loaded_at", stamp_load_time(run_time)))


def append_if_absent(
    store: Store, table: Table, df: DataFrame, order_by: Sequence[str] = ()
) -> None:
    """Append the first row of ``df`` for each key that is not already in ``table``."""
    store.append(table, find_new_rows(df, store.read(table), table.key, order_by))


def find_new_rows(
    df: DataFrame, existing: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of ``df`` for each key that is not in ``existing``."""
    if is_small(existing):
        return dedup_first_wins(drop_existing_keys(df, existing, key), key, order_by)
    # Deduplicate before the shuffle join to remove key skew and let it reuse the partitioning.
    return drop_existing_keys(dedup_first_wins(df, key, order_by), existing, key)


def prune_snapshots_by_date(snapshots: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``snapshots`` to the dates in ``incoming``. Small tables are returned unfiltered.

    A batch covers only a few days of a long history. Filtering on literal dates, one per calendar
    day, lets the scan skip the files for all other dates.
    """
    if is_small(snapshots):
        return snapshots
    dates = incoming.agg(F.collect_set("snapshot_date")).first()[0]
    return snapshots.filter(F.col("snapshot_date").isin(dates))


def find_missing_skus(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the counted SKUs that have no row in ``products``."""
    return counts.select("sku").distinct().join(products, "sku", "left_anti")


def lookup_by_either_code(catalogue: DataFrame, skus: DataFrame) -> DataFrame:
    """Return entries whose current or legacy code is in ``skus``, once per ``matched_code``.

    Exploding each entry into one row per code turns the OR condition into an equi-join.
    """
    entries_by_code = catalogue.select(
        explode_product_codes().alias("matched_code"),
        "id",
        resolve_sku().alias("sku"),
        "alt_code",
        "description",
    )
    lookup_codes = skus.selectExpr("sku AS matched_code")
    return join_skewed(
        entries_by_code, lookup_codes, ["matched_code"], "left_semi", salt_by=["id"]
    )
