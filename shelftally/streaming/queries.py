"""Entry points taking (``spark``, ``data_dir``) that stream from a directory of Parquet tables.

Each function streams its input table into a new store under the checkpoint directory, processes
all available data, and returns the resulting table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftally.plans.queries import RUN_TIME
from shelftally.schemas import (
    CATALOGUE,
    CORRECTIONS,
    COUNT_ACTIVITY,
    COUNTS,
    LIVE_DISCREPANCIES,
    PRODUCTS,
    REVIEW_FILES,
    SITES,
    SNAPSHOTS,
    SOURCE_COUNTS,
    STOCK_FILES,
    USERS,
)
from shelftally.sources.remote import RemoteTables
from shelftally.sources.tables import read_tables, stream_table
from shelftally.storage.scratch import new_scratch_path
from shelftally.storage.store import Store
from shelftally.streaming import loads, monitors
from shelftally.streaming.batches import StreamConfig

# Limits reprocessing after a failure when a stream starts with a large backlog.
_FILES_PER_BATCH = 10_000


def stream_stock_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream the stock workbooks and return the snapshots table."""
    store = Store.starting_from(spark, data_dir)
    files_df = stream_table(spark, data_dir, STOCK_FILES, _FILES_PER_BATCH)
    loads.stream_stock_files(
        store, files_df, _available_now_config(store), run_time
    ).awaitTermination()
    return store.read(SNAPSHOTS)


def stream_review_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream the review workbooks and return the corrections table."""
    store = Store.starting_from(spark, data_dir)
    files_df = stream_table(spark, data_dir, REVIEW_FILES, _FILES_PER_BATCH)
    loads.stream_review_files(
        store, files_df, _available_now_config(store), run_time
    ).awaitTermination()
    return store.read(CORRECTIONS)


def stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the submitted counts and return the counts table."""
    store = Store.starting_from(spark, data_dir)
    remote = _open_remote_stream(spark, data_dir)
    loads.stream_counts(store, remote, _available_now_config(store)).awaitTermination()
    return store.read(COUNTS)


def stream_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all counts into an empty store and return the discrepancies per SKU and site."""
    store = Store(spark, new_scratch_path(spark, "store"))
    products_df, snapshots_df = read_tables(spark, data_dir, PRODUCTS, SNAPSHOTS)
    monitors.stream_discrepancies(
        store,
        _open_remote_stream(spark, data_dir),
        products_df,
        snapshots_df,
        _available_now_config(store),
    ).awaitTermination()
    return store.read(LIVE_DISCREPANCIES)


def stream_count_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all submitted counts and return the counting activity per site and hour."""
    store = Store(spark, new_scratch_path(spark, "store"))
    submitted_df = stream_table(spark, data_dir, SOURCE_COUNTS, _FILES_PER_BATCH)
    monitors.stream_count_activity(
        store, submitted_df, _available_now_config(store)
    ).awaitTermination()
    return store.read(COUNT_ACTIVITY)


def _open_remote_stream(spark: SparkSession, data_dir: str) -> RemoteTables:
    counts_df = stream_table(spark, data_dir, SOURCE_COUNTS, _FILES_PER_BATCH)
    return RemoteTables(
        counts_df, *read_tables(spark, data_dir, CATALOGUE, SITES, USERS)
    )


def _available_now_config(store: Store) -> StreamConfig:
    return StreamConfig(checkpoint=f"{store.root}/progress")
