"""Streaming loads that match the batch loads regardless of input order or batch boundaries.

A later micro-batch may contain a row that takes precedence during deduplication, such as an
earlier count that arrived late. Streamed snapshots and counts are therefore stored as provisional
rows, and each micro-batch upserts only rows that have a new key or supersede a provisional row.
There is no watermark: keys never expire.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftally.plans import loads
from shelftally.plans.extract import (
    COUNT_ORDER,
    enriched_once,
    filter_rejected_counts,
    filter_valid_counts,
)
from shelftally.plans.feeds import STOCK_FEED
from shelftally.schemas import COUNT_REJECTS, COUNTS, SNAPSHOTS, Table
from shelftally.session import run_concurrently
from shelftally.sources.remote import RemoteTables
from shelftally.storage.store import Store
from shelftally.streaming.batches import StreamConfig


def stream_stock_files(
    store: Store,
    files_df: DataFrame,
    config: StreamConfig,
    run_time: datetime | None = None,
    fractions: bool = False,
) -> StreamingQuery:
    """Load a stream of stock workbooks. ``run_time`` defaults to each batch's processing time."""

    def upsert_snapshots(df: DataFrame) -> None:
        settled_df = loads.prune_snapshots_by_date(store.read_settled(SNAPSHOTS), df)
        store.revise(
            SNAPSHOTS,
            select_rows_to_upsert(store, SNAPSHOTS, df, settled_df, loads.SHEET_ORDER),
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_time = run_time or datetime.now()
        loads.load_workbooks(
            store, batch_df, STOCK_FEED, batch_time, upsert_snapshots, fractions
        )

    return config.start(files_df, process_batch)


def stream_review_files(
    store: Store,
    files_df: DataFrame,
    config: StreamConfig,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Load a stream of review workbooks. Corrections are key-only, so the load is insert-only."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        loads.load_corrections(store, batch_df, run_time or datetime.now())

    return config.start(files_df, process_batch)


def stream_counts(
    store: Store, remote: RemoteTables, config: StreamConfig
) -> StreamingQuery:
    """Load submitted counts from the streaming DataFrame ``remote.counts``."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with enriched_once(
            loads.prepare_counts_load(store, replace(remote, counts=batch_df))
        ) as enriched_df:
            run_concurrently(
                store.spark,
                lambda: store.revise(
                    COUNTS, select_counts_to_upsert(store, enriched_df)
                ),
                lambda: store.append(
                    COUNT_REJECTS, filter_rejected_counts(enriched_df), batch_label
                ),
            )

    return config.start(remote.counts, process_batch)


def select_counts_to_upsert(store: Store, enriched_df: DataFrame) -> DataFrame:
    """Apply ``select_rows_to_upsert`` to the valid counts in a micro-batch."""
    settled_df = store.read_settled(COUNTS)
    return select_rows_to_upsert(
        store, COUNTS, filter_valid_counts(enriched_df), settled_df, COUNT_ORDER
    )


def select_rows_to_upsert(
    store: Store,
    table: Table,
    incoming_df: DataFrame,
    settled_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate ``incoming_df`` and return rows that are new or supersede a provisional row.

    Keeps the first row per key in ``order_by`` order and excludes keys already in ``settled_df``.
    The ``displaced`` column holds the ``order_by`` values of the superseded row, if any. A row must
    sort strictly before the provisional row to replace it, so a replayed batch yields no upserts.
    """
    key_cols = list(table.key)
    sort_key = F.struct(*order_by)
    provisional_df = store.read_provisional(table, keys=incoming_df.select(key_cols))
    return (
        loads.find_new_rows(incoming_df, settled_df, key_cols, order_by)
        .join(
            provisional_df.select(*key_cols, sort_key.alias("displaced")),
            key_cols,
            "left",
        )
        .filter(F.isnull("displaced") | (sort_key < F.col("displaced")))
    )
