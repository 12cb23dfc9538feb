"""Close a stocktake and archive its rows.

Count keys include no date, so leftover rows would block or mask those of the next stocktake.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import DEPOTS, DepotMapping
from shelftally.functions.times import stamp_load_time
from shelftally.operators.joins import prefilter_by_keys, drop_existing_keys
from shelftally.plans.loads import (
    append_if_absent,
    is_counted_before,
    load_counts,
    get_stocktake_start,
)
from shelftally.plans.nightly import current_report
from shelftally.plans.reconcile import reconcile
from shelftally.schemas import (
    CORRECTIONS,
    COUNTS,
    FINAL_REPORT,
    PRODUCTS,
    SNAPSHOTS,
    STOCKTAKE,
)
from shelftally.session import run_concurrently
from shelftally.sources.remote import RemoteTables
from shelftally.storage.scratch import materialize_if_large, temporary_folder
from shelftally.storage.store import Store


def close_stocktake(
    live: Store,
    archive: Store,
    remote: RemoteTables,
    cutoff: datetime,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Move counts taken before ``cutoff`` to a dedicated ``archive`` and report on both stores.

    Each correction stays with its stored count, or is archived if it has none. Each store then
    loads the submitted counts for its period, and the live store excludes pre-cutoff counts from
    all future loads. Products and book stock remain in the live store and are used by both reports.

    Returns the union of both reports, with ``stocktake`` set to 'closed' or 'current'. If
    interrupted, rerun this before any other job writes to the store.
    """
    start = get_stocktake_start(live)
    if start and cutoff < start:
        raise ValueError(f"the stocktake before {start} is already closed")
    if live.has_fractions:
        archive.allow_fractions()
    if start != cutoff:
        if start:
            _record_start(archive, start)
        _archive_closed_rows(live, archive, cutoff)
        _record_start(live, cutoff)

    pre_cutoff_remote = replace(
        remote, counts=remote.counts.filter(is_counted_before(cutoff))
    )
    run_concurrently(
        live.spark,
        lambda: load_counts(archive, pre_cutoff_remote),
        lambda: load_counts(live, remote),
    )
    reference_tables = live.read(PRODUCTS), live.read(SNAPSHOTS)
    final_report = reconcile(
        archive.read(COUNTS), *reference_tables, archive.read(CORRECTIONS), depots
    )
    closed_report = archive.replace(FINAL_REPORT, final_report).select(
        F.lit("closed").alias("stocktake"), "*"
    )
    return closed_report.union(
        current_report(live, depots).select(F.lit("current"), "*")
    )


def _archive_closed_rows(live: Store, archive: Store, cutoff: datetime) -> None:
    """Archive closed rows before removing them from ``live``, so a failure loses no data."""
    counts = live.read(COUNTS)
    corrections = live.read(CORRECTIONS)
    key = list(COUNTS.key)
    current_counts = counts.filter(~is_counted_before(cutoff))
    # Stored counts are already unique per key, so no deduplication shuffle is needed.
    closed_counts = drop_existing_keys(
        counts.filter(is_counted_before(cutoff)), archive.read(COUNTS), key
    )
    with temporary_folder(live.spark) as temp_dir:
        candidate_counts = prefilter_by_keys(current_counts, corrections, key)
        current_corrections = corrections.join(
            candidate_counts, key, "left_semi"
        ).select(CORRECTIONS.columns)
        current_corrections = materialize_if_large(current_corrections, temp_dir)
        run_concurrently(
            live.spark,
            lambda: archive.append(COUNTS, closed_counts),
            lambda: append_if_absent(
                archive,
                CORRECTIONS,
                drop_existing_keys(corrections, current_corrections, key),
            ),
        )
        run_concurrently(
            live.spark,
            lambda: live.replace(COUNTS, current_counts),
            lambda: live.replace(CORRECTIONS, current_corrections),
        )


def _record_start(store: Store, start: datetime) -> None:
    store.replace(
        STOCKTAKE,
        store.spark.range(1).select(stamp_load_time(start).alias("opened_at")),
    )
