"""Streaming queries that maintain live monitoring tables during a stocktake."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftally.functions.stock import DEPOTS, DepotMapping, needs_review
from shelftally.functions.times import calendar_day, seconds_between, truncate_to_hour
from shelftally.operators.joins import prefilter_by_keys
from shelftally.plans.extract import (
    enriched_once,
    filter_rejected_counts,
    filter_valid_counts,
)
from shelftally.plans.loads import prepare_counts_load
from shelftally.plans.reconcile import compare_totals
from shelftally.schemas import (
    COUNT_ACTIVITY,
    COUNT_REJECTS,
    COUNTS,
    DAY_TOTALS,
    LIVE_DISCREPANCIES,
    OPERATOR_HOURS,
)
from shelftally.session import run_concurrently
from shelftally.sources.remote import RemoteTables
from shelftally.storage.scratch import materialize, temporary_folder
from shelftally.storage.store import Store
from shelftally.streaming.batches import StreamConfig, is_first_batch, state_on_disk
from shelftally.streaming.loads import select_counts_to_upsert

_DELAY_SECONDS = 24 * 3600


def stream_discrepancies(
    store: Store,
    remote: RemoteTables,
    products_df: DataFrame,
    snapshots_df: DataFrame,
    config: StreamConfig,
    depots: DepotMapping = DEPOTS,
) -> StreamingQuery:
    """Load the ``remote.counts`` stream and incrementally update the live discrepancies table.

    Each micro-batch applies its deltas to a table of totals per SKU, site and day. The affected
    (SKU, site) keys are then reconciled again and marked as withdrawn if they balance. Totals are
    initialized from the stored counts only for a new checkpoint, so use a fresh checkpoint after
    any other job adds counts.
    """
    key_cols = list(LIVE_DISCREPANCIES.key)

    def reconcile_keys(keys_df: DataFrame) -> DataFrame:
        day_totals_df = store.read(DAY_TOTALS, keys=keys_df).join(
            keys_df, key_cols, "left_semi"
        )
        totals_df = day_totals_df.groupBy(key_cols).agg(
            F.sum("counted_qty").alias("counted_qty"),
            F.max("count_date").alias("count_date"),
        )
        reference_dfs = (
            prefilter_by_keys(df, keys_df, ["sku"])
            for df in (products_df, snapshots_df)
        )
        return compare_totals(totals_df, *reference_dfs, depots).withColumn(
            "withdrawn", ~needs_review()
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        submitted = prepare_counts_load(store, replace(remote, counts=batch_df))
        with enriched_once(submitted) as enriched_df, temporary_folder(
            store.spark
        ) as temp_dir:
            upserts_df = materialize(
                select_counts_to_upsert(store, enriched_df), temp_dir
            )
            # Update totals first: once the counts are written, a replay yields no upserts.
            _update_day_totals(store, upserts_df, batch_label)
            affected_keys_df = (
                filter_valid_counts(enriched_df).select(key_cols).distinct()
            )
            run_concurrently(
                store.spark,
                lambda: store.revise(COUNTS, upserts_df),
                lambda: store.append(
                    COUNT_REJECTS, filter_rejected_counts(enriched_df), batch_label
                ),
                lambda: store.revise(
                    LIVE_DISCREPANCIES, reconcile_keys(affected_keys_df), batch_label
                ),
            )

    return config.start(remote.counts, process_batch)


def _update_day_totals(store: Store, upserts_df: DataFrame, batch_label: str) -> None:
    """Idempotently add a batch's upserted counts to daily totals and subtract superseded ones."""
    key_cols = list(DAY_TOTALS.key)
    superseded_df = upserts_df.filter("displaced IS NOT NULL").select(
        "sku", "site", "displaced.*"
    )
    deltas_df = _to_total_deltas(upserts_df).unionByName(
        _to_total_deltas(superseded_df, sign=-1)
    )
    if is_first_batch(batch_label):
        store.clear(DAY_TOTALS)
        existing_df = _to_total_deltas(store.read(COUNTS))
        batch_label = ""
    else:
        existing_df = store.read(DAY_TOTALS, keys=deltas_df.select(key_cols)).join(
            deltas_df, key_cols, "left_semi"
        )
    sum_exprs = (F.sum(name).alias(name) for name in ("counted_qty", "count_rows"))
    totals_df = existing_df.unionByName(deltas_df).groupBy(key_cols).agg(*sum_exprs)
    store.revise(
        DAY_TOTALS,
        totals_df.withColumn("withdrawn", F.col("count_rows") == 0),
        batch_label,
    )


def _to_total_deltas(counts_df: DataFrame, sign: int = 1) -> DataFrame:
    delta_exprs = calendar_day("counted_at"), sign * F.col("qty"), F.lit(sign)
    return counts_df.select("sku", "site", *delta_exprs).toDF(*DAY_TOTALS.columns)


def stream_count_activity(
    store: Store, submitted_df: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Incrementally update the table of counting activity per site and hour.

    Structured Streaming does not support exact distinct counts, so the query keeps one small state
    entry on disk per site, hour and operator. Each micro-batch upserts the changed entries and
    re-aggregates only the affected sites and hours. Both writes store absolute totals, so they
    are idempotent.
    """
    site_hour_key = F.struct(*COUNT_ACTIVITY.key)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with temporary_folder(store.spark) as temp_dir:
            updates_df = materialize(batch_df, temp_dir)
            store.revise(OPERATOR_HOURS, updates_df)
            hour_range_df = updates_df.selectExpr(
                "string(min(hour_start))", "string(max(hour_start))"
            )
            in_hour_range = F.col("hour_start").between(*hour_range_df.first())
            stored_df = store.read(
                OPERATOR_HOURS, keys=updates_df.select("hour_start")
            ).filter(in_hour_range)
            affected_keys_df = updates_df.select(
                site_hour_key.alias("touched")
            ).distinct()
            is_affected = site_hour_key == F.col("touched")
            store.revise(
                COUNT_ACTIVITY,
                aggregate_site_hours(stored_df).join(
                    affected_keys_df, is_affected, "left_semi"
                ),
            )

    with state_on_disk(submitted_df.sparkSession):
        return config.start(
            aggregate_operator_hours(submitted_df), process_batch, output_mode="update"
        )


def aggregate_operator_hours(submitted_df: DataFrame) -> DataFrame:
    """Aggregate row counts, quantities and late uploads per site, hour and user.

    Accepts either a batch or a streaming DataFrame.
    """
    is_delayed = seconds_between("counted_at", "modified_at") > _DELAY_SECONDS
    return (
        submitted_df.filter("counted_at IS NOT NULL")
        .groupBy(
            "site_id", truncate_to_hour("counted_at").alias("hour_start"), "user_id"
        )
        .agg(
            F.count("*").alias("submitted_rows"),
            F.expr("coalesce(sum(qty), 0) AS counted_qty"),
            F.count_if(is_delayed).alias("delayed_rows"),
        )
    )


def aggregate_site_hours(operator_hours_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_operator_hours`` output by site and hour, with an ``operators`` count."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("submitted_rows", "counted_qty", "delayed_rows")
    )
    operator_count = F.count("user_id").alias("operators")
    return operator_hours_df.groupBy("site_id", "hour_start").agg(
        operator_count, *sum_exprs
    )
