"""Upserts that apply source changes to existing rows, unlike the insert-only loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import resolve_sku
from shelftally.functions.times import stamp_load_time
from shelftally.plans.extract import load_valid_counts
from shelftally.plans.loads import prepare_counts_load
from shelftally.schemas import COUNT_KEY, COUNTS, PRODUCTS
from shelftally.sources.remote import RemoteTables
from shelftally.storage.store import Store


def upsert_counts(store: Store, remote: RemoteTables) -> DataFrame:
    """Upsert counts in a single write and return the merged rows with their ``outcome``."""
    incoming = load_valid_counts(prepare_counts_load(store, remote))
    merged = merge_counts(store.read(COUNTS), incoming)
    return store.replace(COUNTS, merged)


def upsert_products(
    store: Store, catalogue: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert products in a single write and return the merged rows with their ``outcome``."""
    merged = merge_products(
        store.read(PRODUCTS), catalogue, store.read(COUNTS), run_time
    )
    return store.replace(PRODUCTS, merged)


def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the most recently modified row per key, marked 'inserted', 'updated' or 'kept'.

    The existing row takes precedence if both were modified in the same second. A single
    aggregation over both inputs avoids a join and a separate deduplication pass.
    """
    combined = existing.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    latest = combined.groupBy(*COUNT_KEY).agg(
        F.expr("max(struct(modified_at, is_stored, counted_at, qty, note)) AS winner"),
        F.expr("bool_or(is_stored) AS key_was_stored"),
    )
    outcome_expr = """CASE WHEN winner.is_stored THEN 'kept'
                      WHEN key_was_stored THEN 'updated'
                      ELSE 'inserted' END AS outcome"""
    return latest.selectExpr(*COUNT_KEY, "winner.*", outcome_expr).select(
        *COUNTS.columns, "outcome"
    )


def merge_products(
    existing: DataFrame, catalogue: DataFrame, counts: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge catalogue details into all existing and counted SKUs.

    Each SKU uses the catalogue entry with the lowest ``id`` among those that have a description.
    """
    catalogue_entries = (
        catalogue.withColumn("sku", resolve_sku())
        .dropna(subset=["sku", "description"])
        .groupBy("sku")
        .agg(F.expr("min_by(struct(alt_code, description), id) AS entry"))
    )
    existing_details = existing.selectExpr(
        "sku", "struct(alt_code, description) AS held", "loaded_at"
    )
    all_skus = existing_details.join(counts.select("sku").distinct(), "sku", "full")
    outcome_expr = """CASE WHEN held IS NULL THEN 'inserted'
                      WHEN entry IS NULL OR entry <=> held THEN 'kept'
                      ELSE 'updated' END"""
    merged = (
        all_skus.join(catalogue_entries, "sku", "left")
        .withColumns(
            {"details": F.coalesce("entry", "held"), "outcome": F.expr(outcome_expr)}
        )
        .filter("details IS NOT NULL")
    )
    loaded_at = F.when(F.col("outcome") == "kept", F.col("loaded_at")).otherwise(
        stamp_load_time(run_time)
    )
    return merged.select("sku", "details.*", loaded_at.alias("loaded_at"), "outcome")
