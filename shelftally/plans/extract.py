"""Enrich submitted counts from the lookup tables and split them into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftally.functions.stock import resolve_sku
from shelftally.functions.text import list_null_columns
from shelftally.functions.times import truncate_to_second
from shelftally.operators.joins import join_skewed, join_summary, prefilter_by_keys
from shelftally.operators.sizing import is_small
from shelftally.operators.skew import HotKeys
from shelftally.schemas import COUNT_REJECTS, COUNTS, SOURCE_COUNTS
from shelftally.sources.remote import (
    JdbcConfig,
    IncompleteExtractError,
    RemoteTables,
    open_remote,
)
from shelftally.storage.scratch import (
    materialize,
    materialize_if_large,
    temporary_folder,
    write_table,
)

# Deduplication order: for each key, the count that sorts first is stored.
COUNT_ORDER = ("counted_at", "modified_at", "qty", "note")

_REQUIRED_IN_SOURCE = [
    name for name in SOURCE_COUNTS.columns if name not in COUNTS.optional
]

IdFrequencies = Mapping[str, DataFrame]


def compute_id_frequencies(remote: RemoteTables, temp_dir: str) -> IdFrequencies:
    """Compute the ``count`` per id for each foreign key whose lookup is too large to broadcast.

    A single scan of the counts, materialized in ``temp_dir`` if large, identifies both the ids in
    use and the hot keys.
    """
    keys = [
        key for key, lookup in _build_lookups(remote).items() if not is_small(lookup)
    ]
    if not keys:
        return {}
    ids = remote.counts.unpivot([], keys, "key", "id")
    frequencies = materialize_if_large(ids.groupBy("key", "id").count(), temp_dir)
    return {
        key: frequencies.filter(F.col("key") == key).selectExpr(f"id AS {key}", "count")
        for key in keys
    }


def enrich_counts(
    remote: RemoteTables, id_frequencies: IdFrequencies | None = None
) -> DataFrame:
    """Add ``sku``, ``site`` and ``operator`` to every submitted count, with null for unknown ids.

    Passing ``id_frequencies`` avoids scanning the counts for hot keys.
    """
    lookups = _build_lookups(remote)
    # Only the scan position distinguishes duplicate rows, and it is stable across scan retries.
    enriched = remote.counts.withColumn("_place", F.monotonically_increasing_id())
    hot_keys = HotKeys.of_each(remote.counts, list(lookups))
    hot_keys |= {
        key: HotKeys(remote.counts, [key], frequencies)
        for key, frequencies in (id_frequencies or {}).items()
    }
    for key, lookup in lookups.items():
        filtered_lookup = prefilter_by_keys(lookup, remote.counts, [key])
        enriched = join_skewed(
            enriched, filtered_lookup, [key], salt_by=["_place"], hot=hot_keys[key]
        )
    return enriched.drop("_place")


@contextmanager
def enriched_once(remote: RemoteTables) -> Iterator[DataFrame]:
    """Yield the result of ``enrich_counts`` for repeated use within a ``with`` block.

    Broadcast joins are cheap to recompute, so the result is materialized only if a lookup requires
    a shuffle.
    """
    enriched = enrich_counts(remote)
    if all(map(is_small, (remote.catalogue, remote.sites, remote.users))):
        yield enriched
    else:
        with temporary_folder(enriched.sparkSession) as temp_dir:
            yield materialize(enriched, temp_dir)


def is_valid_count() -> Column:
    """Check that an enriched count has no nulls in required columns. Empty strings are valid."""
    return _all_not_null(COUNTS.required)


def filter_valid_counts(enriched: DataFrame) -> DataFrame:
    """Return the valid counts in the store's schema, with timestamps truncated to the second."""
    timestamps = {
        name: truncate_to_second(name) for name in ("counted_at", "modified_at")
    }
    return (
        enriched.filter(is_valid_count()).withColumns(timestamps).select(COUNTS.columns)
    )


def load_valid_counts(
    remote: RemoteTables, id_frequencies: IdFrequencies | None = None
) -> DataFrame:
    """Enrich the counts and apply ``filter_valid_counts``, for jobs that do not need rejects.

    Incomplete rows are filtered out at the scan, before any join.
    """
    complete_counts = remote.counts.filter(_all_not_null(_REQUIRED_IN_SOURCE))
    return filter_valid_counts(
        enrich_counts(replace(remote, counts=complete_counts), id_frequencies)
    )


def filter_rejected_counts(enriched: DataFrame) -> DataFrame:
    """Return invalid counts as submitted, listing their null required columns in ``missing``."""
    missing = list_null_columns({name: name for name in COUNTS.required})
    rejected = enriched.filter(~is_valid_count()).withColumn("missing", missing)
    # Rejects are sparse, so rebalance to avoid writing one small file per input split.
    return rejected.select(COUNT_REJECTS.columns).hint("rebalance")


def load_rejected_counts(
    remote: RemoteTables, temp_dir: str, id_frequencies: IdFrequencies | None = None
) -> DataFrame:
    """Return the same rows as ``filter_rejected_counts`` without shuffling the valid counts.

    If any lookup is too large to broadcast, counts with a missing value or an unresolved id are
    materialized in ``temp_dir``, and only those are enriched.
    """
    lookups = _build_lookups(remote)
    if all(map(is_small, lookups.values())):
        return filter_rejected_counts(enrich_counts(remote))
    id_frequencies = id_frequencies or compute_id_frequencies(remote, temp_dir)
    counts = remote.counts
    is_invalid = ~_all_not_null(_REQUIRED_IN_SOURCE)
    for key, lookup in lookups.items():
        if key in id_frequencies:
            ids = id_frequencies[key].select(key)
            joined_ids = ids.join(prefilter_by_keys(lookup, ids, [key]), key, "left")
            unresolved_ids = (
                joined_ids.filter(~_all_not_null(lookup.columns)).select(key).distinct()
            )
            counts = join_summary(
                counts, unresolved_ids.withColumn(f"nameless_{key}", F.lit(True)), [key]
            )
            is_invalid |= F.isnotnull(f"nameless_{key}")
        else:
            resolved_flags = lookup.groupBy(key).agg(
                F.every(_all_not_null(lookup.columns)).alias(f"named_{key}")
            )
            counts = join_summary(counts, resolved_flags, [key])
            is_invalid |= F.expr(f"named_{key} IS NOT TRUE")
    reject_candidates = materialize(
        counts.filter(is_invalid).select(remote.counts.columns), temp_dir
    )
    return filter_rejected_counts(
        enrich_counts(replace(remote, counts=reject_candidates))
    )


def extract_counts(
    spark: SparkSession, source: RemoteTables | JdbcConfig, path: str
) -> DataFrame:
    """Write all submitted counts, unvalidated, to a new ``path`` and verify the row count."""
    with temporary_folder(spark) as mirror_dir:
        remote = open_remote(spark, source, mirror_dir)
        extracted = write_table(enrich_counts(remote).select(COUNTS.columns), path)
        num_extracted = extracted.count()
        num_expected = remote.counts.count()
    if num_extracted != num_expected:
        raise IncompleteExtractError(
            f"extracted {num_extracted} counts of {num_expected}"
        )
    return extracted


def _build_lookups(remote: RemoteTables) -> dict[str, DataFrame]:
    """Return an id-to-name lookup table for each foreign key of the counts."""
    return {
        "product_id": remote.catalogue.select("id", resolve_sku()).toDF(
            "product_id", "sku"
        ),
        "site_id": remote.sites.selectExpr("id AS site_id", "name AS site"),
        "user_id": remote.users.selectExpr("id AS user_id", "username AS operator"),
    }


def _all_not_null(columns: list[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
