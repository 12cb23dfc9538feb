"""Data quality checks and audit sampling for stock counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.functions.times import seconds_between, time_bucket
from shelftally.operators.joins import join_skewed
from shelftally.operators.ordered import (
    top_n_per_group,
    compute_medians,
    rank_within_groups,
)
from shelftally.operators.sizing import get_shuffle_partitions
from shelftally.operators.skew import HotKeys
from shelftally.schemas import COUNT_KEY


def latest_count() -> Column:
    """Aggregate to the latest count's ``operator`` and ``qty``, breaking ties by operator name."""
    return F.expr(
        "min(struct(TIMESTAMP_NTZ '1970-01-01 00:00:00' - counted_at, operator, qty))"
    )


def find_double_counted_shelves(counts: DataFrame) -> DataFrame:
    """Return shelves where multiple operators counted the same SKU, with the ``excess_qty``."""
    sku_shelf_key = ["sku", "site", "location", "section"]
    shelf_stats = counts.groupBy(*sku_shelf_key).agg(
        F.count("*").alias("operators"),
        F.sum("qty").alias("total_qty"),
        latest_count().alias("latest"),
        F.expr("min(qty) = max(qty) AS agree"),
    )
    return shelf_stats.filter("operators > 1").selectExpr(
        *sku_shelf_key,
        "operators",
        "total_qty",
        "latest.operator AS latest_operator",
        "latest.qty AS latest_qty",
        "total_qty - latest.qty AS excess_qty",
        "agree",
    )


def build_recount_history(valid_counts: DataFrame) -> DataFrame:
    """Return the version history of each key with multiple versions in the valid source counts."""
    order_cols = ["counted_at", "modified_at", "qty"]
    versions = valid_counts.select(*COUNT_KEY, *order_cols).distinct()
    minute = time_bucket("counted_at", 60)
    ranked = rank_within_groups(
        versions, COUNT_KEY, order_cols, minute, hot=HotKeys(valid_counts, COUNT_KEY)
    )
    return ranked.filter("total > 1").select(
        *COUNT_KEY,
        F.expr("int(rank) AS version_no"),
        *order_cols,
        F.expr("qty - previous.qty AS qty_change"),
        seconds_between("previous.counted_at", "counted_at")
        .cast("bigint")
        .alias("seconds_since"),
    )


def detect_count_outliers(
    counts: DataFrame, min_counts: int = 5, threshold: float = 10.0
) -> DataFrame:
    """Return counts more than ``threshold`` median absolute deviations (MAD) from the SKU median.

    The median and MAD are exact, computed from a frequency table of each SKU's quantities.
    """
    hot_keys = HotKeys(counts, ["sku"])
    frequencies = counts.groupBy("sku", "qty").count()
    medians = compute_medians(frequencies, ["sku"], "qty", hot_keys).filter(
        F.col("total") >= min_counts
    )
    deviations = join_skewed(
        frequencies,
        medians.selectExpr("sku", "median AS median_qty"),
        ["sku"],
        "inner",
        hot=hot_keys,
    ).withColumn("deviation", F.expr("abs(qty - median_qty)"))
    sku_stats = compute_medians(
        deviations, ["sku", "median_qty"], "deviation", hot_keys
    ).selectExpr("sku", "median_qty", "median AS spread")
    return (
        join_skewed(
            counts, sku_stats, ["sku"], "inner", salt_by=COUNT_KEY, hot=hot_keys
        )
        .withColumn("score", F.expr("(qty - median_qty) / greatest(spread, 1)"))
        .filter(F.abs("score") > threshold)
        .select(*COUNT_KEY, "qty", "median_qty", "spread", "score")
    )


def sample_for_recount(counts: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Return a sample of counts stratified by site, with each row's sampling ``weight``.

    Exactly one in ``one_in`` of each site's counts is selected, rounded up. The rows with the
    lowest key hashes are taken, so the sample depends only on the keys and the ``seed``, not on
    row order or partitioning.
    """
    sample_size_sql = f"(total + {one_in - 1:d}) div {one_in:d}"
    # Use enough hash buckets that a site's sampled fraction still spans every shuffle partition.
    bucket_bits = (one_in * get_shuffle_partitions(counts.sparkSession)).bit_length()
    hashed = counts.select(
        *COUNT_KEY,
        "qty",
        "counted_at",
        F.xxhash64(F.lit(seed), *COUNT_KEY).alias("lot"),
    )
    bucket = F.shiftright("lot", 64 - bucket_bits)
    sample = top_n_per_group(
        hashed, ["site"], ["lot", *COUNT_KEY], bucket, sample_size_sql
    )
    return sample.selectExpr(
        *COUNT_KEY, "qty", "counted_at", f"total / ({sample_size_sql}) AS weight"
    )
