"""Stocktake activity metrics computed from raw submitted counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftally.functions.stock import resolve_sku
from shelftally.functions.times import seconds_between, time_bucket
from shelftally.operators.joins import join_skewed
from shelftally.operators.skew import HotKeys

# Sketches are exact up to 2**14 values, and have a standard error of 0.8% beyond.
_SKETCH_LG_NOM_ENTRIES = 14


def sessionize_counts(submitted: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's counts into sessions, splitting on gaps longer than ``gap_minutes``.

    Such a gap cannot fit inside a time bucket of that length, so the window runs over buckets.
    The number of buckets is bounded by the time range, however many counts a user submits.
    """
    gap_seconds = 60 * gap_minutes
    bucket_key = ["user_id", "slot"]
    bucketed_counts = submitted.dropna(subset=["user_id", "counted_at"]).withColumn(
        "slot", time_bucket("counted_at", gap_seconds)
    )
    buckets = bucketed_counts.groupBy(*bucket_key).agg(
        F.min("counted_at").alias("first_at"), F.max("counted_at").alias("last_at")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = seconds_between("previous_at", "first_at") <= gap_seconds
    session_start = F.when(is_same_session, None).otherwise(F.col("first_at"))
    sessions = buckets.withColumn(
        "previous_at", F.lag("last_at").over(user_window)
    ).select(*bucket_key, F.max(session_start).over(user_window).alias("started_at"))
    return (
        join_skewed(
            bucketed_counts.distinct(),
            sessions,
            bucket_key,
            hot=HotKeys(bucketed_counts, bucket_key),
        )
        .groupBy("user_id", "started_at")
        .agg(
            F.max("counted_at").alias("ended_at"),
            F.count("*").alias("count_rows"),
            F.count_distinct("product_id").alias("products"),
            F.expr("coalesce(sum(qty), 0) AS counted_qty"),
        )
    )


def estimate_distinct_counts(submitted: DataFrame) -> DataFrame:
    """Estimate distinct products and shelves per site, by day and overall (null ``count_date``).

    Daily sketches are merged for the overall total. A theta sketch retains the smallest hashes,
    so estimates are unaffected by duplicate rows or row order.
    """
    shelf_hash_expr = (
        "if(location IS NULL OR section IS NULL, NULL, xxhash64(location, section))"
    )
    daily_sketches = (
        submitted.dropna(subset=["site_id", "counted_at"])
        .groupBy("site_id", F.expr("date(counted_at) AS day"))
        .agg(
            F.count("*").alias("submitted_rows"),
            F.expr(
                f"theta_sketch_agg(product_id, {_SKETCH_LG_NOM_ENTRIES}) AS products"
            ),
            F.expr(
                f"theta_sketch_agg({shelf_hash_expr}, {_SKETCH_LG_NOM_ENTRIES}) AS places"
            ),
        )
    )
    estimates = (
        F.expr(
            f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_LG_NOM_ENTRIES})) AS {name}"
        )
        for name in ("products", "places")
    )
    return (
        daily_sketches.withColumn("count_date", F.expr("explode(array(day, NULL))"))
        .groupBy("site_id", "count_date")
        .agg(F.sum("submitted_rows").alias("submitted_rows"), *estimates)
    )


def find_frequent_products(
    submitted: DataFrame, catalogue: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return products whose exact share of submitted counts is at least ``1 / support_denominator``."""
    product_counts = (
        submitted.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.count("*").alias("submitted_rows"))
    )
    total_rows = product_counts.agg(F.sum("submitted_rows")).scalar()
    frequent_products = product_counts.filter(
        F.col("submitted_rows") * support_denominator >= total_rows
    )
    sku_lookup = catalogue.select("id", resolve_sku()).toDF("product_id", "sku")
    return frequent_products.join(sku_lookup, "product_id", "left").select(
        "product_id", "sku", "submitted_rows"
    )
