"""Time series reports on book stock.

A series is one SKU in one depot. It has at most one snapshot per day, so window partitions
stay small regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelftally.operators.joins import join_summary


def snapshot_series_window() -> WindowSpec:
    """Return a window partitioned by SKU and depot and ordered by snapshot date."""
    return Window.partitionBy("sku", "depot").orderBy("snapshot_date")


def compute_snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Add the previous date, previous quantity and ``movement``; null for a series' first row."""
    return snapshots.select(
        "sku",
        "depot",
        "snapshot_date",
        "qty",
        F.lag("snapshot_date").over(snapshot_series_window()).alias("previous_date"),
        F.lag("qty").over(snapshot_series_window()).alias("previous_qty"),
    ).withColumn("movement", F.expr("qty - previous_qty"))


def find_book_stock_movements(snapshots: DataFrame) -> DataFrame:
    """Return quantity changes. Receipts are positive; missing days are not treated as zero stock."""
    return compute_snapshot_deltas(snapshots).filter("movement != 0")


def with_delivery_numbers(snapshots: DataFrame) -> DataFrame:
    """Add ``delivery_no``, a sequence number over each depot's distinct snapshot dates."""
    depot_window = Window.partitionBy("depot").orderBy("snapshot_date")
    snapshot_dates = snapshots.select("depot", "snapshot_date").distinct()
    deliveries = snapshot_dates.withColumn(
        "delivery_no", F.row_number().over(depot_window)
    )
    return join_summary(snapshots, deliveries, ["depot", "snapshot_date"])


def find_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps where a SKU drops out of a depot's snapshots and later reappears."""
    previous_snapshot = F.lag(F.struct("snapshot_date", "delivery_no", "qty")).over(
        snapshot_series_window()
    )
    return (
        with_delivery_numbers(snapshots)
        .withColumn("earlier", previous_snapshot)
        .selectExpr(
            "sku",
            "depot",
            "earlier.snapshot_date AS last_seen",
            "snapshot_date AS next_seen",
            "delivery_no - earlier.delivery_no - 1L AS missed_days",
            "earlier.qty AS last_qty",
            "qty AS next_qty",
        )
        .filter("missed_days > 0")
    )


def find_negative_stock_periods(snapshots: DataFrame) -> DataFrame:
    """Find periods of negative book stock (always a data error) and their recovery dates."""
    with_period_ids = snapshots.withColumns(
        {
            "spell_no": F.count_if(F.col("qty") >= 0).over(snapshot_series_window()),
            "next_date": F.lead("snapshot_date").over(snapshot_series_window()),
        }
    )
    return (
        with_period_ids.filter("qty < 0")
        .groupBy("sku", "depot", "spell_no")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.min("qty").alias("lowest_qty"),
            F.max_by("next_date", "snapshot_date").alias("recovered_on"),
        )
        .drop("spell_no")
    )
