"""Model query entry points that take (``spark``, ``data_dir``).

``data_dir`` is a directory of Parquet tables or the root of a store.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftally.models import priorities, stock_behaviour
from shelftally.schemas import CORRECTIONS, COUNTS, PRODUCTS, SNAPSHOTS
from shelftally.sources.tables import read_tables

# By default, the models train on the first two weeks of the stocktake.
CUTOFF = date(2024, 4, 1)


def discrepancy_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the risk that uncounted stock has an incorrect book quantity."""
    return priorities.predict_discrepancy_risk(
        *read_tables(spark, data_dir, COUNTS, SNAPSHOTS), cutoff
    )


def correction_likelihood(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the likelihood that each recent discrepancy is marked as corrected."""
    tables = read_tables(spark, data_dir, COUNTS, PRODUCTS, SNAPSHOTS, CORRECTIONS)
    return priorities.predict_correction_likelihood(*tables, cutoff)


def forecast_book_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's book stock from earlier snapshots."""
    return stock_behaviour.forecast_book_stock(*read_tables(spark, data_dir, SNAPSHOTS))


def cluster_stock_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stock into four segments by book stock movement."""
    return stock_behaviour.cluster_stock_behaviour(
        *read_tables(spark, data_dir, SNAPSHOTS)
    )
