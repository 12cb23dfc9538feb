"""Context managers that temporarily override Spark session configuration."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def disable_broadcast(spark: SparkSession):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
