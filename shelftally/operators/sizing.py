"""Input size estimates from query plan statistics, without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total bytes that ``frame`` scans. Inputs of unknown size count as very large."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(frame: DataFrame) -> bool:
    """Return whether the total input size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_input_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast threshold in bytes, or a negative value if it is disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_num_partitions(frame: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count that gives about ``bytes_per_partition`` of input each.

    The result is capped at the shuffle partition count, but is never below the default parallelism.
    """
    spark = frame.sparkSession
    num_partitions = min(
        estimate_input_bytes(frame) // bytes_per_partition,
        get_shuffle_partitions(spark),
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
