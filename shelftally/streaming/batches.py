"""Helpers for running checkpointed ``foreachBatch`` streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is set to a processing-time interval, such as '5 minutes', the query runs until
    stopped. Otherwise it processes all available data and terminates. Restarting with the same
    ``checkpoint`` resumes from the last committed batch.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its label.

        The label combines the query ID and batch ID, so it is stable across replays.
        """
        sc = stream_df.sparkSession.sparkContext

        def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(
                batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_with_label)
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .start()
        )


def is_first_batch(batch_label: str) -> bool:
    """Return whether the label identifies the first micro-batch of a new checkpoint."""
    return batch_label.endswith("-0")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
