"""Materialize intermediate tables in the shared folder set by ``spark.checkpoint.dir``.

A materialized table survives executor loss and truncates lineage. Unlike a checkpoint, it also
gives downstream steps column pruning and accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelftally.operators.sizing import is_small
from shelftally.storage.folders import Folder, escape_glob


def get_scratch_root(spark: SparkSession) -> str:
    """Return this run's checkpoint subfolder, which is safe to delete after the run.

    The checkpoint folder must be configured unless Spark is running in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelftally-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/run-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder that is deleted on exit. Its tables cannot be read afterwards."""
    root = Folder(spark, get_scratch_root(spark))
    with root.temporary_child("work") as name:
        yield root.path(name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back. ``path`` must not already exist."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a new table under ``folder``, which defaults to the scratch root."""
    folder = folder or get_scratch_root(frame.sparkSession)
    return write_table(frame, f"{folder}/table-{uuid4().hex}")


def materialize_if_large(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``frame`` unless its inputs are small enough that recomputing is cheaper."""
    return frame if is_small(frame) else materialize(frame, folder)
