"""Read ``<table>.parquet`` tables from a folder using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftally.schemas import Table
from shelftally.storage.folders import escape_glob
from shelftally.storage.store import Store

# By default, a file stream silently skips files over a week older than the latest file seen.
_MAX_FILE_AGE = "3650000d"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from a folder or store root. Raise if any table is missing."""
    store = Store(spark, folder)
    missing_tables = [table.name for table in tables if not store.has(table)]
    if missing_tables:
        raise FileNotFoundError(f"{folder} has no table {', '.join(missing_tables)}")
    return [store.read(table) for table in tables]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming DataFrame that picks up added files regardless of age."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but a glob matches a file or folder.
    return reader.parquet(f"{escape_glob(str(folder))}/{{{table.name}.parquet}}")
