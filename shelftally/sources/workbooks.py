"""Read workbooks into DataFrames, decoding them in parallel on the executors.

A *file DataFrame* has one row per file: ``file_name``, ``modified_at`` and either its ``content``
(a file table) or the ``folder`` to fetch it from. Files are opened lazily during decoding, so
files filtered out upstream are never opened.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from hashlib import sha256
from itertools import chain, islice
from shutil import copyfileobj
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from shelftally.operators.sizing import estimate_num_partitions
from shelftally.sources.xlsx import (
    HEADER_ROW,
    SPOOL_BYTES,
    Row,
    Rows,
    UnreadableWorkbookError,
    stream_first_sheet,
)
from shelftally.storage.folders import Folder, arrow_location

FILE_LEVEL_ROW_NO = 0

_BYTES_PER_TASK = 8 << 20
_RECORDS_PER_BATCH = 20_000
_LISTING_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("modified_at", "timestamp")
    .add("folder", "string")
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder non-recursively as a file DataFrame. Timestamps use the session time zone.

    Spark's ``binaryFile`` source would skip empty files and names starting with ``_`` or ``.``.
    As with that source, the listing is held on the driver, so use a file table instead for many
    millions of workbooks.
    """
    return _to_session_timezone(
        spark.createDataFrame(
            _build_listing(Folder(spark, folder).uri), _LISTING_SCHEMA
        )
    )


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming file DataFrame that emits the full listing whenever the folder changes.

    Loads open only files missing from their ledger, so a stream ingests the same files as a batch
    load, regardless of age, name or size. Rejected files are retried once they are fixed.
    """
    spark.dataSource.register(_FolderDataSource)
    reader = spark.readStream.format(_FolderDataSource.name())
    return _to_session_timezone(reader.option("uri", Folder(spark, folder).uri).load())


class _FolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shelftally_folder"

    def schema(self) -> StructType:
        return _LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options["uri"])


class _FolderStreamReader(DataSourceStreamReader):
    """Stream reader that uses a hash of the listing as its offset to keep checkpoints small."""

    def __init__(self, uri: str):
        self._uri = uri

    def initialOffset(self) -> dict:
        return {"digest": ""}

    def latestOffset(self) -> dict:
        files = sorted(
            (file.base_name, file.size, file.mtime_ns)
            for file in _list_files(self._uri)
        )
        return {"digest": sha256(ascii(files).encode()).hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(_build_listing(self._uri))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from partition.value.to_batches(_RECORDS_PER_BATCH)


def _list_files(uri: str) -> list[FileInfo]:
    filesystem, path = arrow_location(uri)
    return [
        info for info in filesystem.get_file_info(FileSelector(path)) if info.is_file
    ]


def _build_listing(uri: str) -> pa.Table:
    files = _list_files(uri)
    columns = [
        [f.base_name for f in files],
        [f.mtime for f in files],
        [uri] * len(files),
    ]
    return pa.table(columns, schema=to_arrow_schema(_LISTING_SCHEMA))


def _to_session_timezone(listing_df: DataFrame) -> DataFrame:
    return listing_df.withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz")
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell below the header row, skipping unreadable files."""

    def extract_cells(sheet: Rows) -> Iterator[tuple]:
        headers, data_rows = _split_headers(sheet)
        for row_no, row in data_rows:
            for col_no, text in row.items():
                yield row_no, col_no, headers.get(col_no), text

    schema = "row_no int, col_no int, header string, cell_text string"
    return _decode_workbooks(files_df, schema, extract_cells, lambda error: [])


def read_columns(files_df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Read selected columns as strings. ``column_mapping`` maps headers to output column names.

    Each file produces one metadata row with ``row_no`` set to ``FILE_LEVEL_ROW_NO``. It holds
    either ``missing_columns`` and the ``data_rows`` count, or the ``error`` for an unreadable file.
    Data rows are returned only for files that have all required headers.
    """
    headers = list(column_mapping)
    null_cells = (None,) * len(headers)

    def extract_rows(sheet: Rows) -> Iterator[tuple]:
        header_row, data_rows = _split_headers(sheet)
        first_col_by_header = {
            header: col_no
            for col_no, header in sorted(header_row.items(), reverse=True)
        }
        missing_headers = [
            header for header in headers if header not in first_col_by_header
        ]
        selected_cols = [first_col_by_header.get(header) for header in headers]
        row_count = 0
        for row_no, row in data_rows:
            row_count += 1
            if not missing_headers:
                yield row_no, None, None, None, *map(row.get, selected_cols)
        yield FILE_LEVEL_ROW_NO, ",".join(missing_headers), row_count, None, *null_cells

    def emit_error_row(error: str) -> Iterator[tuple]:
        yield FILE_LEVEL_ROW_NO, None, None, error, *null_cells

    schema = "row_no int, missing_columns string, data_rows bigint, error string"
    schema += "".join(f", {name} string" for name in column_mapping.values())
    return _decode_workbooks(files_df, schema, extract_rows, emit_error_row, headers)


def _split_headers(sheet: Rows) -> tuple[Row, Rows]:
    row_no, row = next(sheet, (HEADER_ROW, {}))
    return (row, sheet) if row_no == HEADER_ROW else ({}, chain([(row_no, row)], sheet))


def _decode_workbooks(
    files_df: DataFrame,
    record_schema: str,
    on_sheet: Callable[[Rows], Iterable[tuple]],
    on_error: Callable[[str], Iterable[tuple]],
    headers: Collection[str] | None = None,
) -> DataFrame:
    """Decode each file into records prefixed with its name and any other passthrough columns."""
    files_df = files_df.drop("modified_at")
    passthrough_fields = [
        field for field in files_df.schema if field.name not in ("content", "folder")
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(record_schema)])
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        resolve_location = cache(arrow_location)
        for file in (file for batch in batches for file in batch.to_pylist()):
            passthrough_values = tuple(file[name] for name in passthrough_cols)
            if file.get("content") is None:
                source = _fetch_file(
                    *resolve_location(file["folder"]), file["file_name"]
                )
            else:
                source = io.BytesIO(file["content"])
            try:
                with source as workbook:
                    records = on_sheet(stream_first_sheet(workbook, headers))
                    yield from (passthrough_values + record for record in records)
            except UnreadableWorkbookError as error:
                yield from (
                    passthrough_values + record for record in on_error(str(error))
                )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_records(batches)
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # Repartition to avoid skew: new files cluster in a few input splits, and decoding costs far
    # more than shuffling the bytes.
    repartitioned_df = files_df.repartition(
        estimate_num_partitions(files_df, _BYTES_PER_TASK)
    )
    return repartitioned_df.mapInArrow(decode_batches, schema)


@contextmanager
def _fetch_file(filesystem: FileSystem, folder: str, name: str) -> Iterator[BinaryIO]:
    """Yield a temporary local copy of a file.

    A missing file is reported as unreadable. Other storage errors fail the task so Spark retries
    it instead of rejecting the workbook.
    """
    with SpooledTemporaryFile(SPOOL_BYTES) as local_copy:
        try:
            with filesystem.open_input_file(f"{folder}/{name}") as stream:
                copyfileobj(stream, local_copy, SPOOL_BYTES)
        except FileNotFoundError as error:
            raise UnreadableWorkbookError("removed before it was read") from error
        yield local_copy
