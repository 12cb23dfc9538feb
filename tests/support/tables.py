"""Helpers for building small Parquet test tables and comparing query results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelftally.schemas import Table


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table.schema, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[tuple]:
    return _to_tuples(
        pq.read_table(f"{data_dir}/{table.name}.parquet", columns=table.columns)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are rounded to nine decimal places."""
    actual_counts = _to_multiset(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (unexpected, missing) == ([], [])


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == list(expected.columns)
    assert_rows_equal(df, expected.fetchall())


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
