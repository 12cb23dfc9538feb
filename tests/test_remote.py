"""Tests for the JDBC source, using Spark's bundled in-memory Derby (no server or port needed)."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftally.plans import queries, sql
from shelftally.schemas import COUNTS, PRODUCTS, SOURCE_COUNTS
from shelftally.sources import remote
from shelftally.sources.remote import (
    JdbcConfig,
    IncompleteExtractError,
    RemoteTables,
    compute_time_boundaries,
    scan_jdbc,
)
from tests.support.brute_force import REMOTE_SOURCE_TABLES
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    collect_rows,
    write_tables,
)

UNREACHABLE_DATABASE = JdbcConfig("jdbc:derby:memory:absent")


@pytest.fixture(scope="module")
def database(spark, awkward_data) -> JdbcConfig:
    config = JdbcConfig(f"jdbc:derby:memory:{uuid4().hex}", slices=6)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{config.url};create=true"
    )
    sql_types = {
        "long": "BIGINT",
        "string": "VARCHAR(500)",
        "timestamp_ntz": "TIMESTAMP",
    }
    for table in REMOTE_SOURCE_TABLES:
        table_name = config.table(table)
        placeholders = ", ".join("?" * len(table.columns))
        column_defs = (
            f"{config.column(c.name)} {sql_types[c.dataType.typeName()]}"
            for c in table.schema
        )
        connection.createStatement().execute(
            f"CREATE TABLE {table_name} ({', '.join(column_defs)})"
        )
        insert = connection.prepareStatement(
            f"INSERT INTO {table_name} VALUES ({placeholders})"
        )
        for row in read_rows(awkward_data, table):
            for position, value in enumerate(row, 1):
                insert.setString(position, None if value is None else str(value))
            insert.execute()
    connection.close()
    return config


@pytest.mark.parametrize("slices", [1, 6])
def test_jdbc_extract_matches_file_extract(spark, awkward_data, database, slices):
    extracted = queries.extract_counts(
        spark, awkward_data, replace(database, slices=slices)
    )
    assert_matches_sql(extracted, awkward_data, sql.EXTRACT_COUNTS)


def test_skewed_product_is_read_across_multiple_partitions(spark, database):
    skewed_counts = scan_jdbc(spark, database, SOURCE_COUNTS).filter("product_id = 0")
    assert len(set(collect_rows(skewed_counts.select(F.spark_partition_id())))) >= 5


def test_missing_partition_raises_incomplete_extract_error(spark, database, tmp_path):
    original_predicates = remote.slice_predicates
    drop_first_partition = patch.object(
        remote, "slice_predicates", lambda *args: original_predicates(*args)[1:]
    )
    with drop_first_partition, pytest.raises(
        IncompleteExtractError, match="src_counts"
    ):
        remote.mirror_database(spark, database, str(tmp_path))


@pytest.mark.parametrize("settings", ["", "?sslMode=trust"])
def test_mariadb_identifiers_are_quoted_with_backticks(spark, settings):
    url, options = JdbcConfig(f"jdbc:mariadb://db.invalid/shop{settings}").connection()
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    assert dialect.quoteIdentifier("C0") == "`C0`"
    assert url.startswith(f"jdbc:mysql://db.invalid/shop{settings}")
    assert "permitMysqlScheme" in url.split("?")[1].split("&")
    assert options["driver"] == "org.mariadb.jdbc.Driver"


def test_mirror_is_replaced_atomically(spark, awkward_data, database, tmp_path):
    empty_data = write_tables(
        tmp_path / "empty", dict.fromkeys(REMOTE_SOURCE_TABLES, [])
    )
    mirror_dir = tmp_path / "copy"
    assert_matches_sql(
        queries.mirror_remote(spark, empty_data, folder=mirror_dir),
        empty_data,
        sql.MIRROR_REMOTE,
    )
    for source in (None, database):
        audit = queries.mirror_remote(spark, awkward_data, source, mirror_dir)
        assert_matches_sql(audit, awkward_data, sql.MIRROR_REMOTE)
    missing_table_config = replace(
        database, table_names={**database.table_names, "src_users": "absent"}
    )
    with pytest.raises(Exception, match="(?i)absent"):
        queries.mirror_remote(spark, empty_data, missing_table_config, mirror_dir)
    for table, df in RemoteTables.from_folder(spark, mirror_dir).by_table().items():
        assert_rows_equal(df, read_rows(awkward_data, table))


def test_jdbc_config_repr_omits_credentials():
    # Dummy password, used only in this test.
    assert "letmein" not in repr(
        JdbcConfig("jdbc:x://h?password=letmein", {"password": "letmein"})
    )


def test_time_boundaries_follow_row_distribution():
    boundaries = compute_time_boundaries(
        {date(1970, 1, 1): 0, date(2024, 4, 1): 30, date(2024, 4, 9): 10}, 4
    )
    assert boundaries == [
        datetime(2024, 4, 1, 8),
        datetime(2024, 4, 1, 16),
        datetime(2024, 4, 9),
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.dates(), st.integers(1, 10**9)), st.integers(1, 50))
def test_time_boundaries_strictly_increase_and_respect_partition_limit(
    rows_per_day, num_partitions
):
    boundaries = compute_time_boundaries(rows_per_day, num_partitions)
    assert len(boundaries) < num_partitions and all(
        low < high for low, high in zip(boundaries, boundaries[1:])
    )
