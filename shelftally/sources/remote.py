"""Read the source database of operator-submitted counts over JDBC or from a Parquet mirror."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, TimestampNTZType

from shelftally.functions.numbers import FRACTIONAL_TYPE, parse_quantity
from shelftally.schemas import (
    CATALOGUE,
    REMOTE_TABLES,
    SITES,
    SOURCE_COUNTS,
    USERS,
    Table,
)
from shelftally.session import run_concurrently
from shelftally.sources.tables import read_tables
from shelftally.storage.scratch import materialize, write_table

_MARIADB = "jdbc:mariadb:"

# Map internal table and column names to those in the source database, where they differ.
TABLE_NAMES = {
    "src_counts": "inventario_completo",
    "src_products": "prodotti",
    "src_sites": "sedi",
    "src_users": "users",
}
COLUMN_NAMES = {
    "product_id": "id_prod",
    "site_id": "id_sede",
    "user_id": "id_user",
    "qty": "qta",
    "section": "sezione",
    "location": "luogo",
    "counted_at": "data_creazione",
    "modified_at": "ultima_modifica",
    "code": "cod",
    "legacy_code": "old_cod",
    "alt_code": "uf_cod",
    "description": "descrizione",
    "name": "nome",
}


class IncompleteExtractError(RuntimeError):
    """Raised when the extracted row count does not match the source row count."""


@dataclass(frozen=True)
class RemoteTables:
    """The four source database tables, as DataFrames backed by immutable files."""

    counts: DataFrame
    catalogue: DataFrame
    sites: DataFrame
    users: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, fractions: bool = False
    ) -> RemoteTables:
        """Load the tables from a Parquet mirror. Set ``fractions`` to allow decimal quantities."""
        tables = (table.with_fractions(fractions) for table in REMOTE_TABLES)
        return cls(*read_tables(spark, folder, *tables))

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(
            zip(REMOTE_TABLES, (self.counts, self.catalogue, self.sites, self.users))
        )

    @property
    def has_fractions(self) -> bool:
        return self.counts.schema["qty"].dataType == FRACTIONAL_TYPE

    def with_fractions(self, allowed: bool) -> RemoteTables:
        """Cast ``qty`` to decimal if ``allowed``, else long. Values that do not fit become null."""
        if self.counts.schema["qty"].dataType == (
            FRACTIONAL_TYPE if allowed else LongType()
        ):
            return self
        is_integral = isinstance(self.counts.schema["qty"].dataType, IntegralType)
        qty = (
            F.col("qty").cast(FRACTIONAL_TYPE)
            if allowed and is_integral
            else parse_quantity("qty", allowed)
        )
        return replace(self, counts=self.counts.withColumn("qty", qty))


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings for the source database.

    ``options`` are Spark JDBC options, including credentials. ``slices`` is the target number of
    partitions for parallel reads. Table and column names without a mapping are used unchanged.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: int = 16
    table_names: Mapping[str, str] = field(default_factory=TABLE_NAMES.copy)
    column_names: Mapping[str, str] = field(default_factory=COLUMN_NAMES.copy)

    def table(self, table: Table) -> str:
        """Return the table's name in the source database."""
        return self.table_names.get(table.name, table.name)

    def column(self, name: str) -> str:
        """Return the column's name in the source database."""
        return self.column_names.get(name, name)

    def connection(self) -> tuple[str, dict[str, str]]:
        """Return the URL and options for Spark's JDBC reader.

        Spark has no dialect for ``jdbc:mariadb:`` and would double-quote identifiers, which
        MariaDB treats as string literals. These URLs are rewritten to the MySQL scheme but still
        use the MariaDB driver.
        """
        url, defaults = self.url, {"fetchsize": "10000"}
        if url.startswith(_MARIADB):
            separator = "&" if "?" in url else "?"
            url = f"jdbc:mysql:{url.removeprefix(_MARIADB)}{separator}permitMysqlScheme"
            defaults["driver"] = "org.mariadb.jdbc.Driver"
        return url, {**defaults, **self.options}


def open_remote(
    spark: SparkSession,
    source: RemoteTables | JdbcConfig,
    folder: str,
    fractions: bool = False,
) -> RemoteTables:
    """Return the source tables. A JDBC source is first mirrored into a new ``folder``."""
    if isinstance(source, JdbcConfig):
        return mirror_database(spark, source, folder, fractions)
    return source.with_fractions(fractions)


def open_catalogue(
    spark: SparkSession, source: RemoteTables | JdbcConfig, folder: str
) -> DataFrame:
    """Return only the catalogue table, materializing it in ``folder`` for a JDBC source."""
    if isinstance(source, JdbcConfig):
        return materialize(scan_jdbc(spark, source, CATALOGUE), folder)
    return source.catalogue


def mirror_database(
    spark: SparkSession, database: JdbcConfig, folder: str, fractions: bool = False
) -> RemoteTables:
    """Snapshot the four tables into a new folder so all downstream steps read the same rows.

    The source may receive writes during extraction, so each extracted row count must fall between
    the source row counts taken before and after. On an idle database this is an exact check.
    """

    def extract_table(table: Table) -> None:
        count_before = count_source_rows(spark, database, table)
        source_df = scan_jdbc(spark, database, table)
        copied_count = write_table(source_df, f"{folder}/{table.name}.parquet").count()
        count_after = count_source_rows(spark, database, table)
        if (
            not min(count_before, count_after)
            <= copied_count
            <= max(count_before, count_after)
        ):
            raise IncompleteExtractError(
                f"{table.name}: copied {copied_count} rows of {count_after}"
            )

    # Extract counts first so all their foreign keys exist in the dimension table snapshots.
    extract_table(SOURCE_COUNTS.with_fractions(fractions))
    run_concurrently(
        spark, *(partial(extract_table, table) for table in (CATALOGUE, SITES, USERS))
    )
    return RemoteTables.from_folder(spark, folder, fractions)


def count_source_rows(spark: SparkSession, database: JdbcConfig, table: Table) -> int:
    """Return the table's row count, computed in the source database."""
    query = f"SELECT COUNT(*) AS n FROM {database.table(table)}"
    return int(_read_jdbc(spark, database, query).first()[0])


def scan_jdbc(spark: SparkSession, database: JdbcConfig, table: Table) -> DataFrame:
    """Read a table with its declared schema, using partitions that cover each row exactly once.

    Counts are partitioned by ``counted_at``, which should be indexed, because product, site and
    operator IDs may be heavily skewed. Other tables are partitioned by primary key. Numbers that
    do not fit their declared type become null and are never truncated.
    """
    if table.name == SOURCE_COUNTS.name:
        partition_col = database.column("counted_at")
        bounds = _query_time_boundaries(spark, database)
    else:
        partition_col = database.column("id")
        bounds = _query_id_boundaries(spark, database, table)
    select_exprs = [f"{partition_col} AS slice_key"]
    typed_cols = []
    for i, column in enumerate(table.schema):
        source_col = database.column(column.name)
        if isinstance(column.dataType, TimestampNTZType):
            # JDBC converts timestamps through the JVM time zone, shifting those in a DST gap.
            # Fetch them as strings instead and overlay the hour reported by the database.
            select_exprs += [
                f"CAST({source_col} AS CHAR(29)) AS C{i}",
                f"{{fn HOUR({source_col})}} AS H{i}",
            ]
            hour = F.lpad(F.col(f"H{i}").cast("int").cast("string"), 2, "0")
            value = F.overlay(f"C{i}", hour, len("YYYY-MM-DD ") + 1)
        else:
            select_exprs.append(f"{source_col} AS C{i}")
            is_string = isinstance(column.dataType, StringType)
            value = (
                F.col(f"C{i}")
                if is_string
                else parse_quantity(f"C{i}", column.dataType == FRACTIONAL_TYPE)
            )
        typed_cols.append(value.try_cast(column.dataType).alias(column.name))
    query = f"SELECT {', '.join(select_exprs)} FROM {database.table(table)}"
    return _read_jdbc(
        spark, database, query, slice_predicates("slice_key", bounds)
    ).select(typed_cols)


def slice_predicates(column: str, cuts: Sequence[str]) -> list[str]:
    """Build partition predicates covering all values, including null, from ascending ``cuts``."""
    if not cuts:
        return ["1 = 1"]
    range_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])
    ]
    return [
        f"{column} IS NULL",
        f"{column} < {cuts[0]}",
        *range_predicates,
        f"{column} >= {cuts[-1]}",
    ]


def compute_time_boundaries(
    rows_per_day: Mapping[date, int], slices: int
) -> list[datetime]:
    """Compute boundaries for roughly equal partitions, assuming rows are uniform within a day."""
    total_rows = sum(rows_per_day.values())
    cumulative_rows = 0
    bounds = []
    for day, row_count in sorted(rows_per_day.items()):
        while (
            target := (len(bounds) + 1) * total_rows / slices
        ) < cumulative_rows + row_count:
            bounds.append(
                datetime.combine(day, time())
                + timedelta(days=(target - cumulative_rows) / row_count)
            )
        cumulative_rows += row_count
    return sorted({bound.replace(microsecond=0) for bound in bounds})


def _query_time_boundaries(spark: SparkSession, database: JdbcConfig) -> list[str]:
    date_expr = f"CAST({database.column('counted_at')} AS DATE)"
    query = f"SELECT {date_expr} AS d, COUNT(*) AS n FROM {database.table(SOURCE_COUNTS)} GROUP BY {date_expr}"
    rows_per_day = {
        day: int(count)
        for day, count in _read_jdbc(spark, database, query).collect()
        if day
    }
    return [
        f"{{ts '{bound}'}}"
        for bound in compute_time_boundaries(rows_per_day, database.slices)
    ]


def _query_id_boundaries(
    spark: SparkSession, database: JdbcConfig, table: Table
) -> list[str]:
    id_col = database.column("id")
    query = (
        f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {database.table(table)}"
    )
    min_id, max_id = _read_jdbc(spark, database, query).first()
    if min_id is None:
        return []
    stride = (int(max_id) - int(min_id)) // database.slices + 1
    return [
        str(bound) for bound in range(int(min_id) + stride, int(max_id) + 1, stride)
    ]


def _read_jdbc(
    spark: SparkSession,
    database: JdbcConfig,
    query: str,
    slices: list[str] | None = None,
) -> DataFrame:
    url, options = database.connection()
    return spark.read.jdbc(url, f"({query}) q", predicates=slices, properties=options)
