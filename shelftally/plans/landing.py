"""Mirror the counting database to a landing store that loads can read, and profile its columns."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.schemas import (
    CATALOGUE,
    REMOTE_TABLES,
    SITES,
    SOURCE_COUNTS,
    USERS,
    Table,
)
from shelftally.session import run_concurrently
from shelftally.sources.remote import (
    JdbcConfig,
    IncompleteExtractError,
    RemoteTables,
    mirror_database,
)
from shelftally.storage.scratch import materialize, temporary_folder
from shelftally.storage.store import Store

# Maps each foreign key of the submitted counts to the table whose ``id`` it references.
_FOREIGN_KEYS = {"product_id": CATALOGUE, "site_id": SITES, "user_id": USERS}
_COLUMN_KEY = ["table_name", "column_name"]


def mirror_remote(
    landing: Store, source: RemoteTables | JdbcConfig, allow_fractions: bool = False
) -> RemoteTables:
    """Overwrite the four tables in ``landing`` with full copies from the source and return them.

    All four are staged and checked against the source row counts before any is overwritten, so a
    source failure leaves the previous copy intact. Counts are overwritten last, so readers never
    see ids that are newer than the lookup tables.
    """
    spark = landing.spark
    with temporary_folder(spark) as temp_dir:
        if isinstance(source, JdbcConfig):
            staged = mirror_database(spark, source, temp_dir, allow_fractions)
        else:
            source_tables = source.with_fractions(allow_fractions).by_table().items()
            staged = RemoteTables(
                *run_concurrently(
                    spark, *(partial(_copy_table, *t, temp_dir) for t in source_tables)
                )
            )
        if allow_fractions:
            landing.allow_fractions()
        write_counts, *lookup_writers = (
            partial(landing.replace, *t) for t in staged.by_table().items()
        )
        run_concurrently(spark, *lookup_writers)
        write_counts()
    return RemoteTables.from_folder(spark, landing.root)


def profile_columns(remote: RemoteTables) -> DataFrame:
    """Count the rows, nulls, distinct values and any unmatched foreign keys for every column.

    All metrics come from one frequency table, which pre-aggregates hot values before the shuffle.
    """
    tables = remote.by_table()
    values = reduce(
        DataFrame.union, (_unpivot_values(table, df) for table, df in tables.items())
    )
    lookup_ids = (
        tables[lookup_table].selectExpr(
            f"'{SOURCE_COUNTS.name}'", f"'{name}'", "string(id)", "0"
        )
        for name, lookup_table in _FOREIGN_KEYS.items()
    )
    frequencies = (
        reduce(DataFrame.union, lookup_ids, values)
        .groupBy(*_COLUMN_KEY, "value")
        .agg(F.sum("weight").alias("n"), F.expr("bool_or(weight = 0) AS is_id"))
    )
    num_unmatched = F.expr("sum(if(value IS NULL OR is_id, 0, n))")
    return (
        frequencies.union(_zero_count_rows(frequencies))
        .groupBy(_COLUMN_KEY)
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_rows"),
            F.expr("count_if(value IS NOT NULL AND n > 0) AS distinct_values"),
            F.when(F.col("column_name").isin(*_FOREIGN_KEYS), num_unmatched).alias(
                "unknown_rows"
            ),
        )
    )


def _copy_table(table: Table, rows: DataFrame, folder: str) -> DataFrame:
    staged = materialize(rows, folder)
    if (num_copied := staged.count()) != (num_expected := rows.count()):
        raise IncompleteExtractError(
            f"{table.name}: copied {num_copied} rows of {num_expected}"
        )
    return staged


def _unpivot_values(table: Table, rows: DataFrame) -> DataFrame:
    as_strings = rows.select(*(F.col(name).cast("string") for name in table.columns))
    unpivoted = as_strings.unpivot([], table.columns, "column_name", "value")
    return unpivoted.selectExpr(f"'{table.name}' AS table_name", "*", "1 AS weight")


def _zero_count_rows(frequencies: DataFrame) -> DataFrame:
    """Return a zero-count row for each column so that empty tables still appear in the profile."""
    row_literals = (
        f"('{t.name}', '{name}', NULL, 0, false)"
        for t in REMOTE_TABLES
        for name in t.columns
    )
    return frequencies.sparkSession.sql(f"VALUES {', '.join(row_literals)}")
