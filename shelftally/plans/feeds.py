"""The stock and review workbook feeds, with their file-level and row-level validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.functions.file_names import (
    date_from_file_name,
    is_workbook_name,
    contains_date,
)
from shelftally.functions.numbers import parse_quantity, parse_integer
from shelftally.functions.text import list_null_columns
from shelftally.operators.joins import join_summary
from shelftally.operators.sizing import is_small
from shelftally.schemas import WORKBOOK_REJECTS
from shelftally.sources.workbooks import FILE_LEVEL_ROW_NO, read_columns
from shelftally.storage.scratch import materialize


@dataclass(frozen=True)
class Feed:
    """Configuration for one type of workbook.

    ``name`` identifies the feed in the ledger. ``columns`` maps required headers to column names,
    and ``number`` names the numeric column. A ``dated`` feed parses ``snapshot_date`` from the file
    name. If ``flag_header`` is set, only rows with 1 in that column are included.
    """

    name: str
    columns: Mapping[str, str]
    number: str
    dated: bool = False
    flag_header: str | None = None


# Ledger names and sheet headers match the spelling in the accounting export and the review sheet.
STOCK_FEED = Feed(
    name="ts_by_date",
    columns={"Codice articolo": "sku", "Giac.att.1": "qty", "Dep": "depot"},
    number="qty",
    dated=True,
)
REVIEW_FEED = Feed(
    name="corrected",
    columns={
        "sku": "sku",
        "luogo": "location",
        "sez": "section",
        "sede": "site",
        "operatore": "operator",
    },
    number="section",
    flag_header="Corretto",
)


def union_feeds(
    transform: Callable[[DataFrame, Feed], DataFrame],
    stock_files: DataFrame,
    review_files: DataFrame,
) -> DataFrame:
    """Union ``transform(files, feed)`` for both feeds, with ``feed`` as the first column."""
    stock, reviews = (
        transform(files, feed).drop("feed").select(F.lit(feed.name).alias("feed"), "*")
        for files, feed in ((stock_files, STOCK_FEED), (review_files, REVIEW_FEED))
    )
    return stock.unionByName(reviews)


def get_loaded_files(ledger: DataFrame, feed: Feed) -> DataFrame:
    """Return the file names recorded in the ledger for ``feed``."""
    return ledger.filter(F.col("feed") == feed.name).select("file_name")


def find_new_files(files: DataFrame, ledger: DataFrame, feed: Feed) -> DataFrame:
    """Return the files not yet loaded for ``feed``. Matching is by name, so edits go undetected."""
    loaded_files = get_loaded_files(ledger, feed)
    if is_small(loaded_files):
        return files.join(loaded_files, "file_name", "left_anti")
    # Anti-join on names first: few are new, so this avoids shuffling the contents of loaded files.
    new_file_names = files.select("file_name").join(
        loaded_files, "file_name", "left_anti"
    )
    return join_summary(files, new_file_names, ["file_name"], "left_semi")


def get_invalid_rows(rejects: DataFrame) -> DataFrame:
    """Return the row-level rejects, with the headers of their invalid cells in ``bad_columns``."""
    return rejects.filter(~_is_file_record()).selectExpr(
        "feed", "file_name", "row_no", "detail AS bad_columns", "number_text"
    )


@dataclass(frozen=True)
class ValidatedWorkbooks:
    """A feed's workbooks, parsed and validated in one pass, with views of files, rows and rejects.

    ``records`` has one row per file, plus one per validated row of each accepted file.
    """

    feed: Feed
    records: DataFrame

    @classmethod
    def read(
        cls, files: DataFrame, feed: Feed, allow_fractions: bool = False
    ) -> ValidatedWorkbooks:
        """Read the workbooks in ``files``. Each view reparses them unless ``saved`` is used.

        If ``allow_fractions`` is set, the feed's numeric column accepts non-integer values.
        """
        snapshot_date = (
            date_from_file_name("file_name") if feed.dated else F.lit(None).cast("date")
        )
        workbooks = files.filter(is_workbook_name("file_name")).withColumn(
            "snapshot_date", snapshot_date
        )
        flag_column = {feed.flag_header: "flag"} if feed.flag_header else {}
        records = read_columns(workbooks, {**flag_column, **feed.columns})
        if feed.dated:
            records = records.filter(_is_file_record() | F.isnotnull("snapshot_date"))
        if feed.flag_header:
            records = records.filter(
                _is_file_record() | (parse_integer("flag") == 1)
            ).drop("flag")
        parsed_cols = {
            "number_text": F.col(feed.number),
            feed.number: parse_quantity(feed.number, allow_fractions),
        }
        return cls(feed, records.withColumns({"feed": F.lit(feed.name), **parsed_cols}))

    def saved(self, temp_dir: str | None = None) -> ValidatedWorkbooks:
        """Materialize the records to a scratch table so the files are parsed only once."""
        return ValidatedWorkbooks(self.feed, materialize(self.records, temp_dir))

    def files(self) -> DataFrame:
        """Return one row per workbook, with ``verdict`` set to 'ok' or the rejection reason."""
        status = self._verdict().alias("verdict")
        return self.records.filter(_is_file_record()).select(
            "feed", "file_name", status, "snapshot_date", "missing_columns", "data_rows"
        )

    def accepted_files(self) -> DataFrame:
        """Return the workbooks that passed validation, including those with no rows."""
        return self.files().filter("verdict = 'ok'")

    def valid_rows(self) -> DataFrame:
        """Return the typed rows that have all required values, with file name and row number."""
        required_cols = list(self.feed.columns.values())
        date_cols = ["snapshot_date"] if self.feed.dated else []
        return self.records.dropna(subset=required_cols).select(
            *required_cols, *date_cols, "file_name", "row_no"
        )

    def rejects(self) -> DataFrame:
        """Return rejected files and invalid rows in the schema of the rejects table.

        ``detail`` holds a file's error or missing headers, or the headers of a row's invalid cells.
        """
        invalid_headers = list_null_columns(self.feed.columns)
        reason = F.when(_is_file_record(), self._verdict()).when(
            invalid_headers != "", "bad_columns"
        )
        detail = F.coalesce("error", "missing_columns", invalid_headers)
        annotated = self.records.withColumns({"reason": reason, "detail": detail})
        return annotated.filter("reason != 'ok'").select(WORKBOOK_REJECTS.columns)

    def _verdict(self) -> Column:
        is_missing_date = F.lit(self.feed.dated) & F.isnull("snapshot_date")
        return (
            F.when(is_missing_date & ~contains_date("file_name"), "no_date")
            .when(is_missing_date, "bad_date")
            .when(F.isnotnull("error"), "unreadable")
            .when(F.col("missing_columns") != "", "missing_columns")
            .otherwise("ok")
        )


def _is_file_record() -> Column:
    return F.col("row_no") == FILE_LEVEL_ROW_NO
