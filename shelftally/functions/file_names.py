"""Parse input workbook file names and build export file names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Book-stock file names contain a DD-MM-YYYY date; export names contain the run time.
_FILE_DATE_PATTERN = "([0-9]{2})-([0-9]{2})-([0-9]{4})"
_EXPORT_NAME_FORMAT = "Confronto Inventario del %d-%m-%Y %H-%M"

_SITE_LABEL_LENGTH = 40
_HASH_SUFFIX_LENGTH = 16


def is_workbook_name(column: str) -> Column:
    """Return true for ``.xlsx`` file names, excluding spreadsheet lock files."""
    file_name = F.col(column)
    return file_name.endswith(".xlsx") & ~file_name.startswith("~$")


def contains_date(column: str) -> Column:
    """Return true if the file name contains a DD-MM-YYYY pattern, even if the date is invalid."""
    return F.col(column).rlike(_FILE_DATE_PATTERN)


def date_from_file_name(column: str) -> Column:
    """Parse the first DD-MM-YYYY date in a file name, or return null if it is missing or invalid."""
    date_string = F.regexp_extract(column, _FILE_DATE_PATTERN, 0)
    parsed_date = F.regexp_replace(
        date_string, _FILE_DATE_PATTERN, "$3-$2-$1"
    ).try_cast("date")
    return F.when(F.year(parsed_date) > 0, parsed_date)


def build_export_name(run_time: datetime, digest: str) -> str:
    """Build the export directory name from the run time and the ``digest`` of the exported rows."""
    return f"{run_time:{_EXPORT_NAME_FORMAT}} {digest}"


def site_file_stem(run_time: datetime, digest: str) -> Column:
    """Build a filesystem-safe name prefix for the export files of each ``site``.

    The hash suffix prevents collisions between sites that differ only in case, spaces or
    punctuation. It also distinguishes exports from the same minute, whose files the ledger would
    otherwise confuse on re-import.
    """
    site_label = F.substring(
        F.regexp_replace("site", "[^A-Za-z0-9]+", "_"), 1, _SITE_LABEL_LENGTH
    )
    hash_suffix = F.substring(
        F.sha2(F.concat(F.lit(digest), "site"), 256), 1, _HASH_SUFFIX_LENGTH
    )
    return F.concat_ws(
        " ", F.lit(f"{run_time:{_EXPORT_NAME_FORMAT}}"), site_label, hash_suffix
    )
