"""Row-by-row reference implementations of the workbook loads and the nightly job."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from fractions import Fraction
from functools import cache
from pathlib import Path

from shelftally import schemas
from shelftally.plans import sql
from shelftally.schemas import (
    CORRECTIONS,
    COUNTS,
    LEDGER,
    PRODUCTS,
    SNAPSHOTS,
    STORE_TABLES,
)
from tests.support.tables import read_rows, run_sql, write_tables
from tests.support.workbooks import REVIEW_HEADERS, STOCK_HEADERS, read_sheet

RUN_TIME = datetime(2024, 4, 14, 6)
STOCK, REVIEW = "ts_by_date", "corrected"
REMOTE_SOURCE_TABLES = (
    schemas.SOURCE_COUNTS,
    schemas.CATALOGUE,
    schemas.SITES,
    schemas.USERS,
)


def parse_long(text: str | None) -> int | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    value = Fraction(text)
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


@dataclass
class ParsedWorkbook:
    feed: str
    name: str
    sheet: dict[int, dict[int, str]] | None

    @property
    def required(self) -> tuple[str, ...]:
        return STOCK_HEADERS if self.feed == STOCK else REVIEW_HEADERS

    @property
    def missing(self) -> list[str]:
        return [
            header
            for header in self.required
            if header not in self.sheet.get(1, {}).values()
        ]

    @property
    def written_days(self) -> list[str]:
        return (
            re.findall("[0-9]{2}-[0-9]{2}-[0-9]{4}", self.name)
            if self.feed == STOCK
            else []
        )

    @property
    def day(self) -> date | None:
        try:
            return datetime.strptime(self.written_days[0], "%d-%m-%Y").date()
        except (IndexError, ValueError):
            return None

    @property
    def verdict(self) -> str:
        if self.feed == STOCK and not self.day:
            return "bad_date" if self.written_days else "no_date"
        if self.sheet is None:
            return "unreadable"
        return "missing_columns" if self.missing else "ok"

    def checked_rows(self) -> Iterator[tuple[int, dict, str | None]]:
        """Yield the row number, values by header (None if invalid) and the numeric column's raw text."""
        numeric_header = "Giac.att.1" if self.feed == STOCK else "sez"
        headers = self.sheet[1]
        column_numbers = {
            h: min(n for n in headers if headers[n] == h) for h in self.required
        }
        for row_no in sorted(set(self.sheet) - {1}):
            values = {
                header: self.sheet[row_no].get(n)
                for header, n in column_numbers.items()
            }
            if parse_long(values.pop("Corretto", "1")) == 1:
                yield row_no, values | {
                    numeric_header: parse_long(values[numeric_header])
                }, values[numeric_header]

    def valid_rows(self) -> list[tuple]:
        rows = (tuple(values.values()) for _, values, _ in self.checked_rows())
        return [row for row in rows if None not in row]


@cache
def all_books(folder: str) -> list[ParsedWorkbook]:
    return [
        ParsedWorkbook(feed, name, read_sheet(content))
        for feed, table in (
            (STOCK, schemas.STOCK_FILES),
            (REVIEW, schemas.REVIEW_FILES),
        )
        for name, _, content in sorted(read_rows(folder, table))
        if name.endswith(".xlsx") and not name.startswith("~$")
    ]


def get_unloaded_workbooks(
    folder: str, feed: str, ledger: list[tuple] | None = None
) -> list[ParsedWorkbook]:
    loaded_files = {
        row[:2] for row in (read_rows(folder, LEDGER) if ledger is None else ledger)
    }
    valid_workbooks = (
        wb for wb in all_books(folder) if wb.feed == feed and wb.verdict == "ok"
    )
    return [wb for wb in valid_workbooks if (feed, wb.name) not in loaded_files]


def write_expected_store(
    folder: str, output_dir: Path, reset: bool = False, skip: Collection[str] = ()
) -> str:
    """Write the store tables expected after a run on ``folder`` to ``output_dir``."""
    store = {table: [] if reset else read_rows(folder, table) for table in STORE_TABLES}
    stock_workbooks = (
        []
        if "snapshots" in skip
        else get_unloaded_workbooks(folder, STOCK, store[LEDGER])
    )
    review_workbooks = (
        []
        if "corrections" in skip
        else get_unloaded_workbooks(folder, REVIEW, store[LEDGER])
    )
    store[LEDGER] += [
        (wb.feed, wb.name, RUN_TIME) for wb in stock_workbooks + review_workbooks
    ]

    incoming_snapshots = [
        (sku, wb.day, qty, depot)
        for wb in stock_workbooks
        for sku, qty, depot in wb.valid_rows()
    ]
    snapshots_by_key = {
        (r[0], r[1], r[3]): r for r in reversed(store[SNAPSHOTS] + incoming_snapshots)
    }
    store[SNAPSHOTS] = snapshots_by_key.values()
    incoming_corrections = [
        (*key, RUN_TIME, None) for wb in review_workbooks for key in wb.valid_rows()
    ]
    store[CORRECTIONS] = {
        r[:5]: r for r in reversed(store[CORRECTIONS] + incoming_corrections)
    }.values()

    store_path = write_tables(
        output_dir, store | {t: read_rows(folder, t) for t in REMOTE_SOURCE_TABLES}
    )
    if "counts" not in skip:
        write_tables(
            output_dir, {COUNTS: run_sql(store_path, sql.LOAD_COUNTS).fetchall()}
        )
    if "products" not in skip:
        write_tables(
            output_dir, {PRODUCTS: run_sql(store_path, sql.SYNC_PRODUCTS).fetchall()}
        )
    return store_path
