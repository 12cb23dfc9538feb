"""A small synthetic stocktake dataset with many ties, duplicates and edge-case values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from shelftally import schemas
from tests.support.tables import write_tables
from tests.support.workbooks import REVIEW_HEADERS, STOCK_HEADERS, build_workbook

SKUS = [
    "HOT",
    "A",
    "a",
    "B",
    "007",
    "7",
    "",
    " A",
    "é",
    "e\u0301",
    "😀x",
    "\uff21x",
    "NA",
    "C1",
]
COUNT_ONLY_SKUS = ["00AB12", "zz9", "😀😀", "AAB", "Q", "ab"]
BOOK_ONLY_SKUS = [" ab12", "ZZ", "z9z", "😀é", "AB", "BA", "R", "000"]
SITES = ["Rende", "rende", "Rende ", "Nord/Est"]
OPERATORS = ["ada", "Ada", "ada ", "zoë"]
LOCATIONS = ["L1", "l1", ""]
NOTES = [None, None, "", "b", "a\x1d\r\n<&>", "=1+1"]
DAYS = [date(2024, 3, 26) + timedelta(days=n) for n in (0, 1, 2, 4, 5, 7, 8, 20)]
# 02:30 on 31 March does not exist in Rome (DST). The times include gaps of exactly and just over 30 minutes.
TIMES_OF_DAY = [
    (0, 0),
    (2, 0),
    (2, 30),
    (3, 0, 0, 1),
    (3, 0, 0, 9),
    (23, 59, 59, 999999),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    counts = generator.stored_counts()
    count_keys = [
        (sku, location, section, site, operator)
        for sku, _, location, section, site, *_, operator in counts
    ]
    correction_keys = {
        *generator.sample(count_keys, 40),
        *(generator.key() for _ in range(8)),
    }
    stock_files = generator.stock_files()
    review_files = generator.review_files(count_keys)
    ledger = [
        ("ts_by_date", stock_files[0][0], generator.time()),
        ("ts_by_date", stock_files[1][0], None),
        ("corrected", stock_files[2][0], generator.time()),
        ("corrected", review_files[0][0], generator.time()),
        ("ts_by_date", "gone 01-01-2024.xlsx", generator.time()),
        ("ts_by_date", "gone 30-02-2024.xlsx", generator.time()),
        ("unknown feed", "x.xlsx", generator.time()),
    ]
    tables = {
        schemas.SOURCE_COUNTS: generator.submitted_counts(),
        schemas.CATALOGUE: generator.catalogue(),
        schemas.SITES: enumerate([*SITES, "Rende", None]),
        schemas.USERS: enumerate([*OPERATORS, "ada", None]),
        schemas.STOCK_FILES: stock_files,
        schemas.REVIEW_FILES: review_files,
        schemas.LEDGER: ledger,
        schemas.SNAPSHOTS: generator.snapshots(),
        schemas.COUNTS: counts,
        schemas.PRODUCTS: [
            (sku, *generator.details(), generator.maybe(generator.time()))
            for sku in SKUS[:-3]
        ],
        schemas.CORRECTIONS: [
            (*key, generator.maybe(generator.time()), None)
            for key in sorted(correction_keys)
        ],
    }
    return write_tables(data_dir, tables)


class _EdgeCaseGenerator(Random):
    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def time(self) -> datetime:
        day = self.choice([*DAYS, date(2024, 3, 29), date(2024, 3, 25)])
        return datetime(day.year, day.month, day.day, *self.choice(TIMES_OF_DAY))

    def qty(self) -> int:
        return self.choices([-1, 0, 1, 2, 60, 8_000_000_000], [6, 20, 20, 6, 1, 1])[0]

    def key(self) -> tuple:
        sku = "HOT" if self.random() < 0.4 else self.choice(SKUS * 3 + COUNT_ONLY_SKUS)
        location_and_section = self.choice(LOCATIONS), self.randrange(2)
        return sku, *location_and_section, self.choice(SITES), self.choice(OPERATORS)

    def details(self) -> tuple:
        return self.choice([None, "", "X"]), self.choice(["", "d" * 50, "😀" * 51])

    def stored_counts(self) -> list[tuple]:
        rows = []
        for sku, location, section, site, operator in sorted(
            {self.key() for _ in range(260)}
        ):
            timestamps = (self.time().replace(microsecond=0) for _ in range(2))
            note = self.choice(NOTES)
            rows.append(
                (sku, self.qty(), location, section, site, *timestamps, note, operator)
            )
        return rows

    def submitted_counts(self) -> list[tuple]:
        rows = []
        for _ in range(700):
            ids = (
                self.choice([0, self.randrange(42)]),
                self.randrange(7),
                self.randrange(7),
            )
            row = (
                *ids,
                self.qty(),
                self.randrange(2),
                self.choice(LOCATIONS),
                self.choice(NOTES),
            )
            row = tuple(map(self.maybe, (*row, self.time(), self.time())))
            tied_row = (*row[:3], self.qty(), *row[4:6], self.choice(NOTES), *row[7:])
            rows += self.choice([[row], [row, row], [row, tied_row]])
        duplicates = [(0, 0, 0, 1, 0, "L1", None, self.time(), self.time())] * 500
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def catalogue(self) -> list[tuple]:
        known_skus = [
            *SKUS,
            *COUNT_ONLY_SKUS[:4],
            *BOOK_ONLY_SKUS[:3],
            "X1",
            "X2",
            "X3",
            "X4",
        ]
        code_pairs = [(sku, None) for sku in SKUS]
        code_pairs += [
            tuple(self.maybe(self.choice(known_skus), 0.3) for _ in range(2))
            for _ in range(22)
        ]
        code_pairs += [
            ("LOOP1", "LOOP2"),
            ("LOOP2", "LOOP1"),
            ("LOOP1", "TAIL"),
            ("B", "B"),
        ]
        details = (self.details() for _ in code_pairs)
        return [
            (n, *pair, alt_code, self.maybe(description, 0.2))
            for n, (pair, (alt_code, description)) in enumerate(
                zip(code_pairs, details)
            )
        ]

    def snapshots(self) -> list[tuple]:
        return [
            (sku, day, self.randrange(-2, 5), depot)
            for sku in SKUS + BOOK_ONLY_SKUS
            for depot, probability in (
                ("00", 0.8 * (sku != "B")),
                ("FE", 0.8),
                ("fe", 0.05),
            )
            for day in DAYS
            if self.random() < probability
        ]

    def stock_files(self) -> list[tuple]:
        quantities = [
            0,
            1,
            2,
            3,
            -1,
            "5.0",
            " 2 ",
            "1e1",
            2.5,
            "1,5",
            "1E+20",
            None,
            True,
        ]
        names = [
            f"{prefix} {day}-03-2024.xlsx"
            for day in (25, 26, 29)
            for prefix in "aB😀\uff21"
        ]
        names += ["no date.xlsx", "31-02-2024 01-03-2024.xlsx"]
        names += ["~$29-03-2024.xlsx", "29-03-2024.XLSX"]
        files = {}
        for name in names:
            column_values = SKUS + [None], quantities, ["00", "00", "FE", "FE", 0, None]
            rows = (
                [self.choice(values) for values in column_values] for _ in range(20)
            )
            files[name] = build_workbook(STOCK_HEADERS, *rows)
        files["empty 29-03-2024.xlsx"] = b""
        files["bare 02-05-2024.xlsx"] = build_workbook(STOCK_HEADERS)
        files["short 29-03-2024.xlsx"] = build_workbook(STOCK_HEADERS[1:2], [1])
        return [(name, self.time(), content) for name, content in files.items()]

    def review_files(self, count_keys: list[tuple]) -> list[tuple]:
        flags = [1, 1, "1.0", True, " 1", 0, 2, "x", None, False]
        files = {}
        for n in range(4):
            rows = [
                [self.choice(flags), *map(self.maybe, self.choice(count_keys))]
                for _ in range(25)
            ]
            rows += [
                [1, "A", "L1", section, "Rende", "ada"] for section in ("007", "7b")
            ]
            files[f"review {n}.xlsx"] = build_workbook(REVIEW_HEADERS, *rows)
        files["no flag.xlsx"] = build_workbook(REVIEW_HEADERS[1:], count_keys[0])
        files["cut off.xlsx"] = files["review 1.xlsx"][:200]
        return [(name, self.time(), content) for name, content in files.items()]
