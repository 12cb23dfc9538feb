"""Tests for workbook loads and audits. Workbooks built here, valid or corrupt, are synthetic."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from shelftally.plans import loads, steps
from shelftally.plans import queries as plans
from shelftally.reports import queries as reports
from shelftally.reports.workbook_audits import classify_file_status
from shelftally.schemas import CORRECTIONS, LEDGER, SNAPSHOTS, WORKBOOK_REJECTS
from shelftally.sources.workbooks import list_folder
from shelftally.storage.store import Store
from tests.support.brute_force import (
    REVIEW,
    RUN_TIME,
    STOCK,
    all_books,
    get_unloaded_workbooks,
    write_expected_store,
)
from tests.support.tables import assert_rows_equal, create_dataframe, read_rows
from tests.support.workbooks import (
    REVIEW_HEADERS,
    STOCK_HEADERS,
    build_workbook,
    write_files,
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request) -> str:
    if request.param == "awkward_data":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def test_load_snapshots(spark, data, tmp_path):
    assert_rows_equal(
        plans.load_snapshots(spark, data),
        read_rows(write_expected_store(data, tmp_path), SNAPSHOTS),
    )


def test_load_corrections(spark, data, tmp_path):
    expected = read_rows(write_expected_store(data, tmp_path), CORRECTIONS)
    assert_rows_equal(plans.load_corrections(spark, data), expected)


def test_load_steps_keep_valid_rows_and_update_ledger(spark, awkward_data, tmp_path):
    def get_valid_rows(feed: str) -> list[tuple]:
        return [
            (*values.values(), *filter(None, [workbook.day]), workbook.name, row_no)
            for workbook in get_unloaded_workbooks(awkward_data, feed, ledger=[])
            for row_no, values, _ in workbook.checked_rows()
            if None not in values.values()
        ]

    assert_rows_equal(steps.drop_incomplete(spark, awkward_data), get_valid_rows(STOCK))
    assert_rows_equal(steps.keep_reviewed(spark, awkward_data), get_valid_rows(REVIEW))
    expected_ledger = read_rows(write_expected_store(awkward_data, tmp_path), LEDGER)
    assert_rows_equal(steps.record_loaded_files(spark, awkward_data), expected_ledger)


def test_scan_workbooks(spark, data):
    expected = [
        (
            workbook.feed,
            workbook.name,
            row_no,
            col_no,
            workbook.sheet.get(1, {}).get(col_no),
            text,
        )
        for workbook in all_books(data)
        for row_no, row in (workbook.sheet or {}).items()
        for col_no, text in row.items()
        if row_no > 1
    ]
    assert_rows_equal(reports.scan_workbooks(spark, data), expected)


def test_check_workbooks(spark, data):
    expected = []
    for workbook in all_books(data):
        is_readable = workbook.sheet is not None
        details = (
            (",".join(workbook.missing), len(set(workbook.sheet) - {1}))
            if is_readable
            else (None, None)
        )
        expected.append(
            (workbook.feed, workbook.name, workbook.verdict, workbook.day, *details)
        )
    assert_rows_equal(reports.check_workbooks(spark, data), expected)


def test_invalid_sheet_rows(spark, data):
    expected = [
        (
            workbook.feed,
            workbook.name,
            row_no,
            ",".join(h for h in values if values[h] is None),
            number_text,
        )
        for workbook in get_unloaded_workbooks(data, STOCK)
        + get_unloaded_workbooks(data, REVIEW)
        for row_no, values, number_text in workbook.checked_rows()
        if None in values.values()
    ]
    assert_rows_equal(plans.invalid_sheet_rows(spark, data), expected)


def test_stock_load_audit(spark, data):
    outcome_by_key = {
        (sku, day, depot): "stored" for sku, day, _, depot in read_rows(data, SNAPSHOTS)
    }
    expected = []
    for workbook in get_unloaded_workbooks(data, STOCK):
        row_count = len(workbook.sheet) - 1
        outcome_counts = Counter(
            invalid=row_count - len(workbook.valid_rows()),
            stored=0,
            repeated=0,
            added=0,
        )
        for sku, _, depot in workbook.valid_rows():
            outcome_counts[outcome_by_key.get((sku, workbook.day, depot), "added")] += 1
            outcome_by_key.setdefault((sku, workbook.day, depot), "repeated")
        expected.append(
            (workbook.name, workbook.day, row_count, *outcome_counts.values())
        )
    assert_rows_equal(reports.stock_load_audit(spark, data), expected)


def test_snapshot_conflicts(spark, data):
    stored = {
        (sku, day, depot): qty for sku, day, qty, depot in read_rows(data, SNAPSHOTS)
    }
    candidates_by_key = defaultdict(list)
    for workbook in get_unloaded_workbooks(data, STOCK, ledger=[]):
        for sku, qty, depot in workbook.valid_rows():
            candidates_by_key[sku, workbook.day, depot].append((workbook.name, qty))
    expected = []
    for key, rows in candidates_by_key.items():
        file_names, quantities = zip(*rows)
        if len({*quantities, stored.get(key, quantities[0])}) > 1:
            metrics = (
                len(rows),
                len(set(file_names)),
                min(quantities),
                max(quantities),
                stored.get(key),
            )
            expected.append((*key, *metrics))
    assert_rows_equal(reports.snapshot_conflicts(spark, data), expected)


def test_snapshot_drift_matches_changes_from_full_reload(spark, awkward_data, tmp_path):
    stored, reloaded = (
        {
            (day, sku, depot): qty
            for sku, day, qty, depot in read_rows(folder, SNAPSHOTS)
        }
        for folder in (
            awkward_data,
            write_expected_store(awkward_data, tmp_path, reset=True),
        )
    )
    drift_by_day = defaultdict(lambda: Counter(kept=0, changed=0, added=0, lost=0))
    for key in stored.keys() | reloaded.keys():
        if key in stored and key in reloaded:
            drift_by_day[key[0]][
                "kept" if stored[key] == reloaded[key] else "changed"
            ] += 1
        else:
            drift_by_day[key[0]]["lost" if key in stored else "added"] += 1
    expected = [
        (day, *outcome_counts.values()) for day, outcome_counts in drift_by_day.items()
    ]
    assert_rows_equal(reports.snapshot_drift(spark, awkward_data), expected)


def test_load_snapshots_from_folder(spark, tmp_path):
    folder = tmp_path / "stock [in] 50%"
    day = date(2024, 11, 1)
    accepted_files = {
        "_a+b 50% [1]: 01-11-2024.xlsx": build_workbook(
            ["Dep", "note", "Codice articolo", "Giac.att.1", "Dep"],
            ["00", "x", "007", "5.0", "FE"],
            [],
            ["00", None, "007", 9],
            ["FE", None, None, 2.5],
        ),
        "b 01-11-2024.xlsx": build_workbook(
            STOCK_HEADERS, ["007", 1, "00"], ["NA", -2, "FE"]
        ),
        "bare 01-11-2024.xlsx": build_workbook(STOCK_HEADERS),
    }
    skipped_workbook = build_workbook(STOCK_HEADERS, ["X", 1, "00"])
    skipped_files = dict.fromkeys(
        ["undated.xlsx", "~$01-11-2024.xlsx", "01-11-2024.XLSX"], skipped_workbook
    )
    write_files(
        folder, {**accepted_files, **skipped_files, "broken 01-11-2024.xlsx": b""}
    )
    write_files(folder / "old 01-11-2024.xlsx", {"01-11-2024.xlsx": skipped_workbook})
    store = Store(spark, tmp_path / "store")

    loads.load_snapshots(store, list_folder(spark, folder), RUN_TIME)
    snapshots = [("007", day, 5, "00"), ("NA", day, -2, "FE")]
    assert_rows_equal(store.read(SNAPSHOTS), snapshots)
    assert_rows_equal(
        store.read(LEDGER), [(STOCK, name, RUN_TIME) for name in accepted_files]
    )

    # A rerun loads the repaired file, skips the edited one and does not duplicate rejects.
    repaired_workbook = build_workbook(STOCK_HEADERS, ["R", 3, "00"], ["007", 8, "00"])
    write_files(
        folder,
        {
            "broken 01-11-2024.xlsx": repaired_workbook,
            "b 01-11-2024.xlsx": skipped_workbook,
        },
    )
    loads.load_snapshots(store, list_folder(spark, folder), RUN_TIME)
    assert_rows_equal(store.read(SNAPSHOTS), [*snapshots, ("R", day, 3, "00")])
    assert_rows_equal(
        store.read(WORKBOOK_REJECTS).select(
            "file_name", "row_no", "reason", "number_text"
        ),
        [
            ("_a+b 50% [1]: 01-11-2024.xlsx", 5, "bad_columns", "2.5"),
            ("undated.xlsx", 0, "no_date", None),
            ("broken 01-11-2024.xlsx", 0, "unreadable", None),
        ],
    )


def test_files_in_ledger_are_not_opened(spark, tmp_path):
    review_workbook = build_workbook(
        REVIEW_HEADERS, [True, "A", "L1", "007", "Rende", "ada"]
    )
    folder = write_files(
        tmp_path / "reviews", {"old.xlsx": review_workbook, "new.xlsx": review_workbook}
    )
    # Reading from this folder would fail the job.
    unreachable_df = create_dataframe(
        spark, "file_name string, folder string", [("loaded.xlsx", "nowhere://at/all")]
    )
    files = list_folder(spark, folder).unionByName(
        unreachable_df, allowMissingColumns=True
    )
    store = Store(spark, tmp_path / "store")
    store.append(
        LEDGER, create_dataframe(spark, LEDGER.schema, [(REVIEW, "loaded.xlsx", None)])
    )

    loads.load_corrections(store, files, RUN_TIME)
    assert_rows_equal(
        store.read(CORRECTIONS), [("A", "L1", 7, "Rende", "ada", RUN_TIME, None)]
    )


def test_modified_file_detection_uses_session_time_zone(spark, tmp_path):
    stock_dir = write_files(tmp_path / "stock", {"a.xlsx": b"x"})
    mtime_7am_rome = datetime(2024, 4, 14, 5, tzinfo=timezone.utc).timestamp()
    os.utime(f"{stock_dir}/a.xlsx", (mtime_7am_rome, mtime_7am_rome))
    listings = list_folder(spark, stock_dir), list_folder(
        spark, write_files(tmp_path / "none", {})
    )
    ledger = create_dataframe(spark, LEDGER.schema, [(STOCK, "a.xlsx", RUN_TIME)])
    assert_rows_equal(
        classify_file_status(*listings, ledger),
        [(STOCK, "a.xlsx", "edited", datetime(2024, 4, 14, 7), RUN_TIME)],
    )
