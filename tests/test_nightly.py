import pytest

from shelftally.__main__ import main
from shelftally.plans import queries, sql
from shelftally.schemas import (
    CORRECTIONS,
    COUNTS,
    LEDGER,
    PRODUCTS,
    REVIEW_FILES,
    SNAPSHOTS,
    STOCK_FILES,
    STORE_TABLES,
)
from shelftally.storage.store import Store
from tests.support.brute_force import RUN_TIME, write_expected_store
from tests.support.tables import assert_matches_sql, assert_rows_equal, read_rows
from tests.support.workbooks import write_files


def assert_store_matches(store: Store, expected_dir: str) -> None:
    for table in STORE_TABLES:
        assert_rows_equal(store.read(table), read_rows(expected_dir, table))


def test_initial_run_from_cli(spark, awkward_data, tmp_path, capsys):
    stock_dir, review_dir = (
        write_files(
            tmp_path / t.name,
            {name: content for name, _, content in read_rows(awkward_data, t)},
        )
        for t in (STOCK_FILES, REVIEW_FILES)
    )
    store_dir = tmp_path / "store"
    export_dir = tmp_path / "exports"
    main(
        [
            str(store_dir),
            f"--stock-folder={stock_dir}",
            f"--review-folder={review_dir}",
            f"--mirror={awkward_data}",
            f"--run-time={RUN_TIME}",
            f"--export={export_dir}",
            "--reset",
            "--show=3",
        ]
    )
    expected_dir = write_expected_store(awkward_data, tmp_path / "expected", reset=True)
    assert_store_matches(Store(spark, store_dir), expected_dir)
    assert_matches_sql(
        queries.reconcile(spark, str(store_dir)), expected_dir, sql.RECONCILE
    )
    assert len(list(export_dir.glob("*/*.xlsx"))) == 4
    assert "total_counted_qty" in capsys.readouterr().out
