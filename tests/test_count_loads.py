from datetime import datetime

import pytest

from shelftally.plans.loads import load_counts
from shelftally.schemas import (
    CATALOGUE,
    COUNT_REJECTS,
    COUNTS,
    SITES,
    SOURCE_COUNTS,
    USERS,
)
from shelftally.sources.remote import RemoteTables
from shelftally.storage import scratch
from shelftally.storage.store import Store
from tests.support.plans import recorded_scans
from tests.support.settings import setting
from tests.support.tables import assert_rows_equal, write_tables


def test_large_load_finds_rejects_without_materializing_valid_counts(
    spark, at_scale, tmp_path, monkeypatch
):
    def make_row(product=1, site=1, user=1, qty=1, section=0) -> tuple:
        return (
            product,
            site,
            user,
            qty,
            section,
            "L1",
            None,
            *[datetime(2024, 4, 2)] * 2,
        )

    rejects = [
        *((make_row(product=product), "sku") for product in (2, 9, 9, None)),
        *((make_row(site=site), "site") for site in (2, 9, None)),
        *((make_row(user=user), "operator") for user in (2, 9, None)),
        (make_row(qty=None), "qty"),
    ]
    tables = {
        SOURCE_COUNTS: [
            *(make_row(section=n) for n in range(500)),
            *(row for row, _ in rejects),
        ],
        CATALOGUE: [(1, None, "A", None, "a"), (2, None, None, None, "b")],
        SITES: [(1, "Nord"), (2, None)],
        USERS: [(1, "u1"), (2, None)],
    }
    remote = RemoteTables.from_folder(spark, write_tables(tmp_path / "remote", tables))
    store = Store(spark, tmp_path / "store")
    write_table = scratch.write_table
    scratch_row_counts = []

    def write_table_spy(df, path):
        written = write_table(df, path)
        scratch_row_counts.append(written.count())
        return written

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    load_counts(store, remote)
    assert_rows_equal(
        store.read(COUNTS).select("sku", "section"), [("A", n) for n in range(500)]
    )
    assert_rows_equal(
        store.read(COUNT_REJECTS), [(*row, missing) for row, missing in rejects]
    )
    assert sum(scratch_row_counts) < 50


def make_source_count_row(product=1, site=1, user=1, qty=1, section=0) -> tuple:
    return product, site, user, qty, section, "L1", None, *[datetime(2024, 4, 2)] * 2


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads counts against site, product and user lookup tables.

    Only the site table is small enough to broadcast. In all three, id 2 has a null name,
    id 3 appears both with and without a name, and id 4 is duplicated.
    """
    small_lookup = [
        (1, "one"),
        (2, None),
        (3, "three"),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "no id"),
    ]
    large_lookup = small_lookup + [(n, f"name {n}") for n in range(10, 3000)]
    catalogue = [(id, name, None, None, "text") for id, name in large_lookup]

    def run_load(counts: list[tuple]) -> Store:
        tables = {
            SOURCE_COUNTS: counts,
            CATALOGUE: catalogue,
            SITES: small_lookup,
            USERS: large_lookup,
        }
        remote = RemoteTables.from_folder(
            spark, write_tables(tmp_path / "remote", tables)
        )
        store = Store(spark, tmp_path / "store")
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
            load_counts(store, remote)
        return store

    return run_load


def test_large_load_scans_source_only_for_ids_valid_counts_and_rejects(load):
    with recorded_scans() as scans:
        store = load(
            [make_source_count_row(section=n) for n in range(3000)]
            + [make_source_count_row(product=9)]
        )
    assert_rows_equal(store.read(COUNTS).select("section"), [(n,) for n in range(3000)])
    assert_rows_equal(
        store.read(COUNT_REJECTS), [(*make_source_count_row(product=9), "sku")]
    )
    assert scans["src_counts.parquet"] == 3


@pytest.mark.parametrize("sections", [1, 3000], ids=["small source", "large source"])
def test_handles_null_unknown_and_duplicate_ids(load, sections):
    output_columns = {"product": "sku", "site": "site", "user": "operator"}
    edge_case_rows = [
        make_source_count_row(**{field: id})
        for field in output_columns
        for id in (2, 3, 4, 9, 9, None)
    ]
    valid_rows = [make_source_count_row(section=n) for n in range(sections)]
    store = load(
        [*valid_rows, *edge_case_rows, make_source_count_row(site=4, qty=None)]
    )

    expected_keys = [("one", "one", "one")]
    for name in ("three", ""):
        expected_keys += [
            (name, "one", "one"),
            ("one", name, "one"),
            ("one", "one", name),
        ]
    assert_rows_equal(
        store.read(COUNTS).filter("section = 0").select(*output_columns.values()),
        expected_keys,
    )
    expected_rejects = [(*make_source_count_row(site=4, qty=None), "qty")] * 2
    for field, name in output_columns.items():
        expected_rejects += [
            (*make_source_count_row(**{field: id}), name) for id in (2, 3, 9, 9, None)
        ]
    assert_rows_equal(store.read(COUNT_REJECTS), expected_rejects)


def test_empty_source_produces_no_counts_or_rejects(load):
    store = load([])
    assert_rows_equal(store.read(COUNTS), [])
    assert_rows_equal(store.read(COUNT_REJECTS), [])
