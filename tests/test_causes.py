"""Tests that injected faults are reported as discrepancy causes and put adjustments on hold."""

from collections import Counter
from datetime import date, datetime

import pytest

from shelftally import schemas
from shelftally.reports import sql
from shelftally.reports.causes import find_offsetting_shelf_skus
from shelftally.reports.depots import compute_book_adjustments
from shelftally.reports.queries import explain_discrepancies
from tests.support.plans import get_max_output_rows
from tests.support.tables import (
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    run_sql,
    write_tables,
)


def count(
    sku, qty, *, shelf=None, section=0, site="Rende", day=2, operator="ada"
) -> tuple:
    counted_at = datetime(2024, 4, day, 9)
    return (
        sku,
        qty,
        shelf or sku,
        section,
        site,
        counted_at,
        counted_at,
        None,
        operator,
    )


def make_snapshot_row(sku, qty, *, depot="00", day=2) -> tuple:
    return (sku, date(2024, 4, day), qty, depot)


# Each case lists counts, book stock snapshots, and the expected (sku, site, cause, qty) rows.
DISCREPANCY_CASES = [
    (
        [count("lost", 5)],
        [make_snapshot_row("lost", 9)],
        [("lost", "Rende", "real_loss", 4)],
    ),
    ([count("fine", 5)], [make_snapshot_row("fine", 5)], []),
    (
        [count("twice", 6), count("twice", 6, operator="bo")],
        [make_snapshot_row("twice", 6)],
        [("twice", "Rende", "double_count", -6)],
    ),
    (
        [count("recounted", 2)],
        [make_snapshot_row("recounted", 10)],
        [
            ("recounted", "Rende", "ignored_recount", 5),
            ("recounted", "Rende", "real_loss", 3),
        ],
    ),
    (
        [count("typo", qty, section=n) for n, qty in enumerate([4, 4, 4, 4, 400])],
        [make_snapshot_row("typo", 20)],
        [("typo", "Rende", "miscount", -396)],
    ),
    (
        [count("left", 1, shelf="S"), count("right", 9, shelf="S")],
        [make_snapshot_row("left", 4), make_snapshot_row("right", 6)],
        [("left", "Rende", "mix_up", 3), ("right", "Rende", "mix_up", -3)],
    ),
    (
        [count("old", 3), count("new", 4)],
        [make_snapshot_row("new", 7)],
        [("new", "Rende", "recoding", 3)],
    ),
    (
        [count("sold", 5, day=1), count("sold", 5, section=1)],
        [make_snapshot_row("sold", 10, day=1), make_snapshot_row("sold", 8)],
        [("sold", "Rende", "timing", -2)],
    ),
    (
        [count("moved", 1), count("moved", 9, site="Nord")],
        [make_snapshot_row("moved", 5), make_snapshot_row("moved", 5, depot="FE")],
        [
            ("moved", "Rende", "unbooked_transfer", 4),
            ("moved", "Nord", "unbooked_transfer", -4),
        ],
    ),
    (
        [count("shared", 6, site="Nord"), count("shared", 3, site="Sud")],
        [make_snapshot_row("shared", 10, depot="FE")],
        [
            ("shared", "Nord", "unbooked_transfer", 3),
            ("shared", "Nord", "real_loss", 1),
            ("shared", "Sud", "unbooked_transfer", 7),
        ],
    ),
    # The depot total matches book stock on its last count date, so there is no real loss.
    (
        [count("early", 6, site="Nord", day=1), count("early", 4, site="Sud")],
        [
            make_snapshot_row("early", 12, depot="FE", day=1),
            make_snapshot_row("early", 10, depot="FE"),
        ],
        [
            ("early", "Nord", "timing", 2),
            ("early", "Nord", "unbooked_transfer", 4),
            ("early", "Sud", "unbooked_transfer", 6),
        ],
    ),
    # The double count is attributed to the site with the smaller quantity.
    (
        [
            count("far", 20, site="Nord"),
            *(count("far", 3, site="Sud", operator=o) for o in "ab"),
        ],
        [make_snapshot_row("far", 23, depot="FE")],
        [
            ("far", "Nord", "unbooked_transfer", 3),
            ("far", "Sud", "double_count", -3),
            ("far", "Sud", "unbooked_transfer", 20),
        ],
    ),
    # The site counted later has no book quantity, so the depot falls back to the earlier site's.
    (
        [count("gap", 6, site="Nord", day=1), count("gap", 4, site="Sud")],
        [make_snapshot_row("gap", 10, depot="FE", day=1)],
        [("gap", "Nord", "unbooked_transfer", 4)],
    ),
]


def test_identifies_injected_discrepancy_causes(spark, tmp_path):
    counts, snapshots, expected = (sum(rows, []) for rows in zip(*DISCREPANCY_CASES))
    recounted_at = datetime(2024, 4, 3)
    tables = {
        schemas.COUNTS: counts,
        schemas.SNAPSHOTS: snapshots,
        schemas.PRODUCTS: {(row[0], None, "", None) for row in counts},
        schemas.CORRECTIONS: [],
        schemas.CATALOGUE: [
            (1, "recounted", None, None, ""),
            (2, "new", "old", None, ""),
        ],
        schemas.SITES: [(1, "Rende")],
        schemas.USERS: [(1, "ada")],
        schemas.SOURCE_COUNTS: [
            (1, 1, 1, 7, 0, "recounted", None, recounted_at, recounted_at)
        ],
    }
    result = explain_discrepancies(spark, write_tables(tmp_path, tables))
    assert_rows_equal(result.select("sku", "site", "cause", "qty"), expected)


def test_open_discrepancies_are_fully_attributed_to_causes(spark, awkward_data):
    qty_totals, share_totals = Counter(), Counter()
    for *position, _, qty, share, _ in collect_rows(
        explain_discrepancies(spark, awkward_data)
    ):
        qty_totals[tuple(position)] += qty
        share_totals[tuple(position)] += share
    positions_sql = f"SELECT sku, site, discrepancy FROM ({sql.OPEN_POSITIONS})"
    assert dict(qty_totals) == {
        row: row[2] for row in run_sql(awkward_data, positions_sql).fetchall()
    }
    assert list(share_totals.values()) == pytest.approx([1] * len(share_totals))


def test_offsetting_skus_on_one_shelf_do_not_cause_join_explosion(spark, tmp_path):
    discrepancy_expr = "id % 2 * 2 - 1 AS discrepancy"
    skus = spark.range(4000).selectExpr(
        "string(id) AS sku", "'00' AS depot", discrepancy_expr
    )
    shelves = skus.selectExpr(
        "sku", "depot", "'Rende' site", "'L' location", "1 section"
    )
    result = find_offsetting_shelf_skus(shelves, skus, str(tmp_path))
    assert len(result.collect()) == get_max_output_rows(result) == 4000


def test_unsafe_adjustments_are_held_not_dropped(spark):
    counts = [
        count("plain", 5),
        count("bar code", 8_971_567_289),
        *(count("typo", qty, section=n) for n, qty in enumerate([4, 4, 4, 4, 44])),
        *(count("twice", 6, operator=name) for name in ("ada", "bo")),
        count("sold since", 1),
    ]
    snapshots = [
        *{make_snapshot_row(row[0], 9) for row in counts},
        make_snapshot_row("sold since", 2, day=3),
    ]
    adjustments = compute_book_adjustments(
        create_dataframe(spark, schemas.COUNTS.schema, counts),
        create_dataframe(spark, schemas.SNAPSHOTS.schema, snapshots),
    )
    assert dict(collect_rows(adjustments.select("sku", "hold_reason"))) == {
        "plain": None,
        "bar code": "outlier",
        "typo": "outlier",
        "twice": "double_count",
        "sold since": "negative_stock",
    }
