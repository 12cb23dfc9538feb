"""Tests for reconciliation logic against hand-computed results, and for its physical plan."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelftally.functions.stock import DepotMapping
from shelftally.plans import queries, sql, steps
from shelftally.plans.reconcile import reconcile
from shelftally.reports.queries import stock_positions
from shelftally.schemas import CORRECTIONS, COUNTS, PRODUCTS, SNAPSHOTS
from tests.support.plans import get_executed_plan, recorded_scans, count_shuffled_rows
from tests.support.settings import setting
from tests.support.tables import (
    assert_rows_equal,
    create_dataframe,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

# sku, qty, location, site, day, operator
COUNT_ROWS = [
    ("A", 4, "L1", "Rende", 1, "u1"),  # Two locations sum to the book quantity.
    ("A", 6, "L2", "Rende", 1, "u1"),
    ("B", 3, "L1", "Rende", 1, "u1"),  # A shortage is a positive discrepancy.
    ("C", 7, "L1", "Nord", 1, "u1"),  # A surplus is a negative discrepancy.
    (
        "D",
        2,
        "L1",
        "Rende",
        1,
        "u1",
    ),  # Without a product row, the snapshot is not joined.
    ("E", 1, "L1", "Rende", 2, "u1"),  # No fallback to the previous day's snapshot.
    (
        "F",
        2,
        "L1",
        "Rende",
        1,
        "u1",
    ),  # Corrected: not reported, but included in the total.
    ("F", 3, "L1", "Rende", 1, "u2"),
    (
        "G",
        4,
        "L1",
        "Rende",
        1,
        "u1",
    ),  # The total spans both days and matches only on day 2.
    ("G", 5, "L2", "Rende", 2, "u1"),
    (
        "H",
        2,
        "L1",
        "Nord",
        1,
        "u1",
    ),  # Sites that share a depot are aggregated separately.
    ("H", 3, "L1", "Sud", 1, "u1"),
    ("K", 1, "L1", "rende", 1, "u1"),  # Site names are case-sensitive.
    ("M", 2, "L1", "Rende", 1, "u1"),  # A book quantity of 0 is not treated as missing.
]
# sku, day, qty, depot. Z has no counts, so it is never reported.
SNAPSHOT_ROWS = [
    *[
        (sku, 1, qty, "00")
        for sku, qty in zip("ABDEFGKMZ", [10, 5, 2, 1, 3, 4, 1, 0, 8])
    ],
    ("G", 2, 9, "00"),
    ("C", 1, 4, "FE"),
    ("H", 1, 5, "FE"),
]


@pytest.fixture
def stocktake(spark):
    counts = [
        (
            sku,
            qty,
            location,
            1,
            site,
            *[datetime(2024, 11, day, 23, 59, 59)] * 2,
            None,
            operator,
        )
        for sku, qty, location, site, day, operator in COUNT_ROWS
    ]
    snapshots = [
        (sku, date(2024, 11, day), qty, depot) for sku, day, qty, depot in SNAPSHOT_ROWS
    ]
    return (
        create_dataframe(spark, COUNTS.schema, counts),
        create_dataframe(
            spark,
            PRODUCTS.schema,
            [(sku, None, sku.lower(), None) for sku in "ABCEFGHKMZ"],
        ),
        create_dataframe(spark, SNAPSHOTS.schema, snapshots),
        create_dataframe(
            spark, CORRECTIONS.schema, [("F", "L1", 1, "Rende", "u1", None, None)]
        ),
    )


def test_reconcile_returns_expected_discrepancies(stocktake):
    columns = "sku site operator counted_qty total_counted_qty book_qty discrepancy depot".split()
    assert_rows_equal(
        reconcile(*stocktake).select(columns),
        [
            ("B", "Rende", "u1", 3, 3, 5, 2, "00"),
            ("C", "Nord", "u1", 7, 7, 4, -3, "FE"),
            ("D", "Rende", "u1", 2, 2, None, None, None),
            ("E", "Rende", "u1", 1, 1, None, None, None),
            ("F", "Rende", "u2", 3, 5, 3, -2, "00"),
            ("G", "Rende", "u1", 4, 9, 4, -5, "00"),
            ("H", "Nord", "u1", 2, 2, 5, 3, "FE"),
            ("H", "Sud", "u1", 3, 3, 5, 2, "FE"),
            ("K", "rende", "u1", 1, 1, None, None, None),
            ("M", "Rende", "u1", 2, 2, 0, -2, "00"),
        ],
    )


def test_reconcile_uses_custom_depot_mapping(stocktake):
    report = reconcile(*stocktake, DepotMapping({"Nord": "FE"}, default="00"))
    assert_rows_equal(
        report.filter("sku IN ('H', 'K')").select("sku", "site", "discrepancy"),
        [("H", "Nord", 3), ("H", "Sud", None)],
    )


def test_skewed_key_is_distributed_across_partitions(spark, stocktake, at_scale):
    counts, *other_tables = stocktake
    exploded_operators = F.expr("explode(transform(sequence(1, 4000), n -> string(n)))")
    skewed_counts = counts.filter("sku = 'B'").withColumn(
        "operator", exploded_operators
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = Counter(
            collect_rows(
                reconcile(skewed_counts, *other_tables).select(F.spark_partition_id())
            )
        )
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 4000 / 3


def test_stock_positions_prunes_unused_columns(spark, small_data):
    plan = get_executed_plan(stock_positions(spark, small_data))
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert {tuple(re.findall(r"(\w+):", schema)) for schema in read_schemas} == {
        ("sku", "qty", "site", "counted_at"),
        ("sku",),
        ("sku", "snapshot_date", "qty", "depot"),
    }


def test_zero_discrepancies_are_filtered_before_joining_count_rows(
    spark, small_data, at_scale
):
    plan_nodes = re.findall(
        r"Join .*(LeftAnti|Inner|LeftOuter)|(Filter) .*<=> 0",
        get_executed_plan(queries.reconcile(spark, small_data)),
    )
    # From the plan root down: corrections, count rows, discrepancy filter, products, book stock.
    expected = ["LeftOuter", "Inner", "Filter", "LeftOuter", "LeftOuter"]
    assert list(map("".join, plan_nodes)) == expected


def test_count_rows_are_shuffled_once(spark, small_data, at_scale):
    report = queries.reconcile(spark, small_data)
    assert_rows_equal(report.collect(), run_sql(small_data, sql.RECONCILE).fetchall())
    assert count_shuffled_rows(report, "note") == len(read_rows(small_data, COUNTS))


@pytest.mark.parametrize(
    "threshold", ["1k", "32k"], ids=["many corrections", "few corrections"]
)
def test_counts_are_scanned_only_for_totals_and_detail_rows(
    spark, small_data, threshold
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        with recorded_scans() as scans:
            report = queries.reconcile(spark, small_data).collect()
    assert_rows_equal(report, run_sql(small_data, sql.RECONCILE).fetchall())
    assert scans["stored_counts.parquet"] == 2


@pytest.mark.parametrize("threshold", ["-1", "64", "10m"])
def test_reconcile_handles_null_keys_and_duplicate_counts(spark, tmp_path, threshold):
    noon = datetime(2024, 11, 1, 12)

    def make_count(
        sku="A", qty=1, site="Rende", counted_at=noon, operator="u1"
    ) -> tuple:
        return sku, qty, "L1", 1, site, counted_at, counted_at, None, operator

    def run_reconcile(case_name: str, counts: list[tuple]) -> list[tuple]:
        tables = {
            COUNTS: counts,
            PRODUCTS: [("A", None, "a", None), (None, None, "none", None)],
            SNAPSHOTS: [("A", noon.date(), 20, "00"), (None, noon.date(), 1, "00")],
            CORRECTIONS: [("A", "L1", 1, "Rende", None, None, None)],
        }
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            report = queries.reconcile(
                spark, write_tables(tmp_path / case_name, tables)
            )
            return collect_rows(
                report.select("sku", "operator", "total_counted_qty", "discrepancy")
            )

    # Counts with a null timestamp add to the total. Those with a null SKU or site are not summed.
    unreported = [
        make_count(qty=10, counted_at=None),
        *[make_count(None, 2**62), make_count(qty=2**62, site=None)] * 2,
    ]
    reported = [
        make_count(),
        make_count(),
        make_count(operator=None),
        make_count("", qty=None),
    ]
    assert_rows_equal(
        run_reconcile("odd", reported + unreported),
        [
            ("A", "u1", 13, 7),
            ("A", "u1", 13, 7),
            ("A", None, 13, 7),
            ("", "u1", None, None),
        ],
    )
    assert_rows_equal(run_reconcile("empty", []), [])


def test_corrections_match_counts_for_skewed_sku(spark, stocktake, at_scale):
    counts, products, snapshots, _ = stocktake
    skewed_counts = counts.filter("sku = 'B'").withColumn(
        "section", F.expr("explode(sequence(1L, 900L))")
    )
    corrections = skewed_counts.filter("section % 3 = 0").withColumn(
        "section", F.expr("int(section)")
    )
    report = reconcile(skewed_counts, products, snapshots, corrections)
    assert_rows_equal(report.select("section"), [(n,) for n in range(1, 901) if n % 3])


def test_snapshots_for_dates_without_counts_are_not_shuffled(spark, small_data):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
        report = queries.reconcile(spark, small_data)
        assert_rows_equal(
            report.collect(), run_sql(small_data, sql.RECONCILE).fetchall()
        )
    assert (
        count_shuffled_rows(report, "book_qty")
        < len(read_rows(small_data, SNAPSHOTS)) / 2
    )


def test_not_null_filters_are_pushed_down_to_counts_scan(spark, small_data, at_scale):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_executed_plan(steps.append_if_absent(spark, small_data))
    assert "_salt" in plan
    assert re.search(
        r"PushedFilters: \[IsNotNull\(product_id\).*IsNotNull\(qty\)", plan
    )
