"""Tests for unapplied review flags and recount plans, using row-by-row reference implementations."""

from collections import Counter, defaultdict

import pytest

from shelftally.plans import sql
from shelftally.plans.queries import reconcile
from shelftally.reports import queries
from shelftally.reports.recounts import plan_recounts
from shelftally.schemas import COUNTS
from shelftally.sources.tables import read_tables
from tests.support.brute_force import (
    REVIEW,
    get_unloaded_workbooks,
    write_expected_store,
    parse_long,
)
from tests.support.settings import disable_broadcast
from tests.support.tables import assert_rows_equal, collect_rows, run_sql


def query_keys(data_dir: str, from_clause: str) -> set[tuple]:
    return set(run_sql(data_dir, f"SELECT {sql.KEY} FROM {from_clause}").fetchall())


def find_lost_review_marks(data_dir: str, loaded_store_dir: str):
    count_keys = query_keys(data_dir, "stored_counts")
    corrected_keys = count_keys & query_keys(loaded_store_dir, "stored_corrections")
    for workbook in get_unloaded_workbooks(data_dir, REVIEW, ledger=[]):
        columns = {
            header: n for n, header in sorted(workbook.sheet[1].items(), reverse=True)
        }
        for row_no in set(workbook.sheet) - {1}:
            headers = "Corretto", "sku", "sez", "sede", "luogo", "operatore"
            flag, sku, section, *rest = (
                workbook.sheet[row_no].get(columns[h]) for h in headers
            )
            key = (sku, parse_long(section), *rest)
            if flag is not None and parse_long(flag) != 0 and key not in corrected_keys:
                conditions = (
                    None in key,
                    key not in count_keys,
                    parse_long(flag) != 1,
                    True,
                )
                reason = ("bad_key", "no_count", "bad_flag", "file_skipped")[
                    conditions.index(True)
                ]
                yield workbook.name, row_no, flag, *key, reason


def assert_balanced_workload(plan: list[tuple], data_dir: str) -> None:
    recount_skus = defaultdict(set)
    site_operators = defaultdict(set)
    excluded_operators = defaultdict(set)
    known_discrepancies = f"({sql.RECONCILE}) WHERE discrepancy IS NOT NULL"
    for sku, section, site, location, _ in query_keys(data_dir, known_discrepancies):
        recount_skus[site, location, section].add(sku)
    for sku, section, site, location, operator in query_keys(data_dir, "stored_counts"):
        site_operators[site].add(operator)
        if sku in recount_skus.get((site, location, section), ()):
            excluded_operators[site, location, section].add(operator)
    eligible = {
        shelf: site_operators[shelf[0]] - excluded_operators[shelf]
        for shelf in recount_skus
    }
    assert_rows_equal(
        [r[:5] for r in plan],
        [(*s, len(recount_skus[s]), len(eligible[s])) for s in recount_skus],
    )

    workloads = defaultdict(Counter)
    fair_shares = defaultdict(Counter)
    max_shelf_skus = Counter()
    for site, location, section, num_skus, num_candidates, assignee in plan:
        assert assignee in (eligible[site, location, section] or {None})
        max_shelf_skus[site] = max(max_shelf_skus[site], num_skus)
        if num_candidates:
            workloads[site][assignee] += num_skus
            fair_shares[site].update(
                dict.fromkeys(
                    eligible[site, location, section], num_skus / num_candidates
                )
            )
    for site in workloads:
        assert (
            max(workloads[site].values())
            <= 1.1 * max(fair_shares[site].values()) + max_shelf_skus[site]
        )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_unapplied_review_flags_match_reference(
    spark, request, data, tmp_path, at_scale
):
    data_dir = request.getfixturevalue(data)
    expected = list(
        find_lost_review_marks(data_dir, write_expected_store(data_dir, tmp_path))
    )
    assert len({row[-1] for row in expected}) >= 3
    assert_rows_equal(queries.lost_review_marks(spark, data_dir), expected)


def test_recount_plan_excludes_original_operators_and_is_balanced(spark, small_data):
    assert_balanced_workload(
        collect_rows(queries.plan_recounts(spark, small_data)), small_data
    )


def test_recount_plan_is_balanced_with_multiple_teams_and_batches(spark, large_data):
    (counts,) = read_tables(spark, large_data, COUNTS)
    plan = plan_recounts(
        reconcile(spark, large_data), counts, team_size=50, shelves_per_lot=400
    )
    assert_balanced_workload(collect_rows(plan), large_data)


def test_recount_plan_for_edge_cases_is_independent_of_join_strategy(
    spark, awkward_data
):
    plan = collect_rows(queries.plan_recounts(spark, awkward_data))
    assert_balanced_workload(plan, awkward_data)
    with disable_broadcast(spark):
        assert_rows_equal(queries.plan_recounts(spark, awkward_data), plan)
