"""Test every query that has a SQL equivalent against DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelftally.plans import queries as plans
from shelftally.plans import sql as plans_sql
from shelftally.plans import steps
from shelftally.reports import queries as reports
from shelftally.reports import sql as reports_sql
from shelftally.schemas import STORE_TABLES
from shelftally.streaming import queries as streams
from shelftally.streaming import sql as streams_sql
from tests.support.settings import disable_broadcast
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    write_tables,
)

QUERY_SQL_MODULE_PAIRS = [
    (plans, plans_sql),
    (steps, plans_sql),
    (reports, reports_sql),
    (streams, streams_sql),
]
# Each query's reference SQL is the constant with the same name in upper case.
QUERY_CASES = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in QUERY_SQL_MODULE_PAIRS
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
}


def run_all_queries(spark, data_dir: str) -> dict[str, Future]:
    """Return a future of (columns, rows, plan) for each query.

    Queries run concurrently because planning dominates their runtime on small data.
    """

    def run_query(query) -> tuple:
        df = query(spark, data_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        return df.columns, collect_rows(df), plan

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, (query, _) in QUERY_CASES.items()
        }


@pytest.fixture(scope="module")
def on_sample_tables(spark, small_data):
    return run_all_queries(spark, small_data)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_data):
    with disable_broadcast(spark):
        return run_all_queries(spark, awkward_data)


@pytest.mark.parametrize("name", QUERY_CASES)
def test_matches_sql_on_sample_tables(on_sample_tables, small_data, name):
    columns, rows, _ = on_sample_tables[name].result()
    expected = run_sql(small_data, QUERY_CASES[name][1])
    assert columns == list(expected.columns)
    assert_rows_equal(rows, expected.fetchall())


@pytest.mark.parametrize("name", QUERY_CASES)
def test_matches_sql_on_edge_case_tables_without_broadcast(
    on_awkward_tables, awkward_data, name
):
    _, rows, plan = on_awkward_tables[name].result()
    expected = run_sql(awkward_data, QUERY_CASES[name][1]).fetchall()
    assert expected, "the made-up tables should exercise this query"
    assert_rows_equal(rows, expected)
    assert not [
        operator
        for operator in ("Cartesian", "Broadcast", "BatchEvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", ["site_accuracy", "place_rollup"])
def test_returns_totals_for_empty_store(spark, tmp_path, name):
    empty_store_path = write_tables(tmp_path, {table: [] for table in STORE_TABLES})
    query, sql = QUERY_CASES[name]
    assert_matches_sql(query(spark, empty_store_path), empty_store_path, sql)
