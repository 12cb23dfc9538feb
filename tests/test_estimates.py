"""Sketches and samples against their error bounds, and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import partial

import pandas as pd
import pytest

from shelftally.models import queries as models
from shelftally.plans.sql import ASSESSED_COUNTS, KEY
from shelftally.reports import queries as reports
from shelftally.reports import sql
from shelftally.reports.activity import estimate_distinct_counts
from shelftally.reports.count_quality import sample_for_recount
from shelftally.schemas import CORRECTIONS, COUNTS, PRODUCTS, SNAPSHOTS
from shelftally.session import run_concurrently
from shelftally.sources.tables import read_tables
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

STOCKTAKE_TABLES = (COUNTS, PRODUCTS, SNAPSHOTS, CORRECTIONS)
CUTOFF = datetime(2024, 4, 1)


def compute_roc_auc(scored: list[tuple[float, bool]]) -> float:
    cases = pd.DataFrame(scored, columns=["score", "outcome"])
    positives = cases.outcome.sum()
    negatives = (~cases.outcome).sum()
    rank_sum = cases.score.rank()[cases.outcome].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_reach_is_exact_for_small_sets(spark, awkward_data):
    result = reports.approx_count_reach(spark, awkward_data)
    assert_matches_sql(result, awkward_data, sql.EXACT_COUNT_REACH)


def test_reach_is_close_for_large_sets_and_ignores_repeats(spark):
    submitted = spark.range(120_000, numPartitions=1).selectExpr(
        "id AS product_id",
        "1L AS site_id",
        "string(id % 50000) AS location",
        "0L AS section",
        "TIMESTAMP_NTZ '2024-04-01 00:00:00' + make_dt_interval(int(id % 2)) AS counted_at",
    )
    estimates = collect_rows(estimate_distinct_counts(submitted))
    assert len(estimates) == 3
    for _, day, rows, products, places in estimates:
        assert rows == (60_000 if day else 120_000)
        assert (products, places) == pytest.approx(
            (rows, 25_000 if day else 50_000), rel=0.05
        )
    doubled = estimate_distinct_counts(submitted.union(submitted).repartition(5))
    assert_rows_equal(
        doubled, [(site, day, 2 * rows, *rest) for site, day, rows, *rest in estimates]
    )


def test_quantiles_hold_their_ranks(spark, large_data):
    sizes = f"""SELECT site, list(abs(discrepancy) ORDER BY abs(discrepancy))
                FROM ({sql.STOCK_POSITIONS}) WHERE discrepancy != 0 GROUP BY site"""
    expected = dict(run_sql(large_data, sizes).fetchall())
    result = collect_rows(reports.approx_discrepancy_quantiles(spark, large_data))
    assert_rows_equal(
        [row[:2] for row in result], [(site, len(v)) for site, v in expected.items()]
    )
    for site, n, *estimates in result:
        values, slack = expected[site], 0.005 * n + 1
        for share, value in zip((0.5, 0.9, 0.99), estimates):
            first = bisect_left(values, value) + 1
            last = bisect_right(values, value)
            assert first <= last and first - slack <= share * n <= last + slack


def test_the_sample_has_the_exact_size_and_mirrors_each_site(spark, large_data):
    sites = defaultdict(list)
    samples = defaultdict(list)
    for row in run_sql(
        large_data, f"SELECT {KEY}, qty, counted_at FROM stored_counts"
    ).fetchall():
        sites[row[2]].append(row)
    for row in collect_rows(reports.recount_sample(spark, large_data)):
        samples[row[2]].append(row)
    for site, rows in sites.items():
        drawn, n, k = samples[site], len(rows), math.ceil(len(rows) / 50)
        assert len(drawn) == len({row[:-1] for row in drawn} & set(rows)) == k
        assert {row[-1] for row in drawn} == {n / k}
        for trait in (lambda r: r[0], lambda r: r[4], lambda r: r[6].date()):
            in_site, in_sample = Counter(map(trait, rows)), Counter(map(trait, drawn))
            assert (
                max(abs(in_site[v] / n - in_sample[v] / k) for v in in_site)
                <= 2.5 / k**0.5
            )


def test_the_sample_depends_on_the_seed_but_not_on_the_layout(
    spark, awkward_data, at_scale
):
    (counts,) = read_tables(spark, awkward_data, COUNTS)
    sample = collect_rows(sample_for_recount(counts, one_in=5))
    assert_rows_equal(sample_for_recount(counts.repartition(7), one_in=5), sample)
    assert set(collect_rows(sample_for_recount(counts, one_in=5, seed=1))) != set(
        sample
    )


def test_risk_ranks_stock_that_later_proves_wrong(spark, large_data):
    result = collect_rows(models.discrepancy_risk(spark, large_data))
    uncounted = f"""
        SELECT sku, depot, arg_max(qty, snapshot_date) FROM stored_snapshots
        ANTI JOIN (SELECT sku, {sql.DEPOT_OF_SITE} AS depot FROM stored_counts
                   WHERE counted_at < '{CUTOFF}') USING (sku, depot)
        WHERE snapshot_date < '{CUTOFF.date()}' GROUP BY sku, depot"""
    assert_rows_equal(
        [row[:3] for row in result], run_sql(large_data, uncounted).fetchall()
    )
    compared = run_sql(large_data, sql.COMPARED_DEPOTS).fetchall()
    wrong = {row[:2]: row[-1] != 0 for row in compared if row[-1] is not None}
    assert all(0 <= row[3] <= 1 for row in result)
    assert (
        compute_roc_auc([(r[3], wrong[r[:2]]) for r in result if r[:2] in wrong]) >= 0.6
    )


def test_likelihood_ranks_counts_that_were_corrected(spark, large_data):
    result = collect_rows(models.correction_likelihood(spark, large_data))
    cases = f"""SELECT {KEY}, discrepancy, corrected FROM ({ASSESSED_COUNTS})
                WHERE discrepancy IS DISTINCT FROM 0 AND counted_at >= '{CUTOFF}'"""
    corrected = {row[:-1]: row[-1] for row in run_sql(large_data, cases).fetchall()}
    assert_rows_equal([row[:-1] for row in result], corrected)
    assert all(0 <= row[-1] <= 1 for row in result)
    assert compute_roc_auc([(row[-1], corrected[row[:-1]]) for row in result]) >= 0.6


def test_the_forecast_beats_the_last_quantity(spark, small_data):
    result = collect_rows(models.forecast_book_stock(spark, small_data))
    targets = """
        SELECT sku, depot, snapshot_date,
               lag(qty) OVER (PARTITION BY sku, depot ORDER BY snapshot_date) AS last_qty, qty
        FROM stored_snapshots
        QUALIFY last_qty IS NOT NULL AND snapshot_date = max(snapshot_date) OVER ()"""
    assert_rows_equal(
        [row[:-1] for row in result], run_sql(small_data, targets).fetchall()
    )
    error = sum(abs(predicted - actual) for *_, actual, predicted in result)
    assert error <= 0.9 * sum(abs(last - actual) for *_, last, actual, _ in result)


def test_segments_are_tight(spark, small_data):
    result = models.cluster_stock_behaviour(spark, small_data).toArrow().to_pandas()
    series = defaultdict(list)
    for sku, _, qty, depot in sorted(read_rows(small_data, SNAPSHOTS)):
        series[sku, depot].append(qty)
    expected = []
    for key, qty in (
        (key, pd.Series(qty)) for key, qty in series.items() if len(qty) >= 5
    ):
        steps = qty.diff().dropna()
        expected.append(
            (*key, *(float(x.mean()) for x in (steps < 0, steps > 0, qty <= 0)))
        )
    assert_rows_equal(result.drop(columns="segment").itertuples(index=False), expected)

    shares = result[["fall_share", "rise_share", "empty_share"]]
    within = (shares - shares.groupby(result.segment).transform("mean")) ** 2
    assert within.values.sum() <= 0.2 * ((shares - shares.mean()) ** 2).values.sum()
    assert set(result.segment) == {0, 1, 2, 3}


def test_no_model_sees_what_it_predicts(spark, awkward_data, tmp_path):
    tables = {table: read_rows(awkward_data, table) for table in STOCKTAKE_TABLES}
    earlier = [row for row in tables[COUNTS] if row[5] < CUTOFF]
    earlier_keys = {(row[0], *row[2:5], row[8]) for row in earlier}

    def raised_from(first_day: date) -> list[tuple]:
        return [
            (s, day, q + 9 * (day >= first_day), d)
            for s, day, q, d in tables[SNAPSHOTS]
        ]

    changes = {
        models.discrepancy_risk: {
            COUNTS: earlier,
            SNAPSHOTS: raised_from(CUTOFF.date()),
        },
        models.correction_likelihood: {
            CORRECTIONS: [row for row in tables[CORRECTIONS] if row[:5] in earlier_keys]
        },
        models.forecast_book_stock: {
            SNAPSHOTS: raised_from(max(r[1] for r in tables[SNAPSHOTS]))
        },
    }

    def scores(model, data_dir: str) -> list[tuple]:
        return collect_rows(model(spark, data_dir).drop("actual_qty"))

    for model, changed in changes.items():
        folders = awkward_data, write_tables(
            tmp_path / model.__name__, tables | changed
        )
        before, after = run_concurrently(
            spark, *(partial(scores, model, f) for f in folders)
        )
        assert len({row[-1] for row in before}) > 1
        assert_rows_equal(after, before)


def test_models_cope_with_nothing_to_learn_from(spark, tmp_path):
    counts = [("A", 1, "L1", 1, "Rende", CUTOFF, CUTOFF, None, "ada")]
    snapshots = [("A", date(2024, 3, day), 4, "00") for day in range(1, 6)]
    data = write_tables(
        tmp_path, dict(zip(STOCKTAKE_TABLES, (counts, [], snapshots, [])))
    )
    assert_rows_equal(models.discrepancy_risk(spark, data), [("A", "00", 4, 0.5)])
    assert_rows_equal(
        models.correction_likelihood(spark, data).select("likelihood"), [(0.5,)]
    )
    assert_rows_equal(
        models.cluster_stock_behaviour(spark, data), [("A", "00", 0.0, 0.0, 0.0, 0)]
    )
    empty = write_tables(tmp_path / "empty", {SNAPSHOTS: []})
    assert_rows_equal(models.cluster_stock_behaviour(spark, empty), [])
    assert_rows_equal(models.forecast_book_stock(spark, empty), [])
