from datetime import datetime

import pytest

from shelftally.plans import sql
from shelftally.plans.closing import close_stocktake
from shelftally.plans.loads import load_counts
from shelftally.plans.queries import CLOSING_TIME
from shelftally.schemas import (
    CORRECTIONS,
    COUNT_REJECTS,
    COUNTS,
    FINAL_REPORT,
    STOCKTAKE,
)
from shelftally.sources.remote import RemoteTables
from shelftally.storage.store import Store
from tests.support.faults import Stopped, fail_before_commit
from tests.support.plans import get_executed_plan
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    collect_rows,
)


def read_count_timestamps(store: Store) -> list[datetime]:
    return [
        counted_at
        for (counted_at,) in collect_rows(store.read(COUNTS).select("counted_at"))
    ]


def test_rows_stay_in_correct_stocktake_across_failures_retries_and_reloads(
    spark, awkward_data, tmp_path
):
    live = Store.starting_from(spark, awkward_data)
    archive = Store(spark, tmp_path / "march")
    remote = RemoteTables.from_folder(spark, awkward_data)
    for table in (CORRECTIONS, STOCKTAKE, FINAL_REPORT):
        with fail_before_commit(table), pytest.raises(Stopped):
            close_stocktake(live, archive, remote, CLOSING_TIME)
    reports = close_stocktake(live, archive, remote, CLOSING_TIME)
    assert_matches_sql(reports, awkward_data, sql.CLOSE_STOCKTAKE)
    closed_report = reports.filter("stocktake = 'closed'").drop("stocktake")
    assert_rows_equal(archive.read(FINAL_REPORT), collect_rows(closed_report))

    def union_live_and_archive(table):
        return live.read(table).union(archive.read(table))

    assert_rows_equal(
        union_live_and_archive(CORRECTIONS), read_rows(awkward_data, CORRECTIONS)
    )
    assert set(collect_rows(union_live_and_archive(COUNTS))) >= set(
        read_rows(awkward_data, COUNTS)
    )
    assert_matches_sql(
        union_live_and_archive(COUNT_REJECTS), awkward_data, sql.REJECTED_COUNTS
    )
    load_counts(live, remote)
    assert (
        max(read_count_timestamps(archive))
        < CLOSING_TIME
        <= min(read_count_timestamps(live))
    )

    next_archive = Store(spark, tmp_path / "april")
    next_closing_time = datetime(2024, 4, 10)
    close_stocktake(live, next_archive, remote, next_closing_time)
    assert all(
        CLOSING_TIME <= ts < next_closing_time
        for ts in read_count_timestamps(next_archive)
    )
    with pytest.raises(ValueError, match="already closed"):
        close_stocktake(live, archive, remote, CLOSING_TIME)


def test_writes_stored_counts_to_new_archive_without_shuffle(
    spark, awkward_data, at_scale, tmp_path
):
    executed_plans = []

    class PlanRecordingStore(Store):
        def append(self, table, rows, label=""):
            if table is COUNTS:
                executed_plans.append(get_executed_plan(rows))
            super().append(table, rows, label)

    live = Store.starting_from(spark, awkward_data)
    archive = PlanRecordingStore(spark, tmp_path)
    remote = RemoteTables.from_folder(spark, awkward_data)
    reports = close_stocktake(live, archive, remote, CLOSING_TIME)
    assert_matches_sql(reports, awkward_data, sql.CLOSE_STOCKTAKE)
    corrections = live.read(CORRECTIONS).union(archive.read(CORRECTIONS))
    assert_rows_equal(corrections, read_rows(awkward_data, CORRECTIONS))
    assert "Exchange" not in executed_plans[0]
