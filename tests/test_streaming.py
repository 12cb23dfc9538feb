"""Tests for streaming queries with out-of-order micro-batches and failure recovery."""

import os
import time
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftally.plans.sql import REJECTED_COUNTS
from shelftally.schemas import (
    CORRECTIONS,
    COUNT_ACTIVITY,
    COUNT_REJECTS,
    COUNTS,
    DAY_TOTALS,
    LEDGER,
    LIVE_DISCREPANCIES,
    PRODUCTS,
    REVIEW_FILES,
    SNAPSHOTS,
    SOURCE_COUNTS,
    STOCK_FILES,
    WORKBOOK_REJECTS,
)
from shelftally.sources.remote import RemoteTables
from shelftally.sources.tables import read_tables, stream_table
from shelftally.sources.workbooks import watch_folder
from shelftally.storage.store import Store
from shelftally.streaming import loads, monitors, queries, sql
from shelftally.streaming.batches import StreamConfig
from tests.support.brute_force import (
    REMOTE_SOURCE_TABLES,
    RUN_TIME,
    write_expected_store,
)
from tests.support.faults import fail_before_commit
from tests.support.tables import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    collect_rows,
    write_tables,
)
from tests.support.workbooks import STOCK_HEADERS, build_workbook, write_files


@pytest.fixture
def schedule(tmp_path) -> StreamConfig:
    return StreamConfig(checkpoint=str(tmp_path / "progress"))


def backdate(path: Path, years: int = 1) -> None:
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


def write_backdated_file(inbox: Path, table, rows: list[tuple]) -> None:
    """Write a Parquet file with a modification time one year before the previous file's."""
    path = inbox / f"{table.name}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(table.schema, rows), path)
    backdate(path, years=len(list(path.parent.iterdir())))


def run_stream_until_failure(start_query, before_commit_of) -> None:
    with fail_before_commit(before_commit_of):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()


def create_remote_tables_from_inbox(spark, data_dir: str, inbox: Path) -> RemoteTables:
    counts = stream_table(spark, inbox, SOURCE_COUNTS, files_per_batch=1)
    return replace(RemoteTables.from_folder(spark, data_dir), counts=counts)


def test_streaming_file_loads_match_batch_loads(spark, small_data, tmp_path):
    expected_dir = write_expected_store(small_data, tmp_path)
    assert_rows_equal(
        queries.stream_stock_files(spark, small_data),
        read_rows(expected_dir, SNAPSHOTS),
    )
    assert_rows_equal(
        queries.stream_review_files(spark, small_data),
        read_rows(expected_dir, CORRECTIONS),
    )


def test_stock_file_precedence_follows_name_not_arrival_order(
    spark, awkward_data, tmp_path, schedule
):
    store = Store.starting_from(spark, awkward_data)
    files = sorted(read_rows(awkward_data, STOCK_FILES))

    def start_query():
        file_stream = stream_table(spark, tmp_path, STOCK_FILES)
        return loads.stream_stock_files(store, file_stream, schedule, RUN_TIME)

    write_backdated_file(tmp_path, STOCK_FILES, files[10:])
    start_query().awaitTermination()
    initial_rows = set(collect_rows(store.read(SNAPSHOTS)))
    write_backdated_file(tmp_path, STOCK_FILES, files[:10] + files)
    run_stream_until_failure(start_query, before_commit_of=LEDGER)
    start_query().awaitTermination()

    expected_dir = write_expected_store(
        awkward_data, tmp_path / "expected", skip={"corrections"}
    )
    assert initial_rows - set(
        read_rows(expected_dir, SNAPSHOTS)
    ), "some early rows should be displaced"
    for table in (SNAPSHOTS, LEDGER):
        assert_rows_equal(store.read(table), read_rows(expected_dir, table))


def test_running_query_loads_new_files_from_watched_folder(
    spark, awkward_data, tmp_path, schedule
):
    store = Store.starting_from(spark, awkward_data)
    files = {
        name: content for name, _, content in read_rows(awkward_data, REVIEW_FILES)
    }
    late_file = (
        Path(write_files(tmp_path / "draft", {"x": files.pop("review 2.xlsx")})) / "x"
    )
    inbox = write_files(tmp_path / "inbox 50%", files)
    file_stream = watch_folder(spark, inbox)
    interval_config = replace(schedule, every="100 milliseconds")
    query = loads.stream_review_files(store, file_stream, interval_config, RUN_TIME)
    try:
        query.processAllAvailable()
        backdate(late_file)
        late_file.rename(f"{inbox}/review 2.xlsx")
        query.processAllAvailable()
    finally:
        query.stop()

    expected_dir = write_expected_store(
        awkward_data, tmp_path / "expected", skip={"snapshots"}
    )
    for table in (CORRECTIONS, LEDGER):
        assert_rows_equal(store.read(table), read_rows(expected_dir, table))


def test_late_arriving_review_file_is_loaded(spark, awkward_data, tmp_path, schedule):
    store = Store.starting_from(spark, awkward_data)
    files = read_rows(awkward_data, REVIEW_FILES)
    for batch in (files[:2], files[2:]):
        write_backdated_file(tmp_path, REVIEW_FILES, batch)
        file_stream = stream_table(spark, tmp_path, REVIEW_FILES)
        loads.stream_review_files(
            store, file_stream, schedule, RUN_TIME
        ).awaitTermination()
    expected_dir = write_expected_store(awkward_data, tmp_path / "expected")
    assert_rows_equal(store.read(CORRECTIONS), read_rows(expected_dir, CORRECTIONS))


def test_watch_folder_detects_old_hidden_empty_and_repaired_files(
    spark, tmp_path, schedule
):
    store = Store(spark, tmp_path / "store")
    inbox = tmp_path / "inbox"

    def load_file_and_get_skus(prefix: str, sku: str | None) -> list:
        name = f"{prefix} 03-04-2024.xlsx"
        write_files(
            inbox, {name: build_workbook(STOCK_HEADERS, [sku, 1, "00"]) if sku else b""}
        )
        backdate(inbox / name, years=len(list(inbox.iterdir())))
        loads.stream_stock_files(
            store, watch_folder(spark, inbox), schedule
        ).awaitTermination()
        return sorted(sku for sku, *_ in collect_rows(store.read(SNAPSHOTS)))

    assert load_file_and_get_skus("_u", "A") == ["A"]
    assert load_file_and_get_skus(".d", "B") == ["A", "B"]
    assert load_file_and_get_skus("e", None) == ["A", "B"]
    rejects = store.read(WORKBOOK_REJECTS).select("file_name", "reason")
    assert_rows_equal(rejects, [("e 03-04-2024.xlsx", "unreadable")])
    assert load_file_and_get_skus("e", "C") == ["A", "B", "C"]


def test_counts_and_rejects_are_written_exactly_once(
    spark, awkward_data, tmp_path, schedule
):
    store = Store.starting_from(spark, awkward_data)
    rows = read_rows(awkward_data, SOURCE_COUNTS)
    for offset in range(2):
        write_backdated_file(tmp_path, SOURCE_COUNTS, rows[offset::3])

    def start_query():
        return loads.stream_counts(
            store,
            create_remote_tables_from_inbox(spark, awkward_data, tmp_path),
            schedule,
        )

    run_stream_until_failure(start_query, before_commit_of=COUNTS)
    start_query().awaitTermination()
    write_backdated_file(tmp_path, SOURCE_COUNTS, rows[2::3])
    start_query().awaitTermination()
    assert_matches_sql(store.read(COUNTS), awkward_data, sql.STREAM_COUNTS)
    assert_matches_sql(store.read(COUNT_REJECTS), awkward_data, REJECTED_COUNTS)


def test_discrepancies_are_updated_after_each_batch(
    spark, small_data, tmp_path, schedule
):
    store = Store(spark, tmp_path / "store")
    tables = {
        t: read_rows(small_data, t)
        for t in (*REMOTE_SOURCE_TABLES, PRODUCTS, SNAPSHOTS)
    }
    first_batch = tables[SOURCE_COUNTS][1::2]
    second_batch = tables[SOURCE_COUNTS][::2]
    first_batch_data = write_tables(
        tmp_path / "halfway", tables | {SOURCE_COUNTS: first_batch}
    )

    def start_query():
        remote = create_remote_tables_from_inbox(spark, small_data, tmp_path)
        static_tables = read_tables(spark, small_data, PRODUCTS, SNAPSHOTS)
        return monitors.stream_discrepancies(store, remote, *static_tables, schedule)

    write_backdated_file(tmp_path, SOURCE_COUNTS, first_batch)
    run_stream_until_failure(start_query, before_commit_of=LIVE_DISCREPANCIES)
    start_query().awaitTermination()
    initial_df = store.read(LIVE_DISCREPANCIES)
    assert_matches_sql(initial_df, first_batch_data, sql.STREAM_DISCREPANCIES)
    write_backdated_file(tmp_path, SOURCE_COUNTS, second_batch)
    for table in (DAY_TOTALS, COUNTS):
        run_stream_until_failure(start_query, before_commit_of=table)
    start_query().awaitTermination()

    final_df = store.read(LIVE_DISCREPANCIES)
    assert_matches_sql(final_df, small_data, sql.STREAM_DISCREPANCIES)
    assert not initial_df.join(
        final_df, ["sku", "site"], "left_anti"
    ).isEmpty(), "some should balance"


def test_count_activity_includes_late_and_replayed_rows_exactly_once(
    spark, awkward_data, tmp_path, schedule
):
    store = Store(spark, tmp_path / "store")
    rows = read_rows(awkward_data, SOURCE_COUNTS)

    def start_query():
        count_stream = stream_table(spark, tmp_path, SOURCE_COUNTS, files_per_batch=1)
        return monitors.stream_count_activity(store, count_stream, schedule)

    write_backdated_file(tmp_path, SOURCE_COUNTS, rows[::2])
    run_stream_until_failure(start_query, before_commit_of=COUNT_ACTIVITY)
    write_backdated_file(tmp_path, SOURCE_COUNTS, rows[1::2])
    start_query().awaitTermination()
    assert_matches_sql(
        store.read(COUNT_ACTIVITY), awkward_data, sql.STREAM_COUNT_ACTIVITY
    )

    existing_paths = set(tmp_path.glob("store/count_activity/*"))
    earliest_without_site = min(
        (r for r in rows if r[1] is None and r[7]), key=lambda r: r[7]
    )
    write_backdated_file(tmp_path, SOURCE_COUNTS, [earliest_without_site])
    start_query().awaitTermination()
    (new_path,) = set(tmp_path.glob("store/count_activity/*")) - existing_paths
    assert pq.read_table(new_path)["site_id"].to_pylist() == [None]
    full_data = write_tables(
        tmp_path / "all", {SOURCE_COUNTS: [*rows, earliest_without_site]}
    )
    assert_matches_sql(store.read(COUNT_ACTIVITY), full_data, sql.STREAM_COUNT_ACTIVITY)
