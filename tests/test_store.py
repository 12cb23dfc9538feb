from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelftally.plans.merges import upsert_counts
from shelftally.reports.constraints import check_constraints
from shelftally.schemas import COUNTS, PRODUCTS
from shelftally.sources.remote import RemoteTables
from shelftally.sources.tables import read_tables
from shelftally.storage.scratch import materialize, get_scratch_root, temporary_folder
from shelftally.storage.store import Store
from tests.support.faults import Stopped, fail_before_commit
from tests.support.settings import setting
from tests.support.tables import (
    assert_rows_equal,
    create_dataframe,
    read_rows,
    collect_rows,
    write_tables,
)


def create_products_df(spark, **descriptions):
    return create_dataframe(
        spark, PRODUCTS.schema, [(s, None, d, None) for s, d in descriptions.items()]
    )


def collect_descriptions(df) -> list:
    return sorted(collect_rows(df.select("sku", "description")))


def test_writes_do_not_modify_source_or_earlier_snapshot(spark, tmp_path):
    source_dir = write_tables(tmp_path / "origin", {PRODUCTS: [("a", None, "1", None)]})
    store = Store.starting_from(spark, source_dir, tmp_path / "store [1] 50%")
    store.append(PRODUCTS, create_products_df(spark, b="2"))
    snapshot_df = Store(spark, store.root).read(PRODUCTS)
    store.replace(PRODUCTS, snapshot_df.filter("sku = 'b'"))

    assert collect_descriptions(store.read(PRODUCTS)) == [("b", "2")]
    store.clear(PRODUCTS)
    assert collect_descriptions(store.read(PRODUCTS)) == []
    assert collect_descriptions(snapshot_df) == [("a", "1"), ("b", "2")]
    assert [path.name for path in Path(source_dir).iterdir()] == [
        "stored_products.parquet"
    ]
    assert [p.startswith(store.root) for p in store.superseded_paths(PRODUCTS)] == [
        True,
        True,
    ]


def test_missing_table_is_empty_in_store_but_raises_in_read_tables(spark, tmp_path):
    assert_rows_equal(Store(spark, tmp_path / "new").read(PRODUCTS), [])
    with pytest.raises(FileNotFoundError, match="stored_products"):
        read_tables(spark, tmp_path / "new", PRODUCTS)


def test_labelled_append_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    with fail_before_commit(PRODUCTS), pytest.raises(Stopped):
        store.append(PRODUCTS, create_products_df(spark, a="lost"), label="batch-1")
    for description in ("kept", "replayed"):
        store.append(
            PRODUCTS, create_products_df(spark, a=description), label="batch-1"
        )
    assert collect_descriptions(store.read(PRODUCTS)) == [("a", "kept")]


def test_revisions_upsert_and_delete_rows_and_are_compacted(spark, tmp_path):
    store = Store(spark, tmp_path, max_revisions=2)
    store.append(PRODUCTS, create_products_df(spark, s="settled"))
    store.revise(PRODUCTS, create_products_df(spark, a="1", b="1", c="1"))
    store.revise(
        PRODUCTS,
        create_products_df(spark, a="2", b="2").selectExpr(
            "*", "sku = 'b' AS withdrawn"
        ),
    )
    assert collect_descriptions(store.read_provisional(PRODUCTS)) == [
        ("a", "2"),
        ("c", "1"),
    ]

    store.revise(PRODUCTS, create_products_df(spark, c="3"))
    assert len(store.superseded_paths(PRODUCTS)) == 2
    assert collect_descriptions(store.read(PRODUCTS)) == [
        ("a", "2"),
        ("c", "3"),
        ("s", "settled"),
    ]


def test_small_revisions_are_compacted_without_rewriting_large_base(spark, tmp_path):
    store = Store(spark, tmp_path, max_revisions=3)
    generated_skus = F.expr(
        "explode(transform(sequence(1, 20000), n -> concat('x', n)))"
    )
    store.revise(
        PRODUCTS, create_products_df(spark, x="base").withColumn("sku", generated_skus)
    )
    (base_path,) = (tmp_path / PRODUCTS.name).iterdir()
    store.revise(
        PRODUCTS,
        create_products_df(spark, x1="gone").selectExpr("*", "true AS withdrawn"),
    )
    for description in "1234":
        store.revise(PRODUCTS, create_products_df(spark, x2=description))

    superseded = store.superseded_paths(PRODUCTS)
    assert len(superseded) == 4 and not any(
        path.endswith(base_path.name) for path in superseded
    )
    filtered_df = store.read(PRODUCTS).filter("sku IN ('x1', 'x2', 'x3')")
    assert collect_descriptions(filtered_df) == [("x2", "4"), ("x3", "base")]


def test_provisional_rows_can_be_revised_after_compaction(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append(PRODUCTS, create_products_df(spark, a="settled"))
    store.revise(PRODUCTS, create_products_df(spark, b="early"))
    store.append(PRODUCTS, create_products_df(spark, c="settled"))
    store.compact(PRODUCTS)
    store.revise(PRODUCTS, create_products_df(spark, b="late"))
    assert collect_descriptions(store.read(PRODUCTS)) == [
        ("a", "settled"),
        ("b", "late"),
        ("c", "settled"),
    ]
    assert len(store.superseded_paths(PRODUCTS)) == 2


def test_small_key_set_filters_large_table_before_resolving_revisions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append(PRODUCTS, create_products_df(spark, x0="settled", y="settled"))
    for description in ("old", "new"):
        store.revise(PRODUCTS, create_products_df(spark, x1=description, z=description))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        matched_df = store.read(
            PRODUCTS, keys=spark.range(3).selectExpr("concat('x', id) AS sku")
        )
    assert collect_descriptions(matched_df) == [("x0", "settled"), ("x1", "new")]


def test_upsert_is_atomic_and_idempotent(spark, awkward_data):
    store = Store.starting_from(spark, awkward_data)
    remote = RemoteTables.from_folder(spark, awkward_data)
    with fail_before_commit(COUNTS), pytest.raises(Stopped):
        upsert_counts(store, remote)
    assert_rows_equal(store.read(COUNTS), read_rows(awkward_data, COUNTS))
    merged_rows = collect_rows(upsert_counts(store, remote).drop("outcome"))
    assert_rows_equal(
        upsert_counts(store, remote), [(*row, "kept") for row in merged_rows]
    )


def test_check_constraints_detects_duplicate_keys_and_nulls(spark):
    products_df = create_products_df(spark, a="1", b=None).union(
        create_products_df(spark, a="2", b="3")
    )
    assert_rows_equal(
        check_constraints({PRODUCTS: products_df}), [("stored_products", 4, 2, 1)]
    )


def test_temporary_folder_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with temporary_folder(spark) as temp_uri:
        temp_dir = Path(temp_uri.removeprefix("file:"))
        assert materialize(spark.range(3), temp_uri).count() == 3
        assert temp_dir.parent == Path(get_scratch_root(spark).removeprefix("file:"))
    assert temp_dir.parent.exists() and not temp_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
