"""Tests that compare the generic operators with brute-force results on skewed inputs."""

import statistics
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from shelftally.operators.graph import connected_components, resolve_chains
from shelftally.operators.joins import (
    join_as_of,
    join_skewed,
    prefilter_by_keys,
    drop_existing_keys,
)
from shelftally.operators.keys import dedup_first_wins, dedup_last_wins
from shelftally.operators.ordered import (
    top_n_per_group,
    compute_medians,
    rank_within_groups,
)
from shelftally.operators.similarity import within_one_edit
from shelftally.operators.sizing import is_small
from shelftally.operators.skew import HotKeys
from tests.support.plans import get_executed_plan
from tests.support.settings import setting
from tests.support.tables import assert_rows_equal, create_dataframe, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS k"
    return spark.range(6000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, at_scale, how):
    lookup = create_dataframe(
        spark, "k int, v string", [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")]
    )
    assert_rows_equal(
        join_skewed(skewed, lookup, ["k"], how),
        collect_rows(skewed.join(lookup, "k", how)),
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, at_scale):
    joined = join_skewed(skewed, spark.range(6000).toDF("k"), ["k"])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 6000 / 4


def test_detects_hot_keys_from_precomputed_counts_without_scanning_input(spark):
    df = spark.range(10**9).selectExpr("bigint(raise_error('the rows were read')) AS k")
    # Key 0 is hot based on a single row of key_counts; key 1 only once its counts are summed.
    key_expr = "if(id < 100, id, 1) AS k"
    count_expr = "if(id = 0, 500, 1) AS count"
    key_counts = spark.range(400).selectExpr(key_expr, count_expr)
    hot_keys = HotKeys(df, ["k"], key_counts)
    assert_rows_equal(
        key_counts.filter(hot_keys.is_hot).select("k").distinct(), [(0,), (1,)]
    )


def test_detects_hot_keys_for_multiple_columns_in_one_scan(spark, skewed, at_scale):
    df = skewed.withColumn("user", F.expr("if(id % 2 = 0, -7, id)"))
    hot_keys = HotKeys.of_each(df, ["k", "id", "user"])
    tracker = spark.sparkContext.statusTracker()
    assert hot_keys["k"]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "further probes")
    has_hot_keys = bool(hot_keys["id"]), bool(hot_keys["user"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert_rows_equal(
        df.filter(hot_keys["k"].is_hot).select("k").distinct(), [(0,), (None,)]
    )
    assert_rows_equal(
        df.filter(hot_keys["user"].is_hot).select("user").distinct(), [(-7,)]
    )
    assert has_hot_keys == (False, True) and not tracker.getJobIdsForGroup(
        "further probes"
    )


def test_join_skewed_broadcasts_only_small_right_side(spark):
    small = spark.range(10)
    large = spark.range(10**10)
    assert "BroadcastHashJoin" in get_executed_plan(join_skewed(large, small, ["id"]))
    assert "Broadcast" not in get_executed_plan(join_skewed(small, large, ["id"]))


def test_small_batch_prefilters_large_table_before_shuffle(spark):
    new_rows = drop_existing_keys(spark.range(-2, 3), spark.range(2_000_000), ["id"])
    assert "LeftSemi, BuildRight" in get_executed_plan(new_rows)
    assert_rows_equal(new_rows, [(-2,), (-1,)])


def test_batch_above_broadcast_threshold_prefilters_table_before_shuffle(spark):
    df = spark.range(300_000)
    batch = spark.range(0, 300_000, 50).selectExpr("int(id) AS id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "40000"):
        assert not is_small(batch)
        filtered = prefilter_by_keys(df, batch, ["id"])
        assert "BroadcastHashJoin" in get_executed_plan(filtered)
        ids = set(collect_rows(filtered))
    assert ids >= set(collect_rows(batch)) and len(ids) < 8000


def test_dedup_orders_nulls_first(spark):
    rows = [
        (1, "b", 0),
        (1, None, 5),
        (1, None, 4),
        (1, "B", 9),
        (None, "x", 1),
        (None, "x", 1),
    ]
    df = create_dataframe(spark, "k int, o string, v int", rows).repartition(3)
    assert_rows_equal(
        dedup_first_wins(df, ["k"], ["o"]), [(1, None, 4), (None, "x", 1)]
    )
    assert_rows_equal(dedup_last_wins(df, ["k"], ["o"]), [(1, "b", 0), (None, "x", 1)])


def test_as_of_join_matches_latest_row_on_or_before_day(spark):
    df = create_dataframe(
        spark, "k int, day int", [(1, 1), (1, 2), (1, 4), (1, 9), (2, 5)]
    )
    series = create_dataframe(
        spark, "k int, since int, v string", [(1, 2, "a"), (1, 5, None), (3, 1, "c")]
    )
    assert_rows_equal(
        join_as_of(df, series, ["k"], "day", "since"),
        [
            (1, 1, None, None),
            (1, 2, 2, "a"),
            (1, 4, 2, "a"),
            (1, 9, 5, None),
            (2, 5, None, None),
        ],
    )


GROUPS = {
    "hot": sorted(Random(0).sample(range(-900, 900), 400)),
    "pair": [3, 500],
    "one": [7],
}


@pytest.fixture
def grouped(spark):
    return create_dataframe(
        spark,
        "g string, v bigint",
        [(g, v) for g in GROUPS for v in reversed(GROUPS[g])],
    )


@pytest.mark.parametrize("only_hot", [False, True])
def test_rank_and_lag_are_correct_across_chunk_boundaries(grouped, at_scale, only_hot):
    hot_keys = HotKeys(grouped, ["g"]) if only_hot else None
    ranked = rank_within_groups(
        grouped, ["g"], ["v"], F.floor(F.col("v") / 50), hot=hot_keys
    )
    expected = [
        (g, v, n + 1, len(values), values[n - 1] if n else None)
        for g, values in GROUPS.items()
        for n, v in enumerate(values)
    ]
    assert_rows_equal(ranked.select("g", "v", "rank", "total", "previous.v"), expected)


def test_medians_are_weighted_by_value_frequency(grouped, at_scale):
    value_counts = grouped.groupBy("g", F.floor(F.col("v") / 10).alias("v")).count()
    expected = [
        (g, len(vs), statistics.median(v // 10 for v in vs)) for g, vs in GROUPS.items()
    ]
    assert_rows_equal(
        compute_medians(
            value_counts, ["g"], "v", HotKeys(grouped, ["g"]), chunk_width=8
        ),
        expected,
    )


def test_top_n_per_group(grouped):
    first_half = top_n_per_group(
        grouped, ["g"], ["v"], F.floor(F.col("v") / 70), "(total + 1) div 2"
    )
    expected = [
        (g, v, len(vs)) for g, vs in GROUPS.items() for v in vs[: (len(vs) + 1) // 2]
    ]
    assert_rows_equal(first_half, expected)


def test_resolve_chains_handles_branches_and_cycles(spark):
    acyclic_edges = {f"n{i}": f"n{i + 1}" for i in range(70)} | {
        f"fork{i}": "n33" for i in range(50)
    }
    cyclic_edges = {f"l{i}": f"l{(i + 1) % 4}" for i in range(4)} | {
        "tail": "l0",
        "self": "self",
    }
    expected = [(f"n{i}", "n70", 70 - i) for i in range(70)]
    expected += [(f"fork{i}", "n70", 38) for i in range(50)] + [
        (n, None, None) for n in cyclic_edges
    ]
    df = create_dataframe(
        spark, "node string, target string", (acyclic_edges | cyclic_edges).items()
    ).repartition(5)
    assert_rows_equal(resolve_chains(df), expected)


def test_connected_components_span_partitions(spark):
    path = Random(0).sample([f"p{i:02}" for i in range(24)], 24)
    edges = [*zip(path, path[1:]), *(("😀hub", f"\uff21{i}") for i in range(30))]
    edges += [("x", "y"), ("y", ""), ("", "x"), ("x", "y"), ("alone", "alone")]
    expected = [(node, "p00") for node in path if node != "p00"] + [
        ("x", ""),
        ("y", ""),
    ]
    expected += [
        (node, "\uff210") for node in ["😀hub", *(f"\uff21{i}" for i in range(1, 30))]
    ]
    df = create_dataframe(spark, "a string, b string", edges).repartition(6)
    assert_rows_equal(connected_components(df), expected)


def test_within_one_edit_matches_brute_force(spark):
    alphabet = "ab😀"
    texts = [
        "".join(letters) for n in range(5) for letters in product(alphabet, repeat=n)
    ]

    def generate_single_edits(text: str) -> set[str]:
        edits = product(range(len(text) + 1), ["", *alphabet], [0, 1])
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    left, right = texts[::2], texts[::3]
    expected = [
        (a, b, int(a != b)) for a in left for b in generate_single_edits(a) & set(right)
    ]
    join_args = (
        create_dataframe(spark, "a string", zip(left)),
        "a",
        create_dataframe(spark, "b string", zip(right)),
        "b",
    )
    assert_rows_equal(within_one_edit(*join_args), expected)


def test_within_one_edit_compares_long_strings_in_full(spark):
    prefix = "".join(Random(0).choices("abc", k=3000))
    left = create_dataframe(spark, "a string", [(f"{prefix}xy",)])
    right = create_dataframe(spark, "b string", [(f"{prefix}xz",), (f"{prefix}yx",)])
    assert_rows_equal(
        within_one_edit(left, "a", right, "b"), [(f"{prefix}xy", f"{prefix}xz", 1)]
    )
