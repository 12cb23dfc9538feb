"""Load-balanced assignment of shelf recounts to operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.operators.joins import join_skewed, join_summary
from shelftally.operators.ordered import rank_within_groups
from shelftally.operators.skew import HotKeys
from shelftally.session import run_concurrently
from shelftally.storage.scratch import materialize, temporary_folder

_SHELF_KEY = ["site", "location", "section"]
_ASSIGNMENT_SCHEMA = (
    "site string, location string, section long, skus long, candidates long, seat long"
)
# Pick an eligible operator uniformly: hash the shelf to an offset, then skip excluded indices.
_HASH_ASSIGNMENT_SQL = f"""aggregate(barred, pmod(xxhash64({", ".join(_SHELF_KEY)}), greatest(candidates, 1)),
    (seat, taken) -> seat + int(taken <= seat))"""


def plan_recounts(
    report: DataFrame,
    counts: DataFrame,
    team_size: int = 200,
    shelves_per_lot: int = 100_000,
) -> DataFrame:
    """Return an ``assignee`` and the number of affected ``skus`` per shelf with a known discrepancy.

    The ``candidates`` are the site's operators who counted none of those SKUs on that shelf; if
    there are none, the assignee is null. The plan is deterministic and balances SKUs per operator.

    Each site's operators are indexed and split into teams of at most ``team_size``. Each shelf is
    hashed to the team of one of its candidates, and a team's shelves are balanced in batches (lots)
    of about ``shelves_per_lot``. This avoids cross joining shelves with operators or processing a
    large site in a single task.
    """
    spark = counts.sparkSession
    sku_shelf_key = ["sku", *_SHELF_KEY]
    operator_key = ["site", "operator"]
    sku_shelves = (
        report.filter("discrepancy IS NOT NULL").select(sku_shelf_key).distinct()
    )
    with temporary_folder(spark) as temp_dir:
        recount_keys, operators = run_concurrently(
            spark,
            lambda: materialize(sku_shelves, temp_dir),
            lambda: _index_operators(counts, temp_dir),
        )
        affected_counts = join_skewed(
            counts.select(*sku_shelf_key, "operator"),
            recount_keys,
            sku_shelf_key,
            "inner",
        )
        shelves = materialize(
            join_skewed(
                affected_counts,
                operators,
                operator_key,
                hot=HotKeys(counts, operator_key),
            )
            .groupBy(*_SHELF_KEY, "seats")
            .agg(
                F.count_distinct("sku").alias("skus"),
                F.sort_array(F.collect_set("seat")).alias("barred"),
            )
            .withColumn("candidates", F.col("seats") - F.size("barred")),
            temp_dir,
        )
        batch_id_sql = f"pmod(hash({', '.join(_SHELF_KEY)}), ceil(count / teams / {shelves_per_lot:d}))"
        assignments = (
            join_summary(shelves, shelves.groupBy("site").count(), ["site"])
            .withColumn("teams", F.ceil(F.col("seats") / team_size))
            .withColumns(
                {
                    "team": F.expr(f"{_HASH_ASSIGNMENT_SQL} % teams"),
                    "lot": F.expr(batch_id_sql),
                }
            )
            .groupBy("site", "team", "lot")
            .applyInArrow(_balance_assignments, _ASSIGNMENT_SCHEMA)
        )
        operator_names = operators.selectExpr("site", "seat", "operator AS assignee")
        plan = join_skewed(
            materialize(assignments, temp_dir), operator_names, ["site", "seat"]
        )
        return materialize(plan.select(*_SHELF_KEY, "skus", "candidates", "assignee"))


def _index_operators(counts: DataFrame, temp_dir: str) -> DataFrame:
    """Return each site's operators with a zero-based index (``seat``) and site total (``seats``)."""
    operators = (
        counts.select("site", "operator")
        .distinct()
        .withColumn("lot", F.xxhash64("operator"))
    )
    bucket = F.shiftright("lot", 52)
    hot_keys = HotKeys(counts, ["site"])
    ranked = rank_within_groups(
        operators, ["site"], ["lot", "operator"], bucket, hot=hot_keys
    )
    indexed = ranked.selectExpr(
        "site", "operator", "rank - 1 AS seat", "total AS seats"
    )
    return materialize(indexed, temp_dir)


def _balance_assignments(lot: pa.Table) -> pa.Table:
    """Greedily assign each shelf in the batch to its least-loaded eligible operator.

    Until a shelf is assigned, its load is split evenly among its eligible operators.
    """
    lot = lot.sort_by(
        [("skus", "descending"), ("location", "ascending"), ("section", "ascending")]
    )
    team = np.arange(*(lot[name][0].as_py() for name in ("team", "seats", "teams")))
    eligibility_masks = [
        ~np.isin(team, excluded) for excluded in lot["barred"].to_pylist()
    ]
    shelves = list(zip(lot["skus"].to_pylist(), eligibility_masks))
    loads = sum(
        num_skus * eligible / max(eligible.sum(), 1) for num_skus, eligible in shelves
    )
    assignee_indices = []
    for num_skus, eligible in shelves:
        if not eligible.any():
            assignee_indices.append(None)
            continue
        loads -= num_skus * eligible / eligible.sum()
        least_loaded = np.where(eligible, loads, np.inf).argmin()
        loads[least_loaded] += num_skus
        assignee_indices.append(team[least_loaded])
    assignments = lot.select([*_SHELF_KEY, "skus", "candidates"])
    return assignments.append_column("seat", pa.array(assignee_indices, pa.int64()))
