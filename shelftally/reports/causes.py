"""Root cause analysis of open discrepancies.

Each *finding* accounts for a signed quantity (``pieces``) of the difference between a SKU's book
stock and its total count in a depot. As with the discrepancy, a positive value means a shortage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftally.functions.stock import (
    DEPOTS,
    DepotMapping,
    signed_discrepancy,
    site_to_depot,
)
from shelftally.functions.times import calendar_day
from shelftally.operators.joins import join_skewed
from shelftally.operators.keys import dedup_last_wins
from shelftally.operators.skew import HotKeys
from shelftally.plans.extract import load_valid_counts
from shelftally.plans.reconcile import flag_corrected, match_snapshot
from shelftally.reports.codes import build_code_families, with_family
from shelftally.reports.count_quality import detect_count_outliers, latest_count
from shelftally.reports.depots import suggest_depot_transfers
from shelftally.schemas import COUNT_KEY
from shelftally.session import run_concurrently
from shelftally.sources.remote import RemoteTables
from shelftally.storage.scratch import (
    materialize,
    materialize_if_large,
    temporary_folder,
)

# Maps each finding to its cause, ordered from the strongest evidence to the weakest.
CAUSES = {
    "shelf_counted_twice": "double_count",
    "later_version_in_source": "ignored_recount",
    "outlying_quantity": "miscount",
    "opposite_on_shelf": "mix_up",
    "counted_under_other_code": "recoding",
    "books_moved": "timing",
    "opposite_in_other_depot": "unbooked_transfer",
    "counted_at_other_site": "unbooked_transfer",
    "unexplained_shortage": "real_loss",
    "unexplained_surplus": "miscount",
}

_SHELF_FINDINGS = [
    "shelf_counted_twice",
    "later_version_in_source",
    "outlying_quantity",
]
_POSITION_KEY = ["sku", "site"]
_SHELF_KEY = ["site", "location", "section"]
_SKU_DEPOT_KEY = ["sku", "depot"]


def explain_discrepancies(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    remote: RemoteTables,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return ``cause``, ``qty`` and ``share`` per open position (SKU and site) and ``finding``.

    The depot-level discrepancy is allocated first. A finding that matches it exactly gets the full
    amount; otherwise findings are allocated in priority order, capped at the remainder. Counting
    errors are reported at the site where they occurred, other findings at the depot's largest
    open site.

    Each site is compared with its whole depot's book stock on the site's own count date. Its
    discrepancy therefore also includes book stock movements up to the depot's last count date, and
    stock at the depot's other sites, since transfers between them are not booked. With these two
    components, a position's ``qty`` sums to its discrepancy. ``share`` is a row's fraction of the
    position's summed absolute quantities.

    Positions without a book quantity have nothing to allocate; see ``explain_unmatched_rows``.
    """
    with temporary_folder(counts.sparkSession) as temp_dir:
        shelf_totals, families = run_concurrently(
            counts.sparkSession,
            lambda: materialize(
                _aggregate_by_shelf(counts, corrections, remote, depots), temp_dir
            ),
            lambda: build_code_families(remote.catalogue),
        )
        positions = materialize(
            _aggregate_by_position(shelf_totals, snapshots), temp_dir
        )
        depot_totals = materialize(_aggregate_by_depot(positions), temp_dir)
        attributions = [
            positions.unpivot(
                [*_SKU_DEPOT_KEY, "site"], _SHELF_FINDINGS, "finding", "pieces"
            ),
            find_offsetting_shelf_skus(shelf_totals, depot_totals, temp_dir),
            _find_recoding_surpluses(depot_totals, families, snapshots),
            _find_book_movements(depot_totals, snapshots),
            _find_depot_transfers(depot_totals),
        ]
        open_positions = positions.filter("is_open AND discrepancy != 0").join(
            products, "sku", "left_semi"
        )
        return materialize(
            _allocate_to_positions(
                open_positions,
                _allocate_discrepancies(attributions, depot_totals),
                depot_totals,
            )
        )


def _aggregate_by_shelf(
    counts: DataFrame,
    corrections: DataFrame,
    remote: RemoteTables,
    depots: DepotMapping,
) -> DataFrame:
    """Aggregate the counted quantity and the quantity due to each counting error by SKU and shelf."""
    order_cols = ["modified_at", "counted_at", "qty"]
    key_cols = list(COUNT_KEY)
    latest_versions = dedup_last_wins(
        load_valid_counts(remote).select(*key_cols, *order_cols), key_cols, order_cols
    )
    count_date = calendar_day("counted_at")
    return (
        flag_corrected(counts, corrections)
        .join(
            latest_versions.selectExpr(*key_cols, "qty AS source_qty"), key_cols, "left"
        )
        .join(
            detect_count_outliers(counts).select(*key_cols, "median_qty"),
            key_cols,
            "left",
        )
        .groupBy("sku", *_SHELF_KEY)
        .agg(
            F.sum("qty").alias("counted_qty"),
            F.min(count_date).alias("first_date"),
            F.max(count_date).alias("count_date"),
            F.expr("bool_or(NOT corrected) AS is_open"),
            (latest_count()["qty"] - F.sum("qty")).alias("shelf_counted_twice"),
            F.expr("sum(source_qty - qty) AS later_version_in_source"),
            F.expr("sum(bigint(median_qty) - qty) AS outlying_quantity"),
        )
        .withColumn("depot", site_to_depot(depots))
    )


def _aggregate_by_position(shelf_totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    totals = shelf_totals.groupBy(*_SKU_DEPOT_KEY, "site").agg(
        F.min("first_date").alias("first_date"),
        *(F.max(name).alias(name) for name in ("count_date", "is_open")),
        *(F.sum(name).alias(name) for name in ("counted_qty", *_SHELF_FINDINGS)),
    )
    matched = match_snapshot(totals, snapshots)
    return matched.withColumn("discrepancy", signed_discrepancy("counted_qty"))


def _aggregate_by_depot(positions: DataFrame) -> DataFrame:
    """Sum counts by SKU and depot and compare with the latest book quantity matched by any site."""
    matched_date = F.expr("if(book_qty IS NULL, NULL, count_date)")
    depot_totals = positions.groupBy(_SKU_DEPOT_KEY).agg(
        F.sum("counted_qty").alias("counted_qty"),
        F.min("first_date").alias("first_date"),
        F.max(matched_date).alias("count_date"),
        F.max_by("book_qty", matched_date).alias("book_qty"),
    )
    return depot_totals.withColumn("discrepancy", signed_discrepancy("counted_qty"))


def find_offsetting_shelf_skus(
    shelf_totals: DataFrame, depot_totals: DataFrame, temp_dir: str
) -> DataFrame:
    """Attribute the full discrepancy at each site where a SKU on the same shelf exactly offsets it.

    An aggregation checks whether a shelf has both signs of a discrepancy, avoiding a self-join.
    """
    discrepancies = depot_totals.filter("discrepancy != 0").selectExpr(
        *_SKU_DEPOT_KEY, "discrepancy AS pieces"
    )
    sku_shelves = shelf_totals.select(*_SKU_DEPOT_KEY, *_SHELF_KEY)
    candidates = join_skewed(
        sku_shelves,
        discrepancies,
        _SKU_DEPOT_KEY,
        "inner",
        hot=HotKeys(shelf_totals, _SKU_DEPOT_KEY),
    )
    candidates = materialize_if_large(
        candidates.withColumn("size", F.abs("pieces")), temp_dir
    )
    sign_flags = candidates.groupBy(*_SHELF_KEY, "size").agg(
        F.expr("min(pieces) != max(pieces) AS has_both")
    )
    offsetting = join_skewed(
        candidates, sign_flags.filter("has_both"), [*_SHELF_KEY, "size"], "left_semi"
    )
    return _build_attribution(offsetting, "opposite_on_shelf", site="site").distinct()


def _find_recoding_surpluses(
    depot_totals: DataFrame, families: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute the surplus over book stock counted under the other codes in each SKU's family.

    If a code never appears in the depot's snapshots, its whole count is surplus. A code that only
    lacks a snapshot on its count date contributes zero.
    """
    booked_skus = snapshots.selectExpr(*_SKU_DEPOT_KEY, "true AS is_booked").distinct()
    family_members = (
        with_family(depot_totals, families)
        .join(booked_skus, _SKU_DEPOT_KEY, "left")
        .withColumn(
            "surplus", F.expr("if(is_booked, coalesce(-discrepancy, 0), counted_qty)")
        )
    )
    family_totals = family_members.groupBy("family", "depot").agg(
        F.sum("surplus").alias("family_surplus")
    )
    joined = join_skewed(
        family_members, family_totals, ["family", "depot"], salt_by=["sku"]
    )
    return _build_attribution(
        joined, "counted_under_other_code", "family_surplus - surplus"
    )


def _find_book_movements(depot_totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the quantity attributable to book stock movements during the counting period."""
    book_extremes = (
        depot_totals.filter("first_date < count_date AND discrepancy != 0")
        .join(snapshots, _SKU_DEPOT_KEY)
        .filter("snapshot_date BETWEEN first_date AND count_date")
        .groupBy(*_SKU_DEPOT_KEY, "book_qty", "discrepancy")
        .agg(F.expr("if(discrepancy > 0, min(qty), max(qty)) AS nearest_qty"))
    )
    return _build_attribution(book_extremes, "books_moved", "book_qty - nearest_qty")


def _find_depot_transfers(depot_totals: DataFrame) -> DataFrame:
    """Find shortages in one depot that are offset by a surplus in the other, and vice versa."""
    unpivot_expr = (
        "stack(2, from_depot, transfer_qty, to_depot, -transfer_qty) AS (depot, pieces)"
    )
    return _build_attribution(
        suggest_depot_transfers(depot_totals).selectExpr("sku", unpivot_expr),
        "opposite_in_other_depot",
    )


def _build_attribution(
    df: DataFrame, finding: str, qty_expr: str = "pieces", site: str = "NULL"
) -> DataFrame:
    attribution_exprs = (
        f"string({site}) AS site",
        f"'{finding}' AS finding",
        f"{qty_expr} AS pieces",
    )
    return df.selectExpr(*_SKU_DEPOT_KEY, *attribution_exprs)


def _allocate_discrepancies(
    attributions: list[DataFrame], depot_totals: DataFrame
) -> DataFrame:
    """Allocate each depot discrepancy to its attributions as ``qty``. Each site has only a few."""
    residuals = (
        _build_attribution(
            depot_totals, "unexplained_shortage", "greatest(discrepancy, 0)"
        ),
        _build_attribution(
            depot_totals, "unexplained_surplus", "least(discrepancy, 0)"
        ),
    )
    finding_total = F.sum("pieces").over(Window.partitionBy(*_SKU_DEPOT_KEY, "finding"))
    is_exact_match = F.col("discrepancy").isin(F.col("pieces"), finding_total)
    priority_window = Window.partitionBy(_SKU_DEPOT_KEY).orderBy(
        F.desc("goes_first"),
        F.array_position(F.lit(list(CAUSES)), F.col("finding")),
        "site",
    )
    allocation_expr = "least(abs(pieces), abs(discrepancy) - (claimed - abs(pieces)))"
    return (
        reduce(DataFrame.unionByName, [*attributions, *residuals])
        .filter("pieces != 0")
        .join(depot_totals.select(*_SKU_DEPOT_KEY, "discrepancy"), _SKU_DEPOT_KEY)
        .filter("sign(pieces) = sign(discrepancy)")
        .repartition(*_SKU_DEPOT_KEY)
        .withColumn(
            "goes_first", is_exact_match & ~F.col("finding").startswith("unexplained")
        )
        .withColumn("claimed", F.sum(F.abs("pieces")).over(priority_window))
        .filter(f"{allocation_expr} > 0")
        .selectExpr(
            *_SKU_DEPOT_KEY,
            "site",
            "finding",
            f"if(pieces > 0, {allocation_expr}, -{allocation_expr}) AS qty",
        )
    )


def _allocate_to_positions(
    open_positions: DataFrame, allocations: DataFrame, depot_totals: DataFrame
) -> DataFrame:
    """Assign findings to open positions and attribute the residual to the depot's other sites."""
    site_rank_window = Window.partitionBy(_SKU_DEPOT_KEY).orderBy(
        F.desc("counted_qty"), "site"
    )
    depot_findings = allocations.groupBy(_SKU_DEPOT_KEY).agg(
        F.expr("collect_list(struct(site, finding, qty)) AS found")
    )
    site_findings_expr = """concat(
        transform(filter(coalesce(found, array()), f -> coalesce(f.site = site, place = 1)),
            f -> struct(f.finding AS finding, f.qty AS qty)),
        array(struct('books_moved' AS finding, book_qty - depot_book_qty AS qty)))"""
    residual_expr = "aggregate(own.qty, discrepancy, (rest, qty) -> rest - qty)"
    all_findings_expr = f"concat(own, array(struct('counted_at_other_site' AS finding, {residual_expr} AS qty)))"
    cause = F.map_from_arrays(F.lit(list(CAUSES)), F.lit(list(CAUSES.values())))[
        F.col("finding")
    ]
    share = F.abs("qty") / F.sum(F.abs("qty").cast("double")).over(
        Window.partitionBy(_POSITION_KEY)
    )
    return (
        open_positions.join(
            depot_totals.selectExpr(*_SKU_DEPOT_KEY, "book_qty AS depot_book_qty"),
            _SKU_DEPOT_KEY,
        )
        .join(depot_findings, _SKU_DEPOT_KEY, "left")
        .repartition("sku")
        .withColumn("place", F.row_number().over(site_rank_window))
        .withColumn("own", F.expr(site_findings_expr))
        .selectExpr(*_POSITION_KEY, "discrepancy", f"inline({all_findings_expr})")
        .groupBy(*_POSITION_KEY, "discrepancy", "finding")
        .agg(F.sum("qty").alias("qty"))
        .filter("qty != 0")
        .withColumns({"cause": cause, "share": share})
        .select(*_POSITION_KEY, "discrepancy", "cause", "qty", "share", "finding")
    )
