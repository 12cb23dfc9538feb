"""History of when each count entered and left the discrepancy report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftally.functions.stock import DEPOTS, DepotMapping
from shelftally.plans.reconcile import (
    attach_metrics,
    attach_products,
    compute_discrepancy,
    aggregate_daily_counts,
    match_snapshot,
)
from shelftally.schemas import COUNT_KEY

# Count dates on which the running total stops or resumes matching the book quantity.
# The two kinds of transition alternate.
_TRANSITIONS_SQL = """filter(onward, (day, i) ->
    (day.total <=> book_qty) != (i = 0 OR get(onward, i - 1).total <=> book_qty))"""
_OPEN_PERIODS_SQL = """transform(filter(turns, (turn, i) -> i % 2 = 0), (turn, i) -> struct(
    turn.count_date AS opened_on,
    get(turns, 2 * i + 1).count_date AS balanced_on,
    book_qty - turn.total AS opening_discrepancy))"""


def build_report_history(
    counts: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    corrections: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Return one row per contiguous period in which a count appeared in the report.

    The report as of a date reflects the counts made and corrections loaded up to that date; a
    correction with no load time applies to all dates. ``closed_on`` is the period's exclusive end
    date, and ``outcome`` is 'open', 'corrected' or 'balanced'.

    Counts with the same SKU, site and date share their periods until corrected. The periods are
    therefore derived once from an array of daily running totals, which avoids recomputing the
    report for each day.
    """
    date_window = Window.partitionBy("sku", "site").orderBy("count_date")
    forward_window = date_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    daily_totals = (
        match_snapshot(aggregate_daily_counts(counts, depots), snapshots)
        .repartition("sku")
        .withColumn("total", F.sum("day_qty").over(date_window))
        .withColumn(
            "onward",
            F.collect_list(F.struct("count_date", "total")).over(forward_window),
        )
    )
    open_periods = (
        compute_discrepancy(attach_products(daily_totals, products), "total")
        .withColumn("turns", F.expr(_TRANSITIONS_SQL))
        .selectExpr("sku", "site", "count_date", f"inline({_OPEN_PERIODS_SQL})")
    )
    correction_dates = corrections.selectExpr(
        *COUNT_KEY, "nvl(date(loaded_at), DATE '0001') AS corrected_on"
    )
    return (
        attach_metrics(counts, open_periods, counts, "inner")
        .join(correction_dates, list(COUNT_KEY), "left")
        .filter("corrected_on IS NULL OR opened_on < corrected_on")
        .withColumn("closed_on", F.least("balanced_on", "corrected_on"))
        .selectExpr(
            *COUNT_KEY,
            "opened_on",
            "closed_on",
            "opening_discrepancy",
            """CASE WHEN closed_on IS NULL THEN 'open'
                    WHEN closed_on = corrected_on THEN 'corrected'
                    ELSE 'balanced' END AS outcome""",
        )
    )
