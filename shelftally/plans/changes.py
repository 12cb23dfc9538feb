"""Change detection between two discrepancy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelftally.plans.reconcile import flag_corrected
from shelftally.schemas import COUNT_KEY


def report_changes(
    old_report: DataFrame, new_report: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the counts that were 'opened', 'changed', or closed as 'corrected' or 'balanced'.

    ``corrections`` is the corrections table used to build ``new_report``.
    """
    metrics_expr = "struct(total_counted_qty AS total, discrepancy)"
    old = old_report.selectExpr(*COUNT_KEY, f"{metrics_expr} AS old")
    new = new_report.selectExpr(*COUNT_KEY, f"{metrics_expr} AS new")
    changed = old.join(new, list(COUNT_KEY), "full").filter("old IS DISTINCT FROM new")
    return flag_corrected(changed, corrections).selectExpr(
        *COUNT_KEY,
        """CASE WHEN old IS NULL THEN 'opened'
                WHEN new IS NOT NULL THEN 'changed'
                WHEN corrected THEN 'corrected'
                ELSE 'balanced' END AS outcome""",
        "old.total AS old_total",
        "new.total AS new_total",
        "old.discrepancy AS old_discrepancy",
        "new.discrepancy AS new_discrepancy",
    )
