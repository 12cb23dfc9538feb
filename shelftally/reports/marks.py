"""Report on review workbook flags that are never applied to a count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.file_names import is_workbook_name
from shelftally.functions.numbers import parse_integer
from shelftally.operators.joins import join_skewed, prefilter_by_keys
from shelftally.plans.feeds import REVIEW_FEED, get_loaded_files
from shelftally.plans.reconcile import flag_corrected
from shelftally.schemas import COUNT_KEY
from shelftally.sources.workbooks import read_columns
from shelftally.storage.scratch import materialize

_REASON_SQL = f"""CASE WHEN {" OR ".join(f"{name} IS NULL" for name in COUNT_KEY)} THEN 'bad_key'
                   WHEN counted IS NULL THEN 'no_count'
                   WHEN flag IS DISTINCT FROM 1 THEN 'bad_flag'
                   ELSE 'file_skipped' END"""


def find_unapplied_review_flags(
    files: DataFrame, ledger: DataFrame, counts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return sheet rows with a non-zero flag that will remain unapplied after the next load.

    ``reason`` is the first that applies: 'bad_key' (a key cell is blank or the section is invalid),
    'no_count' (no count matches the key), 'bad_flag' (the flag is not 1) or 'file_skipped' (the
    workbook was edited after it was loaded).
    """
    key_cols = list(COUNT_KEY)
    column_mapping = {REVIEW_FEED.flag_header: "flag_text", **REVIEW_FEED.columns}
    flagged_rows = materialize(
        read_columns(files.filter(is_workbook_name("file_name")), column_mapping)
        .withColumns(
            {"flag": parse_integer("flag_text"), "section": parse_integer("section")}
        )
        .filter("flag_text IS NOT NULL AND flag IS DISTINCT FROM 0")
    )
    loaded_files = get_loaded_files(ledger, REVIEW_FEED).withColumn(
        "loaded", F.lit(True)
    )
    flagged_keys = (
        join_skewed(flagged_rows, loaded_files, ["file_name"], salt_by=["row_no"])
        .groupBy(key_cols)
        .agg(F.expr("bool_or(flag <=> 1 AND loaded IS NULL) AS will_load"))
    )
    counted_keys = prefilter_by_keys(counts, flagged_rows, key_cols).selectExpr(
        *key_cols, "true AS counted"
    )
    unapplied_keys = flag_corrected(
        flagged_keys.join(counted_keys, key_cols, "left"), corrections
    ).filter("counted IS NULL OR NOT (corrected OR will_load)")
    # Join on a struct for null-safe equality, so that blank key cells match.
    key_struct = F.struct(*key_cols).alias("whole_key")
    unapplied_rows = join_skewed(
        flagged_rows.select("*", key_struct),
        unapplied_keys.select(key_struct, "counted"),
        ["whole_key"],
        "inner",
    )
    return unapplied_rows.selectExpr(
        "file_name", "row_no", "flag_text", *key_cols, f"{_REASON_SQL} AS reason"
    )
