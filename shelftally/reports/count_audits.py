"""Audits that compare source counts with stored counts.

``enriched`` is the result of ``plans.extract.enrich_counts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.operators.keys import dedup_first_wins
from shelftally.plans.extract import COUNT_ORDER, is_valid_count, filter_valid_counts
from shelftally.schemas import COUNT_KEY


def audit_count_load(enriched: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each site's source rows by outcome: rejected, already stored, duplicate or added."""
    key_stats = enriched.groupBy(*COUNT_KEY).agg(
        F.count("*").alias("submitted"), F.count_if(is_valid_count()).alias("valid")
    )
    stored_keys = stored.selectExpr(*COUNT_KEY, "true AS is_stored")
    return (
        key_stats.join(stored_keys, list(COUNT_KEY), "left")
        .groupBy("site")
        .agg(
            F.expr("sum(submitted) AS source_rows"),
            F.expr("sum(submitted - valid) AS rejected_rows"),
            F.expr("sum(if(is_stored, valid, 0)) AS stored_rows"),
            F.expr("sum(if(is_stored, 0, greatest(valid - 1, 0))) AS repeated_rows"),
            F.expr("sum(if(is_stored, 0, least(valid, 1))) AS added_rows"),
        )
    )


def detect_source_count_drift(enriched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys that a full refresh would change, labelled 'new', 'gone' or 'edited'."""
    values_sql = f"struct({', '.join(COUNT_ORDER)})"
    deduped = dedup_first_wins(filter_valid_counts(enriched), COUNT_KEY, COUNT_ORDER)
    return (
        stored.selectExpr(*COUNT_KEY, f"{values_sql} AS stored")
        .join(
            deduped.selectExpr(*COUNT_KEY, f"{values_sql} AS source"),
            list(COUNT_KEY),
            "full",
        )
        .filter("stored IS DISTINCT FROM source")
        .selectExpr(
            *COUNT_KEY,
            """CASE WHEN stored IS NULL THEN 'new'
                    WHEN source IS NULL THEN 'gone'
                    ELSE 'edited' END AS drift""",
            "stored.qty AS stored_qty",
            "source.qty AS source_qty",
        )
    )
