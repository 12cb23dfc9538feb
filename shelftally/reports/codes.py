"""Product code reports: missing, ambiguous, misspelt and superseded codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.functions.stock import (
    DEPOTS,
    DepotMapping,
    explode_product_codes,
    resolve_sku,
    signed_discrepancy,
)
from shelftally.functions.text import normalize_sku
from shelftally.operators.graph import connected_components, resolve_chains
from shelftally.operators.similarity import within_one_edit
from shelftally.reports.depots import compute_depot_totals
from shelftally.storage.scratch import materialize_if_large


def find_missing_products(
    counts: DataFrame, products: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return counted SKUs with no product row; ``outlook`` predicts the product sync result."""
    is_resolved_sku = F.col("carried") == resolve_sku()
    catalogue_codes = (
        catalogue.withColumn("carried", explode_product_codes())
        .groupBy(F.col("carried").alias("sku"))
        .agg(
            F.bool_or(is_resolved_sku).alias("has_entry"),
            F.bool_or(is_resolved_sku & F.isnotnull("description")).alias(
                "is_described"
            ),
        )
    )
    outlook_sql = """CASE WHEN is_described THEN 'fetchable'
                      WHEN has_entry THEN 'no_description'
                      WHEN NOT has_entry THEN 'recoded'
                      ELSE 'not_in_catalogue' END AS outlook"""
    return (
        _compute_sku_totals(counts)
        .join(products, "sku", "left_anti")
        .join(catalogue_codes, "sku", "left")
        .selectExpr("sku", "count_rows", "counted_qty", outlook_sql)
    )


def find_ambiguous_codes(catalogue: DataFrame, counts: DataFrame) -> DataFrame:
    """Return codes shared by multiple catalogue entries and how many stored counts use each."""
    code_stats = (
        catalogue.withColumn("carried", explode_product_codes())
        .groupBy("carried")
        .agg(
            F.count("*").alias("entries"),
            F.expr("count_if(code = carried) AS as_current"),
            F.expr("count_if(legacy_code = carried) AS as_legacy"),
            F.count_distinct("description").alias("descriptions"),
            F.min("id").alias("lowest_id"),
        )
        .withColumnRenamed("carried", "code")
    )
    usage = _compute_sku_totals(counts).selectExpr("sku AS code", "count_rows")
    return (
        code_stats.filter("entries > 1")
        .join(usage, "code", "left")
        .fillna({"count_rows": 0})
    )


def suggest_sku_matches(counts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fuzzy-match count-only SKUs to book-only SKUs within one edit after normalization."""
    sku_occurrences = counts.selectExpr("sku", "true AS counted").union(
        snapshots.selectExpr("sku", "false")
    )
    unmatched_skus = materialize_if_large(
        sku_occurrences.groupBy("sku")
        .agg(
            F.bool_or("counted").alias("counted"),
            F.expr("bool_or(NOT counted) AS booked"),
        )
        .withColumn("form", F.when(F.expr("counted != booked"), normalize_sku("sku")))
        .filter("form != ''")
    )
    count_only = unmatched_skus.filter("counted").selectExpr(
        "sku counted_sku", "form counted_form"
    )
    book_only = unmatched_skus.filter("booked").selectExpr(
        "sku book_sku", "form book_form"
    )
    pairs = within_one_edit(count_only, "counted_form", book_only, "book_form")
    return pairs.select("counted_sku", "book_sku", "distance")


def resolve_current_codes(catalogue: DataFrame) -> DataFrame:
    """Resolve each legacy code to its current code, following the lowest id at a branch."""
    edges = (
        catalogue.filter("code != legacy_code")
        .groupBy(F.col("legacy_code").alias("node"))
        .agg(F.min_by("code", "id").alias("target"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS old_code",
        "end AS current_code",
        "int(hops) AS hops",
        "end IS NULL AS in_loop",
    )


def build_code_families(catalogue: DataFrame) -> DataFrame:
    """Map each ``sku`` to its ``family``, the smallest code in its connected component.

    Codes are connected by recodings. The smallest code has no row of its own.
    """
    edges = catalogue.filter("code != legacy_code").select("code", "legacy_code")
    return connected_components(edges).toDF("sku", "family")


def with_family(df: DataFrame, families: DataFrame) -> DataFrame:
    """Add a ``family`` column, defaulting to the SKU itself when it has no mapping."""
    return df.join(families, "sku", "left").withColumn(
        "family", F.coalesce("family", "sku")
    )


def reconcile_code_families(
    catalogue: DataFrame,
    counts: DataFrame,
    snapshots: DataFrame,
    depots: DepotMapping = DEPOTS,
) -> DataFrame:
    """Reconcile counts with book stock per family and depot, combining legacy and current codes."""
    families = build_code_families(catalogue)
    family_sizes = families.groupBy("family").agg(F.expr("1 + count(*) AS family_size"))
    count_totals = (
        with_family(compute_depot_totals(counts, depots), families)
        .groupBy("family", "depot")
        .agg(
            F.sum("counted_qty").alias("counted_qty"),
            F.max("count_date").alias("count_date"),
        )
    )
    book_totals = (
        with_family(snapshots, families)
        .groupBy("family", "depot", F.col("snapshot_date").alias("count_date"))
        .agg(F.sum("qty").alias("book_qty"))
    )
    return (
        count_totals.join(book_totals, ["family", "depot", "count_date"], "left")
        .join(family_sizes, "family", "left")
        .fillna({"family_size": 1})
        .select(
            "family", "depot", "family_size", "counted_qty", "count_date", "book_qty"
        )
        .withColumn("discrepancy", signed_discrepancy("counted_qty"))
    )


def _compute_sku_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("sku").agg(
        F.count("*").alias("count_rows"), F.sum("qty").alias("counted_qty")
    )
