"""Fuzzy join on strings within edit distance 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Signature tags. A substitution is tagged with its 1-based position.
_EQUAL = 0
_LEFT_IS_LONGER = -1
_RIGHT_IS_LONGER = -2


def within_one_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return row pairs whose strings differ by at most one code point, with their ``distance``.

    Each string gets signatures for its full value and for every single-code-point deletion. A
    deletion matches the other side's full strings (an insertion) or its deletions at the same
    position (a substitution). Only true matches share a signature, so the join generates no
    unnecessary candidate pairs.

    The join carries only hashes, regardless of string length. A final Levenshtein check filters
    out hash collisions.
    """
    left = left.withColumn("_left", F.xxhash64(left_col))
    right = right.withColumn("_right", F.xxhash64(right_col))
    candidates = (
        _signatures(left, "_left", left_col, _LEFT_IS_LONGER, _RIGHT_IS_LONGER)
        .join(
            _signatures(right, "_right", right_col, _RIGHT_IS_LONGER, _LEFT_IS_LONGER),
            "hash",
        )
        .select("_left", "_right")
        .distinct()
    )
    pairs = candidates.join(left, "_left").join(right, "_right").drop("_left", "_right")
    distance = F.levenshtein(left_col, right_col, threshold=1)
    return pairs.withColumn("distance", distance).filter("distance >= 0")


def _signatures(
    df: DataFrame, key_col: str, text_col: str, longer_tag: int, shorter_tag: int
) -> DataFrame:
    deletion_expr = f"overlay({text_col} PLACING '' FROM position FOR 1)"
    hashes_expr = f"""if(position = 0,
                    array(xxhash64({_EQUAL}, {text_col}), xxhash64({shorter_tag}, {text_col})),
                    array(xxhash64(position, {deletion_expr}), xxhash64({longer_tag}, {deletion_expr})))"""
    return (
        df.select(key_col, text_col)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, length({text_col}))) AS position")
        .selectExpr(key_col, f"explode({hashes_expr}) AS hash")
    )
