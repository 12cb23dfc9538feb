"""String expressions for display, matching and rejection reasons."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_description(column: str, max_length: int = 50) -> Column:
    """Truncate text to ``max_length`` code points, appending ``...`` if it was longer."""
    truncated = F.concat(F.substring(column, 1, max_length), F.lit("..."))
    return F.when(F.length(column) > max_length, truncated).otherwise(F.col(column))


def normalize_sku(column: str) -> Column:
    """Strip surrounding spaces and leading zeros from a SKU and uppercase its ASCII letters."""
    trimmed = F.expr(f"trim(LEADING '0' FROM trim({column}))")
    return F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)


def list_null_columns(columns_by_label: Mapping[str, str]) -> Column:
    """Return the comma-separated labels of null columns in order, or an empty string if none."""
    null_labels = (
        F.when(F.isnull(column), label) for label, column in columns_by_label.items()
    )
    return F.concat_ws(",", *null_labels)
