"""Business rules for reconciling shelf counts with book stock."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DepotMapping:
    """Mapping from site name to depot code. Site names must match exactly."""

    by_site: Mapping[str, str]
    default: str

    @property
    def codes(self) -> list[str]:
        """The sorted, distinct depot codes, including the default."""
        return sorted({*self.by_site.values(), self.default})


# The retailer's depot codes: one site has a dedicated depot and all others use the default.
DEPOTS = DepotMapping(by_site={"Rende": "00"}, default="FE")


def site_to_depot(depots: DepotMapping = DEPOTS) -> Column:
    """Map the ``site`` column to its depot code."""
    overrides = (
        F.when(F.col("site") == site, depot) for site, depot in depots.by_site.items()
    )
    return F.coalesce(*overrides, F.lit(depots.default))


def resolve_sku() -> Column:
    """Return the SKU: ``code``, or ``legacy_code`` if it is null. An empty string is a valid code."""
    return F.expr("coalesce(code, legacy_code)")


def explode_product_codes() -> Column:
    """Explode a catalogue entry into one row per distinct non-null code, current or legacy."""
    return F.expr("explode(array_compact(array(code, nullif(legacy_code, code))))")


def signed_discrepancy(counted_column: str) -> Column:
    """Return ``book_qty`` minus the counted total, so that a shortage is positive."""
    return F.expr(f"book_qty - {counted_column}")


def needs_review() -> Column:
    """Return true if ``discrepancy`` is nonzero, or null because the book quantity is missing."""
    return F.expr("discrepancy IS DISTINCT FROM 0")
