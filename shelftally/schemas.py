"""Schemas and keys for every table that the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelftally.functions.numbers import FRACTIONAL_TYPE

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()
_QUANTITY_COLUMNS = (
    "qty",
    "counted_qty",
    "total_counted_qty",
    "book_qty",
    "discrepancy",
)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and unique key.

    In store tables, only the ``optional`` columns may be null. Files are sorted by the
    ``sorted_by`` columns, which scans filter on, to enable data skipping. ``provenance``
    lists extra columns stored with rows that a stream may still update.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    provenance: StructType = field(default_factory=StructType)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def with_fractions(self, enabled: bool = True) -> Table:
        """Return a copy of this table, with decimal quantity columns if ``enabled``."""
        overrides = dict.fromkeys(_QUANTITY_COLUMNS if enabled else (), FRACTIONAL_TYPE)
        column_types = {
            column.name: overrides.get(column.name, column.dataType)
            for column in self.schema
        }
        return replace(self, schema=_build_schema(**column_types))


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Identifies one operator's count of one SKU on one shelf. It has no date, so recounts share a key.
COUNT_KEY = ("sku", "section", "site", "location", "operator")

# Source tables in the counting database.

SOURCE_COUNTS = Table(
    "src_counts",
    _build_schema(
        product_id=_LONG,
        site_id=_LONG,
        user_id=_LONG,
        qty=_LONG,
        section=_LONG,
        location=_STRING,
        note=_STRING,
        counted_at=_TIMESTAMP_NTZ,
        modified_at=_TIMESTAMP_NTZ,
    ),
)
CATALOGUE = Table(
    "src_products",
    _build_schema(
        id=_LONG,
        code=_STRING,
        legacy_code=_STRING,
        alt_code=_STRING,
        description=_STRING,
    ),
    key=("id",),
)
SITES = Table("src_sites", _build_schema(id=_LONG, name=_STRING), key=("id",))
USERS = Table("src_users", _build_schema(id=_LONG, username=_STRING), key=("id",))
REMOTE_TABLES = (SOURCE_COUNTS, CATALOGUE, SITES, USERS)

# Workbook folders represented as tables, one row per file.

_FILE_SCHEMA = _build_schema(
    file_name=_STRING, modified_at=_TIMESTAMP_NTZ, content=BinaryType()
)
STOCK_FILES = Table("stock_files", _FILE_SCHEMA, key=("file_name",))
REVIEW_FILES = Table("review_files", _FILE_SCHEMA, key=("file_name",))

# Store tables.

LEDGER = Table(
    "file_ledger",
    _build_schema(feed=_STRING, file_name=_STRING, loaded_at=_TIMESTAMP_NTZ),
    key=("feed", "file_name"),
    optional=("loaded_at",),
)
SNAPSHOTS = Table(
    "stored_snapshots",
    _build_schema(sku=_STRING, snapshot_date=_DATE, qty=_LONG, depot=_STRING),
    key=("sku", "snapshot_date", "depot"),
    sorted_by=("snapshot_date",),
    provenance=_build_schema(file_name=_STRING, row_no=_INT),
)
COUNTS = Table(
    "stored_counts",
    _build_schema(
        sku=_STRING,
        qty=_LONG,
        location=_STRING,
        section=_LONG,
        site=_STRING,
        counted_at=_TIMESTAMP_NTZ,
        modified_at=_TIMESTAMP_NTZ,
        note=_STRING,
        operator=_STRING,
    ),
    key=COUNT_KEY,
    optional=("note",),
)
PRODUCTS = Table(
    "stored_products",
    _build_schema(
        sku=_STRING, alt_code=_STRING, description=_STRING, loaded_at=_TIMESTAMP_NTZ
    ),
    key=("sku",),
    optional=("alt_code", "loaded_at"),
)
CORRECTIONS = Table(
    "stored_corrections",
    _build_schema(
        sku=_STRING,
        location=_STRING,
        section=_LONG,
        site=_STRING,
        operator=_STRING,
        loaded_at=_TIMESTAMP_NTZ,
        note=_STRING,
    ),
    key=COUNT_KEY,
    optional=("loaded_at", "note"),
)
STORE_TABLES = (LEDGER, SNAPSHOTS, COUNTS, PRODUCTS, CORRECTIONS)

# Start time of the current stocktake (only set if it follows a closed one), and the final report
# of a closed stocktake.

STOCKTAKE = Table("stocktake", _build_schema(opened_at=_TIMESTAMP_NTZ))
FINAL_REPORT = Table(
    "final_report",
    _build_schema(
        sku=_STRING,
        alt_code=_STRING,
        description=_STRING,
        counted_qty=_LONG,
        total_counted_qty=_LONG,
        book_qty=_LONG,
        discrepancy=_LONG,
        site=_STRING,
        location=_STRING,
        section=_LONG,
        depot=_STRING,
        counted_at=_TIMESTAMP_NTZ,
        snapshot_date=_DATE,
        note=_STRING,
        operator=_STRING,
    ),
    key=COUNT_KEY,
)

# Records rejected during loads. A workbook reject with row_no 0 applies to the whole file.

WORKBOOK_REJECTS = Table(
    "workbook_rejects",
    _build_schema(
        feed=_STRING,
        file_name=_STRING,
        row_no=_INT,
        reason=_STRING,
        detail=_STRING,
        number_text=_STRING,
    ),
    key=("feed", "file_name", "row_no", "reason", "detail"),
)
COUNT_REJECTS = Table(
    "count_rejects",
    StructType([*SOURCE_COUNTS.schema, StructField("missing", _STRING)]),
)

# Manifest stored alongside exported workbooks.

EXPORT_MANIFEST = Table(
    "manifest",
    _build_schema(site=_STRING, row_count=_LONG, file_names=ArrayType(_STRING)),
    key=("site",),
)

# Tables maintained by the monitoring streams.

LIVE_DISCREPANCIES = Table(
    "live_discrepancies",
    _build_schema(
        sku=_STRING,
        site=_STRING,
        counted_qty=_LONG,
        count_date=_DATE,
        book_qty=_LONG,
        discrepancy=_LONG,
    ),
    key=("sku", "site"),
)
DAY_TOTALS = Table(
    "day_totals",
    _build_schema(
        sku=_STRING, site=_STRING, count_date=_DATE, counted_qty=_LONG, count_rows=_LONG
    ),
    key=("sku", "site", "count_date"),
)
OPERATOR_HOURS = Table(
    "operator_hours",
    _build_schema(
        site_id=_LONG,
        hour_start=_TIMESTAMP_NTZ,
        user_id=_LONG,
        submitted_rows=_LONG,
        counted_qty=_LONG,
        delayed_rows=_LONG,
    ),
    key=("site_id", "hour_start", "user_id"),
    sorted_by=("hour_start",),
)
COUNT_ACTIVITY = Table(
    "count_activity",
    _build_schema(
        site_id=_LONG,
        hour_start=_TIMESTAMP_NTZ,
        submitted_rows=_LONG,
        operators=_LONG,
        counted_qty=_LONG,
        delayed_rows=_LONG,
    ),
    key=("site_id", "hour_start"),
)
