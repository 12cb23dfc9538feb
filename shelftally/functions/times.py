"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session
time zone, which shifts timestamps that fall in a daylight saving time gap. These expressions use
wall-clock time only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# This epoch precedes all timestamps, so truncating an offset from it always rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def calendar_day(column: str) -> Column:
    """Return the date part of a timestamp."""
    return F.expr(f"cast({column} AS date)")


def truncate_to_second(column: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.expr(
        f"{_EPOCH_SQL} + cast({_epoch_seconds_sql(column)} AS INTERVAL SECOND)"
    )


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.expr(
        f"{_EPOCH_SQL} + cast({_epoch_seconds_sql(column)} div 3600 AS INTERVAL HOUR)"
    )


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket. Indices increase with time."""
    return F.expr(f"{_epoch_seconds_sql(column)} div {bucket_seconds:d}")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return F.expr(f"cast({end} - {start} AS decimal(18, 6))")


def stamp_load_time(run_time: datetime) -> Column:
    """Return the wall-clock time of ``run_time`` as a ``timestamp_ntz`` literal."""
    return F.lit(run_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _epoch_seconds_sql(column: str) -> str:
    return f"cast({column} - {_EPOCH_SQL} AS bigint)"
