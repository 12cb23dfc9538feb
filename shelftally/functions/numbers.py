"""Lossless parsing of manually entered spreadsheet numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Covers the full bigint range with six decimal places.
FRACTIONAL_TYPE = DecimalType(38, 6)

_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_TRAILING_ZEROS_PATTERN = r"(?<!0)0++\z"
_BIGINT_DIGITS = 19
_BIGINT_RANGE = (-(2**63), 2**63 - 1)


def parse_integer(column: str) -> Column:
    """Parse a numeric string as a bigint, or return null if it is not an integer or overflows.

    Accepts ``5.0``, `` -2 `` and ``1.2E1``; rejects ``2.5``, ``1,5`` and ``NaN``. The decimal point
    is shifted within the string, because casting to double or decimal would lose a tiny fraction.
    """
    return _to_scaled_integer_string(column, places=0).try_cast("bigint")


def parse_decimal(column: str) -> Column:
    """Parse like ``parse_integer``, but allow up to six decimal places. Values are never rounded."""
    exponent = F.lit(f"E-{FRACTIONAL_TYPE.scale}")
    value = F.concat(
        _to_scaled_integer_string(column, FRACTIONAL_TYPE.scale), exponent
    ).try_cast(FRACTIONAL_TYPE)
    return F.get(
        F.filter(F.array(value), lambda parsed: parsed.between(*_BIGINT_RANGE)), 0
    )


def parse_quantity(column: str, allow_decimals: bool) -> Column:
    """Parse with ``parse_decimal`` if ``allow_decimals`` is set, otherwise ``parse_integer``."""
    return parse_decimal(column) if allow_decimals else parse_integer(column)


def _to_scaled_integer_string(column: str, places: int) -> Column:
    """Return ``value * 10 ** places`` as a string, or null if it is not an integer or too large."""
    text = F.col(column).cast("string")
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    zero = F.lit("0")
    digits = F.regexp_replace(
        F.concat(integer_part, fractional_part), _TRAILING_ZEROS_PATTERN, ""
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = F.length(integer_part) + shift + places - F.length(digits)
    scaled_string = F.concat(
        sign, digits, F.repeat(zero, trailing_zeros.try_cast("int"))
    )
    return (
        F.when(text.rlike(_PLAIN_INTEGER_PATTERN), F.concat(text, F.lit("0" * places)))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", zero)
        .when(trailing_zeros.between(0, _BIGINT_DIGITS + places), scaled_string)
    )
