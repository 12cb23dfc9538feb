"""Tests for fractional quantities of goods sold by weight or length."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from shelftally.functions.numbers import parse_decimal
from tests.support.tables import create_dataframe, collect_rows

NOON = datetime(2024, 4, 2, 12)
SKUS = ["rope", "oil", "tea"]
QUANTITY_COLUMNS = [
    "sku",
    "counted_qty",
    "total_counted_qty",
    "book_qty",
    "discrepancy",
]


def test_parse_decimal_does_not_round(spark):
    valid = [
        "2.5",
        " -0.000001 ",
        "7",
        "+.5",
        "25e-1",
        "1.23456700e1",
        "-0.0",
        "1.5" + "0" * 60,
    ]
    valid += [
        "9223372036854775807",
        "-9223372036854775807.999999",
        "-9223372036854775808",
    ]
    invalid = ["0.0000001", "1,5", "NaN", "", None]
    invalid += ["1E+20", "9223372036854775807.1", "1e9999999999"]
    parsed = create_dataframe(spark, "x string", zip(valid + invalid)).select(
        "x", parse_decimal("x")
    )
    assert dict(collect_rows(parsed)) == {
        text: Decimal(text) for text in valid
    } | dict.fromkeys(invalid)
