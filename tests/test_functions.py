from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.functions import times
from shelftally.functions.file_names import (
    date_from_file_name,
    is_workbook_name,
    site_file_stem,
)
from shelftally.functions.numbers import parse_integer
from shelftally.functions.stock import DepotMapping, site_to_depot
from shelftally.functions.text import normalize_sku, truncate_description
from tests.support.brute_force import parse_long
from tests.support.tables import create_dataframe, collect_rows


def evaluate_expression(spark, expression, values, schema="x string") -> dict:
    return dict(
        collect_rows(
            create_dataframe(spark, schema, [(v,) for v in values]).select(
                "*", expression
            )
        )
    )


def test_parse_integer_is_exact_and_returns_null_for_invalid_input(spark):
    expected = {
        "5": 5,
        "5.0": 5,
        "5.": 5,
        " -2 ": -2,
        "+007": 7,
        "1.2E1": 12,
        ".5e1": 5,
        "1200e-2": 12,
        "-0.0": 0,
        "0e99999999999999999999": 0,
        "1" + "0" * 60 + "e-60": 1,
        "0." + "0" * 60 + "1e61": 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid = [
        "2.5",
        "1,5",
        "NaN",
        "1E+20",
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "5\n",
        "\t5",
        "5d",
        "٥",
    ]
    invalid += [
        "9223372036854775808",
        "1." + "0" * 60 + "1",
        "1e99999999999",
        "1e2147483647",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate_expression(spark, parse_integer("x"), expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parse_integer_matches_reference_parser(spark, random):
    parts = [
        ["", " ", "-", "+"],
        ["", "0", "10", "922337203685477580"],
        ["", "7", "8"],
        ["", "."],
    ]
    parts += [
        ["", "0", "05", "50"],
        ["", "e1", "E-1", "e+02", "e18", "e"],
        ["", " ", "x"],
    ]
    texts = {"".join(map(random.choice, parts)) for _ in range(1000)}
    assert evaluate_expression(spark, parse_integer("x"), texts) == {
        text: parse_long(text) for text in texts
    }


def test_date_from_file_name_uses_first_match(spark):
    expected = {
        "stock 01-11-2024.xlsx": date(2024, 11, 1),
        "a+b 50% 29-02-2024 02-11-2024.xlsx": date(2024, 2, 29),
        "9901-11-20245.xlsx": date(2024, 11, 1),
        "31-02-2024 01-03-2024.xlsx": None,
        "29-02-1500.xlsx": None,
        "01-01-0000.xlsx": None,
        "1-11-2024.xlsx": None,
        "2024-11-01.xlsx": None,
        "٠١-١١-٢٠٢٤.xlsx": None,
    }
    assert evaluate_expression(spark, date_from_file_name("x"), expected) == expected


def test_is_workbook_name(spark):
    expected = {
        "a.xlsx": True,
        "_~$.xlsx": True,
        "a.XLSX": False,
        "~$a.xlsx": False,
        "a": False,
    }
    assert evaluate_expression(spark, is_workbook_name("x"), expected) == expected


def test_export_names_are_case_insensitively_unique_per_site_and_report(spark):
    sites = ["Rende", "rende", "Rende ", "Rende/", "", "../" * 200]
    stems = (
        site_file_stem(datetime(2024, 4, 14, 6), digest) for digest in ("one", "two")
    )
    names = [
        n
        for stem in stems
        for n in evaluate_expression(spark, stem, sites, "site string").values()
    ]
    assert len({name.lower() for name in names}) == 2 * len(sites)
    assert all(len(name) < 100 and "/" not in name for name in names)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    in_dst_gap = datetime(2024, 3, 31, 2, 30, 5, 999999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)

    def evaluate(expression):
        return list(
            evaluate_expression(
                spark, expression, [in_dst_gap, pre_epoch], "x timestamp_ntz"
            ).values()
        )

    assert evaluate(times.truncate_to_second("x")) == [
        t.replace(microsecond=0) for t in (in_dst_gap, pre_epoch)
    ]
    assert evaluate(times.truncate_to_hour("x")) == [
        datetime(2024, 3, 31, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate(times.stamp_load_time(in_dst_gap)) == [in_dst_gap, in_dst_gap]
    seconds_until_4am = times.seconds_between(
        "x", "TIMESTAMP_NTZ '2024-03-31 04:00:00'"
    )
    assert evaluate(seconds_until_4am)[0] == Decimal("5394.000001")


def test_descriptions_are_truncated_by_code_point(spark):
    expected = {"😀" * 50: "😀" * 50, "😀" * 51: "😀" * 50 + "...", "": "", None: None}
    assert evaluate_expression(spark, truncate_description("x"), expected) == expected


def test_normalize_sku_changes_only_spaces_leading_zeros_and_ascii_case(spark):
    expected = {" 00ab0 ": "AB0", "0 a": " A", "éß": "éß", "\ta": "\tA", "000": ""}
    assert evaluate_expression(spark, normalize_sku("x"), expected) == expected


def test_site_to_depot_uses_exact_match(spark):
    expected = {"Rende": "00", "rende": "FE", "Rende ": "FE"}
    assert (
        evaluate_expression(spark, site_to_depot(), expected, "site string") == expected
    )
    custom_depot_expr = site_to_depot(
        DepotMapping({"Pian d'Orsella": "07"}, default="01")
    )
    expected = {"Pian d'Orsella": "07", "Rende": "01"}
    assert (
        evaluate_expression(spark, custom_depot_expr, expected, "site string")
        == expected
    )
