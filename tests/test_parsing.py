"""Tests for parsing dates, numbers, volumes and CSV lines. Malformed inputs are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from quotemill.functions.delimited import has_unclosed_quote, split_fields, split_lines
from quotemill.functions.expressions import literal
from quotemill.functions.parsing import (
    null_if_not_finite,
    parse_date,
    parse_number,
    parse_volume,
)
from tests.support import evaluate_expression


def assert_evaluates_to(spark, expression, expected):
    actual = evaluate_expression(
        spark, expression, "text STRING", [(text,) for text in expected]
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_parse_date_prefers_day_first_and_rejects_invalid_dates(spark):
    valid = {
        "2020-04-03": date(2020, 4, 3),
        " 2020-4-3  ": date(2020, 4, 3),
        "03/04/2020": date(2020, 4, 3),
        "3/4/2020": date(2020, 4, 3),
        "12/25/2020": date(2020, 12, 25),
        "29/02/2020": date(2020, 2, 29),
    }
    invalid = [
        None,
        "",
        "2020",
        "31/02/2020",
        "29/02/2019",
        "13/13/2020",
        "3/4/20",
        "3.4.2020",
    ]
    invalid += [
        "2020-04-03 10:00",
        "2020-04-03\n",
        "\t2020-04-03",
        "0000-01-01",
        "２０２０-01-01",
    ]
    assert_evaluates_to(spark, parse_date("text"), {**valid, **dict.fromkeys(invalid)})


def test_parse_date_formats_are_configurable(spark):
    expected = {"03/04/2020": date(2020, 3, 4), "2020-04-03": None, "25/12/2020": None}
    assert_evaluates_to(spark, parse_date("text", ["month/day/year"]), expected)


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"12.5": 12.5, " 7 ": 7.0, "+.5": 0.5, "5.": 5.0, "-1.00005": -1.0001}
    valid |= {
        "0.00004": 0.0,
        "9999999999.9999": 9999999999.9999,
        "0" * 50 + "3.25": 3.25,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1d",
        "1e3",
        "1,234.5",
        "１２",
        "1.2.3",
        "5\n",
        "--5",
    ]
    invalid += ["10000000000", "9999999999.99995", "9" * 45]
    assert_evaluates_to(
        spark, parse_number("text"), {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_volume_expands_suffixes(spark):
    valid = {
        "1.5K": 1500,
        "2m": 2_000_000,
        "1B": 10**9,
        "1,200": 1200,
        "48.20k": 48_200,
    }
    valid |= {"12.5": 13, "-12.5": -13, "1.005K": 1010, "9" * 18: 10**18 - 1, " 0 ": 0}
    invalid = [None, "", "-", "K", "1.2X", "1 K", "1e3", "9" * 19, "1000000000B"]
    assert_evaluates_to(
        spark, parse_volume("text"), {**valid, **dict.fromkeys(invalid)}
    )


def _parse_decimal(text, quantum):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return Decimal(text).quantize(Decimal(quantum), ROUND_HALF_UP)
    return None


def _reference_parse_number(text):
    value = _parse_decimal(text.strip(" "), "0.0001")
    return float(value) if value is not None and abs(value) < 10**10 else None


def _reference_parse_volume(text):
    cleaned = text.strip(" ").replace(",", "")
    multiplier = {"K": 10**3, "M": 10**6, "B": 10**9}.get(cleaned[-1:].upper())
    value = (
        _parse_decimal(cleaned[:-1], "0.01")
        if multiplier
        else _parse_decimal(cleaned, "1")
    )
    if value is None or abs(value * (multiplier or 1)) >= 10**18:
        return None
    return int(value * (multiplier or 1))


def test_parsers_match_python_decimal_on_random_input(spark):
    rng = random.Random(5)
    alphabet = "0123455599" * 3 + "....,, +-Kmbe"
    inputs = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(20_000)
    }
    assert_evaluates_to(
        spark,
        parse_number("text"),
        {text: _reference_parse_number(text) for text in inputs},
    )
    assert_evaluates_to(
        spark,
        parse_volume("text"),
        {text: _reference_parse_volume(text) for text in inputs},
    )


def test_non_finite_values_become_null(spark):
    values = [(float(text),) for text in ("nan", "inf", "-inf", "-1e308", "0")]
    assert evaluate_expression(spark, null_if_not_finite("x"), "x DOUBLE", values) == [
        None,
        None,
        None,
        -1e308,
        0.0,
    ]


def test_split_lines_splits_on_lf_or_crlf(spark):
    expected = {
        "": None,
        "\n": [""],
        "a": ["a"],
        "a\r\nb\n": ["a", "b"],
        "a\n\n": ["a", ""],
    }
    assert_evaluates_to(
        spark,
        split_lines("text"),
        {**expected, "a\rb\r": ["a\rb\r"], "a\r\r\n": ["a\r"]},
    )


def test_split_fields_handles_quoted_fields(spark):
    expected = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        ' a , "1,200" ," b "': ["a", "1,200", " b "],
        'a"b,c"d,""': ['a"b,c"d', ""],
        '"a""b"': ['a""b'],
        '"x",' * 20_000: ["x"] * 20_000 + [""],
    }
    assert_evaluates_to(spark, split_fields("text"), expected)
    assert_evaluates_to(
        spark, has_unclosed_quote("text"), {'"a",é': False, '"a,é': True, "": False}
    )


def test_string_literals_round_trip_through_sql(spark):
    text = 'it\'s \\ a "%" _ \\n\nline'
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
