import csv
import itertools
import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, display, numbers
from tallyhouse.session import session_settings
from tests.builders import column


def evaluate(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(zip(texts, column(df, function(F.col("text")))))


def assert_evaluates_to(spark, function, expected):
    assert evaluate(spark, function, list(expected)) == expected


def test_parse_money_strips_dollar_signs_and_commas_but_not_parentheses(spark):
    expected = {
        "$1,234.50": Decimal("1234.5"),
        "-$6.99": Decimal("-6.99"),
        " $2 ": 2,
        "1.78E+02": 178,
    }
    assert_evaluates_to(
        spark,
        numbers.parse_money,
        expected | dict.fromkeys(["($8.00)", "n/a", "NaN", "$-", "", None, "1e14"]),
    )


def test_parse_accounting_strips_parentheses_or_negates(spark):
    assert_evaluates_to(
        spark,
        numbers.parse_accounting,
        {"($12.50)": Decimal("12.5"), "-5": -5, "()": None},
    )
    negated = {"($12.50)": Decimal("-12.5"), "(-3)": -3, "4": 4}
    assert_evaluates_to(
        spark, lambda text: numbers.parse_accounting(text, "negate"), negated
    )


def test_parse_percent_treats_bare_number_as_percentage_or_fraction(spark):
    assert_evaluates_to(
        spark,
        numbers.parse_percent,
        {"20%": Decimal("0.2"), "0.2": Decimal("0.002"), "%": None, "100000": None},
    )
    as_fraction = {
        "20 %": Decimal("0.2"),
        "0.2": Decimal("0.2"),
        "0.123456": Decimal("0.1235"),
        "1000": None,
    }
    assert_evaluates_to(
        spark, lambda text: numbers.parse_percent(text, "fraction"), as_fraction
    )


def test_rejects_unknown_parse_modes(spark):
    with pytest.raises(ValueError, match="parens"):
        numbers.parse_accounting(F.col("text"), "keep")
    with pytest.raises(ValueError, match="bare"):
        numbers.parse_percent(F.col("text"), "ratio")


def test_parse_integer_truncates_without_rounding(spark):
    almost_three = "2." + "9" * 60
    expected = {"3.7": 3, "-3.7": -3, "-.5": 0, "12e2": 1200, "0" * 50 + "7": 7}
    expected |= {almost_three: 2, almost_three + "e1": 29}
    assert_evaluates_to(
        spark,
        numbers.parse_integer,
        expected | {"2147483647.9": 2**31 - 1, "2147483648": None, "1,200": None},
    )


@pytest.mark.parametrize("parse", [numbers.parse_decimal, numbers.parse_integer])
def test_parses_extreme_exponents_without_expanding_digits(spark, parse):
    assert_evaluates_to(
        spark,
        parse,
        {
            "1e-999999999": 0,
            "0e2147483647": 0,
            "1e2147483647": None,
            "1e99999999999999999999": None,
        },
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("0123456789.eE+- ", max_size=9), min_size=150, max_size=150)
)
def test_numeric_parsers_match_exact_decimal_arithmetic(spark, texts):
    def parse_exact(text, unit, rounding, low, high):
        if (
            not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
            or Decimal(text).copy_abs() > 10**20
        ):
            return None
        value = Decimal(text).quantize(Decimal(unit), rounding)
        return value if low < value < high else None

    assert_evaluates_to(
        spark,
        numbers.parse_decimal,
        {t: parse_exact(t, "0.0001", ROUND_HALF_UP, -(10**14), 10**14) for t in texts},
    )
    assert_evaluates_to(
        spark,
        numbers.parse_integer,
        {t: parse_exact(t, "1", ROUND_DOWN, -(2**31) - 1, 2**31) for t in texts},
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_date_parsing_is_independent_of_parser_policy_and_time_zone(spark, policy):
    valid_dates = {
        "1/5/2021": date(2021, 1, 5),
        "12/30/2011": date(2011, 12, 30),
        "2024-02-29": date(2024, 2, 29),
        "31-dec-68": date(2068, 12, 31),
        "1-JAN-69": date(1969, 1, 1),
    }
    invalid_dates = [
        "02/30/2021",
        "13/01/2021",
        "1/5/21",
        "1/5/2021 ",
        "2021-1-5",
        "1-January-21",
        "1/1/0000",
        "",
        None,
    ]
    # Samoa skipped 30 December 2011.
    overrides = {
        "spark.sql.legacy.timeParserPolicy": policy,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with session_settings(spark, overrides):
        assert_evaluates_to(
            spark, dates.parse_any_date, valid_dates | dict.fromkeys(invalid_dates)
        )


def test_two_digit_years_respect_max_year(spark):
    expected = {"1-Jan-30": date(2030, 1, 1), "1-Jan-31": date(1931, 1, 1)}
    assert_evaluates_to(
        spark, lambda text: dates.parse_short_year_date(text, max_year=2030), expected
    )


def test_format_dollars_rounds_half_away_from_zero_without_negative_zero(spark):
    expected = {
        "1234.5": "$1,235",
        "-1234.5": "$-1,235",
        "2.5": "$3",
        "-0.4": "$0",
        None: None,
    }
    for sql_type in ("decimal(28,4)", "double"):
        assert_evaluates_to(
            spark,
            lambda text, sql_type=sql_type: display.format_dollars(text.cast(sql_type)),
            expected,
        )


def test_format_percent_avoids_double_rounding(spark):
    def format_percent_of_large_total(text):
        return display.format_percent(
            text.cast("decimal(28,4)"), F.lit(10**18).cast("decimal(28,4)")
        )

    midpoint = 5 * 10**14
    assert_evaluates_to(
        spark,
        format_percent_of_large_total,
        {
            str(midpoint): "0.1%",
            f"{midpoint - 1}.9999": "0.0%",
            str(-midpoint): "-0.1%",
            "-1": "0.0%",
        },
    )
