"""Edge-case tests for column expressions."""

import csv
import datetime
import io
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.functions.values import parse_lower_bound, round_rating, ratio, parse_date
from tagshelf.operators.calendar import build_calendar
from tagshelf.operators.links import is_automatic
from tests.support import make_df, collect_sorted_rows, session_settings


def evaluate_expression(spark, expression, values, column="value", kind=None):
    df = make_df(spark, **{column: pa.array(list(values), kind)}).select(
        column, expression
    )
    return dict(df.collect())


def test_parse_lower_bound_extracts_leading_digits(spark):
    expected = {
        "1,000 - 5,000": 1000,
        "10,000+": 10000,
        "100-500": 100,
        " \t5,000 \N{EN DASH} 10,000": 5000,
        ", 7": 7,
        "1.000 - 5.000": 1,
        "5\N{NO-BREAK SPACE}000": 5,
        "\N{NO-BREAK SPACE}5": 0,
        "\N{FULLWIDTH DIGIT NINE}00": 0,
        "over 500": 0,
        "-500": 0,
        "": 0,
        "0" * 30 + "12": 12,
        "9,223,372,036,854,775,807": 2**63 - 1,
        "9,223,372,036,854,775,808": None,
        None: None,
    }
    assert evaluate_expression(spark, parse_lower_bound("value"), expected) == expected


def test_round_rating_rounds_half_up_and_returns_null_on_overflow(spark):
    cases = {
        "0.049": "0.0",
        "0.050": "0.1",
        "8.250": "8.3",
        "8.950": "9.0",
        "-1.000": "-1.0",
        "99.950": None,
    }
    expected = {
        Decimal(raw): rounded and Decimal(rounded) for raw, rounded in cases.items()
    }
    assert (
        evaluate_expression(
            spark, round_rating(F.col("value")), expected, kind=pa.decimal128(6, 3)
        )
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_iso_or_us_format(spark):
    july_10 = datetime.date(2014, 7, 10)
    invalid_dates = [
        "2014-06-31",
        "2014-7-10",
        "2014-07-10 ",
        "2014-07-10\n",
        "13/1/2014",
        "2/29/2014",
        "7/10/14",
        "",
    ]
    expected = dict.fromkeys(
        ["2014-07-10", "7/10/2014", "07/10/2014"], july_10
    ) | dict.fromkeys([*invalid_dates, None])
    assert evaluate_expression(spark, parse_date(F.col("value")), expected) == expected


def test_is_automatic_matches_algo_prefix_with_nonempty_suffix(spark):
    expected = {
        **dict.fromkeys(["ALGO_v1", "algorithm", "Algo ", "algo\n"], True),
        **dict.fromkeys(["ALGO", " ALGO_manual", "hidalgo_2", "", "x\nalgo_2"], False),
        None: None,
    }
    assert (
        evaluate_expression(
            spark, is_automatic(Rules(5375)), expected, column="updated_by"
        )
        == expected
    )


def test_ratio_is_null_unless_denominator_is_positive(spark):
    assert evaluate_expression(spark, ratio(F.lit(-3), "value"), [2, 0, -2, None]) == {
        2: -1.5,
        0: None,
        -2: None,
        None: None,
    }


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_calendar_is_the_same_in_every_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert collect_sorted_rows(build_calendar(spark, range(5285, 5288))) == [
            (5285, datetime.date(2014, 6, 21), "Saturday", datetime.date(2014, 6, 16)),
            (5286, datetime.date(2014, 6, 22), "Sunday", datetime.date(2014, 6, 16)),
            (5287, datetime.date(2014, 6, 23), "Monday", datetime.date(2014, 6, 23)),
        ]


@pytest.mark.parametrize("wrong", [{"game_tags": 0}, {"wait_days": 7}])
def test_invalid_rules_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Rules(5375, **wrong)
