"""Edge-case tests for the column expressions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from airshed.functions import counties, dates, geo, keys, parsing, statistics
from airshed.plans.fires.typed import is_above_size_class
from tests.comparison import create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against `{input row: expected value}` cases."""

    def assert_expression(expression, cases, schema="text string"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        rows = create_df(spark, inputs, schema).select(expression).collect()
        for (case_input, expected), (actual,) in zip(cases.items(), rows, strict=True):
            matcher = (
                pytest.approx(expected, nan_ok=True)
                if isinstance(expected, float)
                else expected
            )
            assert actual == matcher, case_input

    return assert_expression


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_double_accepts_only_finite_decimals(check, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {"12.5": 12.5, " -7 ": -7.0, "+.5": 0.5, "3.": 3.0, "1E3": 1000.0}
    invalid = [
        "",
        "n/a",
        "<0.5",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "0x1p3",
        "1\n",
        "٣",
    ]
    check(parsing.parse_double("text"), valid | dict.fromkeys([*invalid, None]))


def test_parse_double_matches_decimal_grammar_on_short_strings(check):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    char_sequences = (
        itertools.product("07-+.ef x\t", repeat=length) for length in range(1, 5)
    )
    texts = [
        *map("".join, itertools.chain(*char_sequences)),
        "9" * 30,
        "9" * 31,
        "0." + "3" * 40,
    ]
    cases = {
        text: float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    }
    check(parsing.parse_double("text"), cases | {"9" * 400: None})


def test_parse_float32_uses_single_precision_and_optionally_keeps_nan(check):
    cases = {"16777217": 16777216, " NaN ": math.nan, "nan": None, "Infinity": None}
    cases |= {"1e39": math.inf, "-1e400": -math.inf}
    check(parsing.parse_float32("text", keep_nan=True), cases)
    check(parsing.parse_float32("text"), {"NaN": None})


def test_parse_integer_truncates_fraction(check):
    cases = {" 7 ": 7, "213.9": 213, "-5": -5, "2147483647": 2**31 - 1}
    check(
        parsing.parse_integer("text"),
        cases | dict.fromkeys(["2147483648", "1e2", ".5", "x", None]),
    )


def test_date_and_hour_parsing_requires_exact_format(check):
    invalid = [
        "2019-02-30",
        "2019-7-4",
        "7/4/2019",
        "2019-07-04 ",
        "2019-07",
        "0000-01-01",
        None,
    ]
    check(
        parsing.parse_iso_date("text"),
        {"2020-02-29": dt.date(2020, 2, 29), **dict.fromkeys(invalid)},
    )
    invalid = ["24:00", "7:00", "07:30", None]
    check(
        parsing.parse_hour("text"), {"00:00": 0, "23:00": 23, **dict.fromkeys(invalid)}
    )


def test_build_county_fips_uses_placeholder_for_null_parts(check):
    cases = {("06", "001"): "06001", ("06", None): "06*", (None, None): "**"}
    check(
        counties.county_code(missing="*"),
        cases,
        "state_code string, county_code string",
    )


def test_two_word_key(check):
    cases = {
        "Orm County": "Orm",
        "Orm Parish West": "Orm",
        "Orm City and Borough": "Orm",
        "San Orm Alto County": "San Orm",
        "Orm city": "Orm city",
        "Orm Countyline": "Orm Countyline",
        "Orm  County": "Orm ",
        " Orm County": " Orm",
        "County": "County",
        "": "",
        None: "NA",
    }
    check(counties.two_word_key("text"), cases)


def test_full_name_key(check):
    cases = {
        "  SAN  Orm Alto County ": "san orm alto",
        "Kel City and Borough": "kel",
        "Orm City County": "orm city",
        "PEN\N{COMBINING TILDE}A": "peña",
        "County": "county",
        None: None,
    }
    check(counties.full_name_key("text"), cases)


def test_ordinal_date_rolls_over_year_boundaries(check):
    cases = {
        (2019, 1): "2019-01-01",
        (2019, 366): "2020-01-01",
        (2020, 366): "2020-12-31",
        (2019, 0): "2018-12-31",
        (2019, -5): "2018-12-26",
        (2019, 500): "2020-05-14",
        **dict.fromkeys([(0, 400), (1, 0), (9999, 366), (2019, 2**31 - 1)]),
        **dict.fromkeys([(None, 1), (2019, None)]),
    }
    date = dates.ordinal_date(col("year"), col("day"))
    check(date.cast("string"), cases, "year int, day int")


def test_hour_arithmetic_ignores_session_dst_transitions(check):
    timestamp = dates.add_hours(lit(dt.date(2019, 3, 10)), col("hours"))
    midnight = (dt.date(2019, 3, 10) - dt.date(1970, 1, 1)).days * 24
    check(
        dates.epoch_hours(timestamp) - midnight,
        {hour: hour for hour in range(-2, 6)},
        "hours int",
    )


def test_distances_and_bearings(check):
    schema = "a double, b double, c double, d double"
    endpoints = (("a", "b"), ("c", "d"))
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    cases = {
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (10.0, 20.0, -10.0, -160.0): 180 * km_per_degree,
    }
    check(
        geo.distance_km(*endpoints), cases | {(37.1, -120.3, 37.1, -120.3): 0}, schema
    )
    check(
        geo.bearing(*endpoints),
        {(0.0, 0.0, 1.0, 0.0): 0.0, (0.0, 0.0, 0.0, -1.0): -90.0},
        schema,
    )
    angle_cases = {(350, 10): 20, (10, 350): 20, (-90, 90): 180}
    check(geo.angle_between("a", "b"), angle_cases, "a int, b int")


def test_object_key_parsing(check):
    check(keys.strip_prefix("text", "in/"), {"in/in/a": "in/a", "out/in/a": "out/in/a"})
    check(keys.top_level_folder("text"), {"a/b/c": "a", "a": "a", "/a": ""})
    cadences = {"hourly_daily": "daily", "x_hourly": "hourly", "Daily": None}
    check(keys.infer_cadence("text"), cadences)


def test_order_statistics_of_sorted_arrays(check):
    values = F.slice(sequence(lit(1), lit(200)), 1, col("size"))
    check(
        statistics.sorted_median(values), {0: None, 1: 1.0, 4: 2.5, 5: 3.0}, "size int"
    )
    check(
        statistics.sorted_percentile(values, 98),
        {0: None, 1: 1, 50: 49, 51: 50},
        "size int",
    )


def test_is_above_size_class(check):
    cases = {"A": False, "C": False, "D": True, "c": True, " A": True, None: False}
    check(is_above_size_class(), cases, "fire_size_class string")
    check(is_above_size_class("F"), {"F": False, "G": True}, "fire_size_class string")
    with pytest.raises(ValueError, match="size class"):
        is_above_size_class("H")
