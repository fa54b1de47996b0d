"""Tests that check column functions against plain Python reference results."""

import calendar
import math
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.tables import create_df, month_range
from tillcast import ForecastConfig
from tillcast.functions import dates, day_sets, values


def evaluate(spark, expression, rows, schema):
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


def assert_parses(spark, parser, cases, data_type="string"):
    actual = evaluate(
        spark, parser("raw"), [(raw,) for raw in cases], f"raw {data_type}"
    )
    assert dict(zip(cases, actual)) == cases


def date_range(start, end):
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def test_clean_text_trims_spaces_and_preserves_case(spark):
    cases = {
        " a b ": "a b",
        "": None,
        "  ": None,
        " null": None,
        "NULL": "NULL",
        "\tx": "\tx",
    }
    assert_parses(spark, values.clean_text, cases)


def test_location_keys_are_zero_padded_without_truncation(spark):
    cases = {
        "7": "00007",
        " 00123 ": "00123",
        "1234567": "1234567",
        "000007": "000007",
        "港区": "000港区",
        "null": None,
        "      ": None,
        None: None,
    }
    assert_parses(spark, values.location_key, cases)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-1T",
        "2024-02-09\n",
        "0000-01-01",
    ]
    cases = {" 2024-02-29 ": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert_parses(spark, values.parse_date, cases | dict.fromkeys(invalid_dates))


def test_numbers_are_parsed_strictly(spark):
    integer_cases = {
        "-1": -1,
        " 026": 26,
        "2147483648": None,
        "26.0": None,
        "n/a": None,
    }
    assert_parses(spark, values.parse_integer, integer_cases)
    float_cases = {
        ".5": 0.5,
        "1e2": 100.0,
        "-Inf": -math.inf,
        "1,5": None,
        "1d": None,
        "0x1p3": None,
    }
    assert_parses(spark, values.parse_number, float_cases)


def test_non_finite_numbers_become_null(spark):
    cases = {-2.5: -2.5, math.nan: None, math.inf: None, -math.inf: None, None: None}
    assert_parses(spark, values.finite, cases, "double")


def test_selling_days_match_brute_force_count(spark):
    rng = Random(0)
    starts = [
        date(1965, 1, 1) + timedelta(days=rng.randrange(30_000)) for _ in range(1_000)
    ]
    spans = [(start, start + timedelta(days=rng.randrange(-3, 90))) for start in starts]
    expected = [
        sum(day.weekday() != calendar.SUNDAY for day in days) if days else None
        for days in (date_range(*span) for span in spans)
    ]
    assert (
        evaluate(spark, dates.selling_days("a", "b"), spans, "a date, b date")
        == expected
    )


def test_months_apart_ignores_day_of_month(spark):
    spans = [
        (date(2024, 1, 31), date(2024, 3, 1)),
        (date(2024, 1, 1), date(2023, 12, 31)),
    ]
    assert evaluate(spark, dates.months_apart("a", "b"), spans, "a date, b date") == [
        2,
        -1,
    ]


def test_year_attributes_follow_the_gregorian_calendar(spark):
    years = range(1890, 2110)
    weekday = dates.weekday_name(dates.jan1_weekday("day"))
    attributes = F.struct(
        dates.is_leap_year("day"), weekday, dates.weekday_number(weekday)
    )
    actual = evaluate(
        spark, attributes, [(date(year, 8, 9),) for year in years], "day date"
    )
    year_starts = [date(year, 1, 1) for year in years]
    assert actual == [
        (calendar.isleap(day.year), f"{day:%A}", day.weekday()) for day in year_starts
    ]


@pytest.mark.parametrize("report_day", [1, 16, 28])
def test_month_is_reported_on_report_day_of_following_month(spark, report_day):
    days = date_range(date(2023, 12, 1), date(2024, 4, 30))
    months = month_range(date(2023, 9, 1), 9)
    report_dates = {
        month: next_month.replace(day=report_day)
        for month, next_month in zip(months, months[1:])
    }
    expected = [
        max(month for month in report_dates if report_dates[month] <= day)
        for day in days
    ]
    reported_month = dates.reported_month("day", report_day)
    assert (
        evaluate(spark, reported_month, [(day,) for day in days], "day date")
        == expected
    )
    assert [
        ForecastConfig(day, report_day=report_day).last_known_month for day in days
    ] == expected


@pytest.mark.parametrize("weekdays", [range(6), range(7), [1, 4], []])
def test_day_bitmask_count_matches_brute_force_count(spark, weekdays):
    spans = [
        (month.replace(day=first), month.replace(day=last))
        for month in month_range(date(2024, 1, 1), 14)
        for first, last in [
            (1, 1),
            (9, 23),
            (1, calendar.monthrange(month.year, month.month)[1]),
        ]
    ]
    count_expr = day_sets.count_on_weekdays(
        day_sets.day_range_mask("a", "b"),
        dates.month_start("a"),
        day_sets.weekday_mask(weekdays),
    )
    expected = [
        sum(day.weekday() in weekdays for day in date_range(*span)) for span in spans
    ]
    assert evaluate(spark, count_expr, spans, "a date, b date") == expected
