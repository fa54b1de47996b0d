"""Tests of reports for a small store chain against hand-calculated values.

Five locations have 26 selling days and a price level of 1.5 in every month, apart from the
overrides below, so every calendar analogue has 26 days. The forecast horizon is three months, and
prices grow by 1% per month.
"""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pytest import approx

from tests.tables import month_range, write_tables
from tillcast import InflationPath, Scope
from tillcast.jobs.forecast import run_forecast
from tillcast.queries import DEFAULT_CONFIG, backtests, history, planning, prices
from tillcast.sources.inputs import InputFolder

RATE, LONG_AGO = 1.01**12, date(2000, 1, 1)
CONFIG = replace(
    DEFAULT_CONFIG,
    horizon_months=3,
    inflation=InflationPath(RATE, RATE, RATE, LONG_AGO, LONG_AGO),
)
FIRST = date(2025, 3, 20)
SECOND = date(2025, 4, 20)
JAN, FEB, MAR, APR, MAY = month_range(date(2025, 1, 1), 5)
MEAN_GROWTH = (1.01 + 1.01**2 + 1.01**3) / 3


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    months = month_range(date(1996, 1, 1), 360)
    overrides = {("1", APR): (22, 2.0), ("2", FEB): (26, 3.0), ("2", MAR): (27, 1.5)}
    gaps = {
        ("3", JAN),
        ("3", FEB),
        *((location, date(1996, 6, 1)) for location in "12345"),
    }
    history_rows = [
        (
            location,
            str(month),
            days,
            None,
            level,
            datetime(next_month.year, next_month.month, 5),
        )
        for location in "12345"
        for month, next_month in zip(months, months[1:])
        for days, level in [overrides.get((location, month), (26, 1.5))]
        if (location, month) not in gaps
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        sales_monthly=[
            *history_rows,
            ("2", str(FEB), 26, None, 2.5, datetime(2025, 3, 20)),
            ("6", str(JAN), 26, None, 1.5, datetime(2025, 2, 15, 23)),
            ("6", str(FEB), 26, None, 1.5, datetime(2025, 3, 16)),
        ],
        sales_days_future=[
            ("1", str(FIRST), "1990-01-01", "null", "STD", None),
            ("2", str(FIRST), "1990-01-01", "null", "DRV", None),
            ("1", str(SECOND), "1990-01-01", "2025-05-30", "STD", None),
        ],
        reinvestment_projects=[
            ("2", "2025-04-07", "2025-04-10"),
            ("2", "2025-04-09", "2025-04-14"),
        ],
        cannibalization=[("1", str(MAR), -0.03), ("1", str(MAY), -0.06)],
    )


def test_rollup_aggregates_location_types_to_chain_total(spark, folder):
    rollup_df = planning.forecast_rollup(spark, folder, CONFIG).filter(
        f"date_forecast = '{FIRST}'"
    )
    totals = {
        "STD": (1, 3, 78, approx(1.5 * MEAN_GROWTH), approx(-0.03), 0),
        "DRV": (1, 3, 26 + 21 + 26, approx(2.5 * MEAN_GROWTH), 0, 0),
        None: (2, 6, 151, approx(2 * MEAN_GROWTH), approx(-0.015), 0),
    }
    assert {row[1:3]: row[3:] for row in rollup_df.collect()} == {
        (year, loc_type): metrics
        for year in (2025, None)
        for loc_type, metrics in totals.items()
    }


def test_revisions_compare_months_of_consecutive_requests(spark, folder):
    # The second request has a close date, which drops June and the last Friday and Saturday of May.
    assert planning.forecast_revisions(spark, folder, CONFIG).collect() == [
        ("00001", SECOND, FIRST, 2, 0, 1, -2, approx(1 / 1.01))
    ]


def test_series_combines_actuals_with_latest_forecast(spark, folder):
    series_df = planning.actuals_and_forecast(spark, folder, CONFIG).filter(
        f"month >= '{MAR}'"
    )
    assert sorted(series_df.collect()) == [
        ("00001", MAR, "actual", 26, 1.5, 26),
        ("00001", APR, "forecast", 26, approx(1.5 * 1.01), 26),
        ("00001", MAY, "forecast", 24, approx(1.5 * 1.01**2), 26),
        ("00002", MAR, "forecast", 26, approx(2.5 * 1.01), 26),
        ("00002", APR, "forecast", 21, approx(2.5 * 1.01**2), 26),
        ("00002", MAY, "forecast", 26, approx(2.5 * 1.01**3), 26),
    ]


def test_price_level_restated_on_forecast_date_is_flagged_as_lookahead(spark, folder):
    assert sorted(backtests.anchor_as_known(spark, folder, CONFIG).collect()) == [
        ("00001", FIRST, FEB, 1.5, FEB, 1.5, False),
        ("00001", SECOND, MAR, 1.5, MAR, 1.5, False),
        ("00002", FIRST, FEB, 2.5, FEB, 3.0, True),
    ]


def test_gaps_are_chain_wide_only_if_no_location_reported(spark, folder):
    june = date(1996, 6, 1)
    assert set(history.history_gaps(spark, folder, CONFIG).collect()) == {
        ("00003", JAN, FEB, 2, False),
        *((f"0000{location}", june, june, 1, True) for location in "12345"),
    }


def test_monthly_report_is_late_from_day_16(spark, folder):
    delays = {
        row[0]: row[1:]
        for row in history.reporting_delays(spark, folder, CONFIG).collect()
    }
    assert delays["00006"] == (2, 2, 1, 14.5, 15)
    assert delays["00002"] == (359, 358, 0, 4, 19)


def test_overlapping_projects_cover_more_days_than_longest_project(spark, folder):
    # Monday the 7th through Monday the 14th is seven days, excluding Sunday.
    assert planning.closure_overlap(spark, folder).collect() == [
        ("00002", APR, 2, 5, 7, 2)
    ]


def test_scenarios_override_only_the_inflation_rate(spark, folder):
    scenarios_df = prices.inflation_scenarios(
        spark, folder, CONFIG, [(0, 0), (1000, 1000)]
    )
    assert sorted(scenarios_df.filter(f"date_forecast = '{SECOND}'").collect()) == [
        (0, 0, SECOND, 2025, 2, approx(1.5 * (26 + 24))),
        (
            1000,
            1000,
            SECOND,
            2025,
            2,
            approx(1.5 * (26 * 1.1 ** (1 / 12) + 24 * 1.1 ** (2 / 12))),
        ),
    ]


def test_selling_day_errors_are_forecast_minus_actual(spark, folder):
    assert sorted(
        backtests.backtest_days_accuracy(spark, folder, CONFIG).collect()
    ) == [
        ("DRV", 1, 1, 0, -1, 1, 1),
        ("DRV", 2, 1, 0, -5, 5, 5),
        ("DRV", 3, 1, 1, 0, 0, 0),
        ("STD", 1, 2, 1, 4, 2, approx(8**0.5)),
        ("STD", 2, 2, 0, 2, 3, approx(10**0.5)),
        ("STD", 3, 1, 1, 0, 0, 0),
    ]
    assert sorted(
        backtests.backtest_worst_locations(spark, folder, CONFIG).collect()
    ) == [
        (FIRST, 1, "00002", 3, 6),
        (FIRST, 2, "00001", 3, 4),
        (SECOND, 1, "00001", 2, 6),
    ]


def test_inflation_accuracy_compares_forecast_to_actual_price_levels(spark, folder):
    rows = backtests.backtest_inflation_accuracy(spark, folder, CONFIG).collect()
    low = 1.5 * 1.01**2 / 2.0
    high = 2.5 * 1.01**2 / 1.5
    midpoint = approx((low + high) / 2)
    assert (
        len(rows) == 5
        and (FIRST, 2, 2, midpoint, midpoint, approx((high - low) / 2)) in rows
    )


def test_stored_backtest_excludes_unknown_plans_and_uses_backtest_rate(
    spark, folder, output
):
    flat_inflation = replace(
        CONFIG.inflation, backtest_rate=1.0, ramp_from=date(2030, 1, 1)
    )
    config = replace(
        CONFIG, scope=Scope.BACKTEST, opening_vision_months=1, inflation=flat_inflation
    )
    run_forecast(InputFolder(spark, folder), output, config)
    stored_df = output.read("backtest").filter(
        f"loc_num = '00001' and date_forecast = '{FIRST}'"
    )
    assert sorted(
        stored_df.select("month", "days", "inflation_factor", "gocf", "age").collect()
    ) == [
        (MAR, 26, 1.5, -0.03, 422),
        (APR, 26, 1.5, 0, 423),
        (MAY, 26, 1.5, 0, 424),
    ]
