"""Tests for reports on the forecast's planning assumptions, using hand-computed expected values."""

from datetime import date, datetime

import pytest

from tests.tables import create_df, month_range
from tillcast.operators.guards import find_implausible_history
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports.accuracy import compute_opening_slippage
from tillcast.reports.planning import build_sales_bridge
from tillcast.reports.prices import compute_price_change_realization
from tillcast.reports.projects import compute_project_overruns


def test_price_change_realization_is_net_of_general_inflation(spark):
    price_levels = {
        "A": (2, 2.06),
        "B": (1, 1.01),
        "C": (2, 20.6),
        "D": (None, 2),
        "E": (1, 1),
    }
    actuals_df = create_df(
        spark,
        [
            (location, month, level)
            for location, pair in price_levels.items()
            for month, level in zip(month_range(date(2024, 6, 1), 2), pair)
        ],
        "loc_num string, month date, inflation_factor_ending double",
    )
    price_changes_df = create_df(
        spark, [("A", 0.03), ("C", 0.03), ("E", 0.0)], "loc_num string, inc double"
    )
    results = compute_price_change_realization(
        actuals_df, price_changes_df, DEFAULT_CONFIG
    ).collect()
    shares = {row.announced_pct: (row.locations, row.realized_share) for row in results}
    assert shares == {3: (1, pytest.approx(2 / 3)), 0: (1, None), None: (1, None)}


@pytest.mark.parametrize(
    ("projects", "days", "expected"),
    [
        # No overrun: the project ends with a week left in January, and January has sales.
        ([("01-02", "01-24")], [6, 0], [(0, 1, 0, 0, 0)]),
        # February, March and May have zero selling days; April is null and is not counted.
        ([("01-02", "01-25")], [1, 0, 0, None, 0, 12, 0], [(0, 1, 1, 3, 3)]),
        # Two overlapping projects, with the location reopening on schedule.
        (
            [("01-02", "02-10"), ("01-20", "06-05")],
            [1, 0, 0, 0, 0, 21],
            [(5, 1, 0, 0, 0)],
        ),
        # Adjacent projects are merged into one, with March as its overrun.
        ([("01-02", "01-31"), ("02-01", "02-28")], [1, 0, 0, 26], [(1, 1, 1, 1, 1)]),
        # One long closure: the first project overruns in February and March, the second in June.
        (
            [("01-02", "01-31"), ("04-01", "05-31")],
            [1, 0, 0, 0, 0, 0, 26],
            [(0, 1, 1, 2, 2), (1, 1, 1, 1, 1)],
        ),
        # The second project starts in the month the first is scheduled to end.
        ([("01-02", "02-03"), ("02-06", "03-31")], [1, 0, 0, 0, 9], [(1, 1, 1, 1, 1)]),
    ],
)
def test_overrun_counts_only_unplanned_months_without_sales(
    spark, projects, days, expected
):
    project_rows = [
        ("A", *(date.fromisoformat(f"2025-{day}") for day in interval))
        for interval in projects
    ]
    actuals = [
        ("A", *row) for row in zip(month_range(date(2025, 1, 1), len(days)), days)
    ]
    result_df = compute_project_overruns(
        create_df(spark, project_rows, "loc_num string, shutdown date, reopen date"),
        create_df(spark, actuals, "loc_num string, month date, days int"),
    )
    assert sorted(result_df.collect()) == expected


def test_opening_slippage_uses_latest_reported_open_date(spark):
    forecast_date = date(2025, 1, 20)
    requests = [
        ("A", forecast_date, date(2025, 3, 1)),
        ("B", forecast_date, date(2025, 3, 9)),
        ("overdue", forecast_date, date(2025, 3, 9)),
        ("not yet due", forecast_date, date(2026, 9, 1)),
        ("A", date(2025, 6, 20), date(2025, 3, 31)),
    ]
    actuals = [
        ("A", date(2025, 4, 1), date(2025, 3, 2)),
        ("A", date(2025, 5, 1), date(2025, 3, 31)),
        ("A", date(2025, 6, 1), None),
        ("B", date(2025, 3, 1), date(2025, 3, 7)),
    ]
    result_df = compute_opening_slippage(
        create_df(
            spark, requests, "loc_num string, date_forecast date, open_date date"
        ),
        create_df(spark, actuals, "loc_num string, month date, open_date date"),
        DEFAULT_CONFIG,
    )
    assert result_df.collect() == [(2, 2, 1, 14.0, 30, 1)]


def test_sales_bridge_effects_sum_to_weighted_days(spark):
    day = date(2026, 1, 1)
    forecast_df = create_df(
        spark,
        [(day, day, 20, 2.0, -0.25, 0.5), (day, day, 20, None, 0.0, 0.0)],
        "date_forecast date, month date, days int, inflation_factor double, gocf double, "
        "reinvestment_factor double",
    )
    assert build_sales_bridge(forecast_df).collect() == [
        (day, 2026, 20, 20.0, -10.0, 15.0, 45.0)
    ]


def test_implausible_history_has_one_row_per_violation(spark):
    february = date(2025, 2, 1)
    loaded_at = datetime(2025, 3, 4)
    rows = [
        ("fine", february, 28, date(2025, 2, 28), 10.0, loaded_at),
        ("blank", february, None, None, None, loaded_at),
        ("twice", february, 29, None, 0.0, loaded_at),
        ("typo", date(2052, 2, 1), 24, None, 2.0, loaded_at),
        ("early", february, 24, date(2025, 3, 1), 2.0, loaded_at),
    ]
    history_df = create_df(
        spark,
        rows,
        "loc_num string, month date, days int, open_date date, inflation_factor_ending double, "
        "loaded_at timestamp_ntz",
    )
    assert sorted(
        find_implausible_history(history_df).select("loc_num", "reason").collect()
    ) == [
        ("early", "before_opening"),
        ("twice", "implausible_level"),
        ("twice", "impossible_days"),
        ("typo", "future_month"),
    ]
