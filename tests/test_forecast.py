"""Tests for the forecast business rules, using values that can be verified by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.tables import create_df, month_range, create_raw_df, make_clean_tables
from tillcast import ForecastConfig, InflationPath, PriceChange, Scope, make_forecast
from tillcast.operators import age, calendar
from tillcast.operators.rows import explode_range
from tillcast.plans.forecast import ForecastPlan
from tillcast.plans.inputs import Inputs

CONFIG = ForecastConfig(as_of=date(2026, 10, 10))
NEVER = date(2200, 1, 1)
LONG_AGO = date(1990, 1, 1)
FORECAST_DATE = date(2025, 9, 10)
HISTORY_MONTHS = month_range(date(1998, 1, 1), 344)


def request(
    location="A",
    forecast_date=FORECAST_DATE,
    opens=LONG_AGO,
    closes=NEVER,
    kind="STD",
    months=120,
):
    return (location, forecast_date, opens, closes, kind, months)


def make_constant_history(location, days=26, level=1.0):
    return [(location, month, days, level) for month in HISTORY_MONTHS]


@pytest.fixture
def forecast(spark):
    """Provide a function that runs a forecast and returns rows keyed by location, then month."""

    def run_forecast(
        requests, history=None, projects=(), factors=(), incs=None, config=CONFIG
    ):
        inputs = Inputs(
            create_df(
                spark,
                requests,
                "loc_num string, date_forecast date, open_date date, close_date date, "
                "location_type_code string, months_predict int",
            ),
            create_df(
                spark,
                history or make_constant_history("A"),
                "loc_num string, month date, days int, inflation_factor_ending double",
            ),
            create_df(spark, projects, "loc_num string, shutdown date, reopen date"),
            create_df(
                spark,
                factors,
                "loc_num string, month date, gocf double, reinvestment_factor double",
            ),
            incs and create_df(spark, incs, "loc_num string, inc double"),
        )
        result = {}
        for row in ForecastPlan(inputs, config).forecast().orderBy("month").collect():
            result.setdefault(row.loc_num, {})[f"{row.month:%Y-%m}"] = row
        return result

    return run_forecast


def test_forecast_includes_unreported_month(forecast):
    rows = forecast(
        [
            request("A", date(2025, 9, 15)),
            request("B", date(2025, 9, 16)),
            request("C", date(2025, 9, 16), months=3),
        ]
    )
    spans = {location: (min(months), len(months)) for location, months in rows.items()}
    assert spans == {"A": ("2025-08", 121), "B": ("2025-09", 120), "C": ("2025-09", 3)}


def test_typed_dataframes_use_per_request_horizon(spark):
    raw_tables = make_clean_tables()
    other_tables = (
        "sales_monthly",
        "reinvestment_projects",
        "cannibalization",
        "reinvest_factors",
    )
    requests_df = create_df(
        spark,
        [
            (1, FORECAST_DATE, LONG_AGO, None, "STD", None, 3),
            (2, FORECAST_DATE, LONG_AGO, None, "STD", None, None),
        ],
        "loc_num int, date_forecast date, open_date date, close_date date, "
        "location_type_code string, price_group string, months_predict bigint",
    )
    forecast_df = make_forecast(
        replace(CONFIG, horizon_months=24),
        sales_days_future=requests_df,
        **{
            table: create_raw_df(spark, table, raw_tables.get(table, []))
            for table in other_tables
        },
    )
    assert dict(forecast_df.groupBy("loc_num").count().collect()) == {
        "00001": 1 + 3,
        "00002": 1 + 24,
    }


def test_ignores_close_dates_a_year_or_more_ahead(forecast):
    rows = forecast(
        [
            request("A", closes=date(2026, 9, 9)),
            request("B", closes=date(2026, 9, 10)),
            request("C", closes=date(2020, 1, 1)),
        ]
    )
    assert {location: max(months) for location, months in rows.items()} == {
        "A": "2026-09",
        "B": "2035-08",
    }


def test_openings_closings_and_projects_reduce_selling_days(forecast):
    rows = forecast(
        [
            request("A"),
            request("B", opens=date(2027, 3, 19)),
            request("C", closes=date(2026, 5, 15)),
        ],
        projects=[
            ("A", date(2027, 1, 15), date(2027, 3, 20)),
            ("A", date(2027, 1, 15), date(2027, 1, 20)),
            ("C", date(2026, 4, 20), date(2026, 5, 30)),
        ],
    )
    assert [rows["A"][f"2027-0{n}"].days for n in (1, 2, 3, 4)] == [
        26 - 14,
        0,
        26 - 18,
        26,
    ]
    first_month, opening_row = min(rows["B"].items())
    assert (first_month, opening_row.days, opening_row.age) == ("2027-03", 10, 0)
    assert [rows["C"][month].days for month in ("2026-04", "2026-05")] == [26 - 10, 0]


def test_caps_days_only_for_own_calendar_locations_with_full_year_of_history(forecast):
    history = [
        *(row for location in "XYZ" for row in make_constant_history(location)),
        *make_constant_history("A", 20),
        *make_constant_history("B", 30),
        *make_constant_history("C", 20),
        *make_constant_history("D", 20)[-11:],
    ]
    type_codes = {"A": "OCL", "B": "OCL", "C": "ocl", "D": "OCL"}
    rows = forecast(
        [request(location, kind=code) for location, code in type_codes.items()], history
    )
    assert [rows[location]["2027-01"].days for location in type_codes] == [
        20,
        26,
        26,
        26,
    ]


def test_null_days_propagate_from_analogue_month(forecast):
    history = [
        (*row[:2], None, 1.0) if row[1] == date(2021, 3, 1) else row
        for row in make_constant_history("A")
    ]
    rows = forecast([request()], history, [("A", date(2027, 2, 1), date(2027, 4, 30))])[
        "A"
    ]
    assert [rows[f"2027-0{n}"].days for n in (1, 2, 3)] == [26, 2, None]


@pytest.mark.parametrize(
    ("scope", "levels"),
    [
        (Scope.FORECAST, [1, 1.00083, 1.00166, 1.002491, 1.003322, 1.004258, 1.005298]),
        (Scope.BACKTEST, [1, 1.00206, 1.004124, 1.006192]),
    ],
)
def test_inflation_compounds_from_the_anchor(forecast, scope, levels):
    rows = forecast([request()], config=replace(CONFIG, scope=scope))["A"]
    actual = [row.inflation_factor for row in rows.values()]
    assert actual[: len(levels)] == pytest.approx(levels, abs=1e-6)
    assert actual == sorted(actual)


def test_missing_anchors_are_imputed_with_month_weighted_mean(forecast):
    rows = forecast(
        [
            request("A", months=2),
            request("B", months=8),
            request("C"),
            request("D", kind="POD"),
        ],
        make_constant_history("A", level=1.0) + make_constant_history("B", level=2.0),
    )
    assert rows["C"]["2025-08"].inflation_factor == pytest.approx(
        (3 * 1.0 + 9 * 2.0) / 12
    )
    assert rows["D"]["2025-08"].inflation_factor is None


def test_inflation_is_deferred_by_row_position_within_each_request(forecast):
    constant_inflation = InflationPath(1.025, 1.025, 1.025, near_from=LONG_AGO)
    forecast_date = date(2024, 5, 10)
    rows = forecast(
        [
            request("A", forecast_date),
            request("B", forecast_date, opens=date(2026, 1, 1)),
        ],
        config=replace(CONFIG, inflation=constant_inflation),
    )
    compounding_periods = {
        ("A", "2024-12"): 0,
        ("A", "2025-01"): 1,
        ("B", "2026-08"): 0,
        ("B", "2026-09"): 21,
    }
    for (location, month), count in compounding_periods.items():
        assert rows[location][month].inflation_factor == pytest.approx(
            1.025 ** (count / 12)
        )


def test_mid_month_price_change_is_prorated_and_applied_once(forecast):
    config = replace(CONFIG, price_change=PriceChange(effective=date(2024, 7, 22)))
    requests = [request("A", date(2024, 5, 10)), request("B", date(2024, 8, 16))]
    price_changes = [("A", 0.03), ("B", 0.03)]
    rows = forecast(
        requests,
        make_constant_history("A") + make_constant_history("B"),
        incs=price_changes,
        config=config,
    )
    inflation_factors = [rows["A"][f"2024-0{n}"].inflation_factor for n in (6, 7, 8, 9)]
    assert inflation_factors == pytest.approx([1, 1 + 0.03 * 9 / 27, 1.03, 1.03])
    assert rows["B"]["2024-09"].inflation_factor == 1


def test_backtest_forward_fills_each_factor_beyond_its_lookahead_window(forecast):
    config = replace(CONFIG, scope=Scope.BACKTEST, reinvestment_vision_months=3)
    factors = [
        ("A", date(2025, 12, 1), -0.1, 0.1),
        ("A", date(2026, 9, 1), -0.2, 0.2),
        ("A", date(2026, 10, 1), -0.3, 0.3),
    ]
    requests = [request("A"), request("B", opens=date(2026, 1, 5))]
    rows = forecast(requests, factors=factors, config=config)
    selected_rows = [
        rows["A"]["2025-11"],
        rows["A"]["2026-01"],
        rows["A"]["2026-10"],
        rows["B"]["2026-10"],
    ]
    assert [(row.gocf, row.reinvestment_factor) for row in selected_rows] == [
        (0, 0),
        (0, 0.1),
        (-0.2, 0.1),
        (0, None),
    ]


def test_leap_years_starting_on_wednesday_use_fallback_for_missing_months(spark):
    medians = [
        (date(2020, 1, 1), 20.0),
        (date(2025, 1, 1), 27.0),
        (date(2014, 2, 1), 10.0),
        (date(2025, 2, 1), 23.5),
        (date(2026, 3, 1), None),
    ]
    analogues_df = calendar.select_analogues(
        create_df(spark, medians, "month date, median_days double")
    )
    assert sorted(analogues_df.filter("leap_year").collect()) == [
        ("Wednesday", 1, True, date(2020, 1, 1), 20, False),
        ("Wednesday", 2, True, date(2025, 2, 1), 24, True),
        ("Wednesday", 3, True, date(2026, 3, 1), None, True),
    ]


def test_ages_are_rounded_half_even_and_binned_into_half_open_intervals(spark):
    cases = {
        -1: (-0.1, None),
        0: (0.0, "<1"),
        3: (0.2, "<1"),
        9: (0.8, "<1"),
        12: (1.0, "1-5"),
        60: (5.0, "5-10"),
        1199: (99.9, "50+"),
        1200: (100.0, None),
    }
    years = age.age_years(F.col("age"))
    ages_df = create_df(spark, [(months,) for months in cases], "age int")
    assert ages_df.select(years, age.age_group(years)).collect() == list(cases.values())


def test_explode_range_is_inclusive_and_never_descends(spark):
    bounds_df = create_df(spark, [(2,), (0,), (-1,), (None,)], "last int")
    assert explode_range(bounds_df, "n", 0, "last").collect() == [
        (2, 0),
        (2, 1),
        (2, 2),
        (0, 0),
    ]


@pytest.mark.parametrize(
    ("schema", "message"), [("day date", "absent"), ("month string", "string")]
)
def test_date_enrichment_requires_date_column(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        calendar.enrich_dates(create_df(spark, [], schema))
