"""Tests for models and sketches against brute-force results, synthetic data and holdout months."""

import calendar
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.compare import expected
from tests.tables import create_df, month_range
from tillcast.models.reopening import propose_reopenings
from tillcast.models.selling_days import predict_selling_days
from tillcast.models.trading_patterns import (
    score_own_calendar_likelihood,
    cluster_by_seasonality,
)
from tillcast.queries import DEFAULT_CONFIG, history, models, prices
from tillcast.reports.history import approx_location_counts

ACTUALS_SCHEMA = "loc_num string, month date, days int"
PROJECTS_SCHEMA = "loc_num string, shutdown date, reopen date"
REQUESTS_SCHEMA = "loc_num string, date_forecast date, location_type_code string"
FORECAST_DATE = date(2026, 9, 20)


def get_expected_rows(query_name: str, folder: str) -> pd.DataFrame:
    return expected(query_name, folder).to_pandas()


def get_actuals_with_valid_inflation(folder: str) -> pd.DataFrame:
    return get_expected_rows("known_actuals", folder).query(
        "0 < inflation_factor_ending <= 10"
    )


def month_number(months: pd.Series) -> pd.Series:
    return months.map(lambda month: month.year * 12 + month.month)


def count_matching_weekdays(
    month: date, weekdays, first: int = 1, last: int = 31
) -> int:
    days = calendar.Calendar().itermonthdays2(month.year, month.month)
    return sum(first <= day <= last and weekday in weekdays for day, weekday in days)


def assert_is_quantile(estimate: float, values: pd.Series, quantile: float):
    is_close = np.isclose(values, estimate, rtol=1e-9)
    assert is_close.any()
    assert ((values < estimate) & ~is_close).mean() <= quantile + 0.01
    assert ((values > estimate) & ~is_close).mean() <= 1.01 - quantile


def test_price_index_matches_dense_least_squares_fit(spark, messy_folder):
    actuals_pdf = get_actuals_with_valid_inflation(messy_folder)
    location_dummies, month_dummies = (
        pd.get_dummies(actuals_pdf[c], dtype=float) for c in ("loc_num", "month")
    )
    design_matrix = np.hstack([location_dummies, month_dummies])
    location_count = location_dummies.shape[1]
    month_effects = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(location_count, design_matrix.shape[1])]),
        np.concatenate(
            [np.log(actuals_pdf.inflation_factor_ending), np.zeros(location_count)]
        ),
    )[0][location_count:]

    result_pdf = models.price_index_fit(spark, messy_folder).orderBy("month").toPandas()
    assert list(result_pdf.month) == list(month_dummies.columns)
    assert list(result_pdf.locations) == list(month_dummies.sum())
    np.testing.assert_allclose(
        result_pdf.price_index, np.exp(month_effects - month_effects[0]), rtol=1e-9
    )


def test_anchors_compounded_at_calibrated_rates_match_actual_totals(
    spark, messy_folder
):
    pairs_pdf = (
        get_expected_rows("inflation_anchor", messy_folder)
        .merge(get_expected_rows("conform_locations", messy_folder))
        .merge(get_actuals_with_valid_inflation(messy_folder), on="loc_num")
        .query("0 < own_anchor <= 10 and month > reported_month")
    )
    groups = pairs_pdf.groupby(["date_forecast", "location_type_code"])
    results = models.inflation_rate_calibration(spark, messy_folder).collect()
    assert len(results) == groups.ngroups > 5
    for forecast_date, location_type, count, rate in results:
        group = groups.get_group((forecast_date, location_type))
        lead_months = month_number(group.month) - month_number(group.reported_month)
        projected_total = (group.own_anchor * rate ** (lead_months / 12)).sum()
        assert count == len(group)
        assert projected_total == pytest.approx(
            group.inflation_factor_ending.sum(), 1e-12
        )


def test_predicts_synthetic_trading_patterns_without_holdout_leakage(spark):
    holdout_start = date(2025, 9, 1)
    patterns = {
        "every day": lambda month: count_matching_weekdays(month, range(7)),
        "rests on Mondays": lambda month: count_matching_weekdays(month, range(1, 6)),
        "shut in July": lambda month: (
            0 if month.month == 7 else count_matching_weekdays(month, range(6))
        ),
        "rebuilt": lambda month: count_matching_weekdays(
            month, range(6), first=21 if month == holdout_start else 1
        ),
    }
    ground_truth = {
        (location, month): pattern(month)
        for location, pattern in patterns.items()
        for month in month_range(date(2022, 9, 1), 48)
    }
    ground_truth["new", holdout_start] = count_matching_weekdays(
        holdout_start, range(6), first=10
    )
    open_dates = {"new": date(2025, 9, 10)}
    rows = [
        (
            location,
            month,
            13 if month >= holdout_start else days,
            open_dates.get(location),
        )
        for (location, month), days in ground_truth.items()
    ]
    invalid_rows = [
        ("every day", date(2020, 1, 1), 99, None),
        ("new", date(2025, 10, 1), None, None),
    ]
    projects = [
        ("rebuilt", holdout_start, date(2025, 9, 12)),
        ("rebuilt", date(2025, 9, 8), date(2025, 9, 20)),
    ]

    actuals_df = create_df(
        spark, rows + invalid_rows, f"{ACTUALS_SCHEMA}, open_date date"
    )
    predictions_df = predict_selling_days(
        actuals_df, create_df(spark, projects, PROJECTS_SCHEMA), holdout_start
    )
    predicted_days = {
        (row.loc_num, row.month): row.predicted_days for row in predictions_df.collect()
    }
    assert predicted_days == {
        key: days for key, days in ground_truth.items() if key[1] >= holdout_start
    }


def test_selling_days_model_beats_calendar_baseline_on_holdout(spark, larger_folder):
    result_pdf = models.selling_days_model(spark, larger_folder).toPandas()
    baseline_days = result_pdf.month.map(
        lambda month: count_matching_weekdays(month, range(6))
    )
    assert len(result_pdf) > 1_000 and result_pdf.predicted_days.between(0, 31).all()
    model_mae = (result_pdf.predicted_days - result_pdf.actual_days).abs().mean()
    assert model_mae <= 0.5 * (baseline_days - result_pdf.actual_days).abs().mean()


def test_own_calendar_classifier_meets_auc_threshold(spark, larger_folder):
    result_pdf = models.location_type_classifier(spark, larger_folder).toPandas()
    assert result_pdf.ocl_score.between(0, 1).all()
    positives, negatives = (
        result_pdf.ocl_score[result_pdf.is_ocl.eq(label)].to_numpy()
        for label in (True, False)
    )
    assert np.mean(np.sign(positives[:, None] - negatives) + 1) / 2 >= 0.8


def test_location_label_does_not_leak_into_its_score(spark):
    rows = [
        (
            str(n),
            month,
            count_matching_weekdays(month, range(6))
            - (n + month.month % 3 if n >= 10 else 0),
        )
        for n in range(20)
        for month in month_range(date(2024, 1, 1), 11 if n == 9 else 12)
    ]
    actuals_df = create_df(
        spark, [*rows, ("9", date(2025, 1, 1), None)], ACTUALS_SCHEMA
    )

    def score_locations(ocl_locations):
        requests = [
            (str(n), FORECAST_DATE, "OCL" if n in ocl_locations else "STD")
            for n in range(19)
        ]
        scored_rows = score_own_calendar_likelihood(
            actuals_df, create_df(spark, requests, REQUESTS_SCHEMA)
        ).collect()
        return {int(row.loc_num): row for row in scored_rows}

    baseline = score_locations(range(10, 20))
    mislabeled = score_locations({0, *range(10, 20)})
    assert mislabeled[0].is_ocl and mislabeled[0].ocl_score == pytest.approx(
        baseline[0].ocl_score
    )
    assert baseline[0].ocl_score < 0.5 < baseline[19].ocl_score
    assert baseline[19].is_ocl is None and 9 not in baseline
    assert {row.ocl_score for row in score_locations(()).values()} == {0}


def test_seasonality_clusters_are_compact_and_converged(spark, larger_folder):
    actuals_pdf = get_expected_rows("known_actuals", larger_folder).query(
        "0 <= days <= 31"
    )
    profiles = actuals_pdf.pivot_table("days", "loc_num", "month_num").dropna()
    result_pdf = models.season_profile_clusters(spark, larger_folder).toPandas()
    result_pdf = result_pdf.set_index("loc_num").sort_index()
    assert (
        list(result_pdf.index) == list(profiles.index)
        and result_pdf.cluster_id.between(0, 4).all()
    )

    centroids = profiles.groupby(result_pdf.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result_pdf.cluster_id].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(result_pdf.centre_distance, assigned_dist, atol=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.99
    assert (assigned_dist**2).sum() <= 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_groups_identical_profiles_and_excludes_incomplete_ones(spark):
    profiles = {
        "a": [26] * 12,
        "b": [26] * 12,
        "c": [5] * 12,
        "d": [26] * 11 + [45],
        "e": [None] * 12,
    }
    months = month_range(date(2025, 1, 1), 12)
    rows = [
        (location, *pair)
        for location, profile in profiles.items()
        for pair in zip(months, profile)
    ]
    a, b, c = sorted(
        cluster_by_seasonality(create_df(spark, rows, ACTUALS_SCHEMA)).collect()
    )
    assert a.cluster_id == b.cluster_id != c.cluster_id
    assert a.centre_distance == c.centre_distance == 0


def test_reopening_prediction_intervals_cover_holdout_dates(spark):
    rng, shutdown = Random(0), date(2024, 1, 1)
    median_days = {"KSK": 10, "DRV": 60}
    location_types = {str(n): rng.choice(list(median_days)) for n in range(800)}
    reopen_dates = {
        location: shutdown
        + timedelta(days=int(median_days[location_type] * rng.lognormvariate(0, 0.4)))
        for location, location_type in location_types.items()
    }
    holdout = dict.fromkeys(map(str, range(200)))
    projects = [
        (location, shutdown, holdout.get(location, day))
        for location, day in reopen_dates.items()
    ]
    edge_cases = [("unknown", shutdown, None)] * 2 + [
        (None, shutdown, None),
        ("300", None, None),
    ]
    requests = [
        (location, FORECAST_DATE, location_type)
        for location, location_type in location_types.items()
    ]

    *proposals, fallback = sorted(
        propose_reopenings(
            create_df(spark, projects + edge_cases, PROJECTS_SCHEMA),
            create_df(spark, requests, REQUESTS_SCHEMA),
            DEFAULT_CONFIG,
        ).collect()
    )
    assert {row.loc_num for row in proposals} == set(holdout)
    assert (fallback.basis, fallback.past_projects) == ("chain", 600)
    in_interval = [
        row.earliest_reopen <= reopen_dates[row.loc_num] <= row.latest_reopen
        for row in proposals
    ]
    assert 0.7 <= np.mean(in_interval) <= 0.92
    per_type_error = sum(
        abs(row.proposed_reopen - reopen_dates[row.loc_num]).days for row in proposals
    )
    chain_wide_error = sum(
        abs(fallback.proposed_reopen - reopen_dates[row.loc_num]).days
        for row in proposals
    )
    assert per_type_error < 0.6 * chain_wide_error


def test_open_ended_projects_get_future_reopen_dates(spark):
    as_of = DEFAULT_CONFIG.as_of
    past_date = date(2020, 1, 1)
    far_future = date(2200, 1, 1)
    completed = [
        (str(days), past_date, past_date + timedelta(days)) for days in range(101)
    ]
    open_ended = [
        ("recent", as_of - timedelta(60), far_future),
        ("old", past_date, far_future),
    ]
    proposals_df = propose_reopenings(
        create_df(spark, completed + open_ended, PROJECTS_SCHEMA),
        create_df(spark, [], REQUESTS_SCHEMA),
        DEFAULT_CONFIG,
    )
    remaining_days = {
        row.loc_num: (row.proposed_reopen - as_of).days
        for row in proposals_df.collect()
    }
    assert remaining_days == {"recent": 20, "old": 50}


def test_approx_median_days_are_within_rank_tolerance(spark, messy_folder):
    days_by_month = (
        get_expected_rows("known_actuals", messy_folder).groupby("month").days
    )
    analogue_months = set(get_expected_rows("day_details", messy_folder).year_ref)
    results = history.approx_day_details(spark, messy_folder).collect()
    assert len(results) == days_by_month.ngroups
    for month, count, median, is_analogue in results:
        days = days_by_month.get_group(month).dropna()
        assert (count, is_analogue, median is None) == (
            len(days),
            month in analogue_months,
            days.empty,
        )
        if count:
            assert_is_quantile(median, days, 0.5)


def test_approx_inflation_quantiles_are_within_rank_tolerance(spark, messy_folder):
    inflation_pdf = get_expected_rows("price_change_inflation", messy_folder).dropna()
    groups = inflation_pdf.groupby(
        ["date_forecast", inflation_pdf.month.map(lambda month: month.year)]
    )
    results = prices.approx_inflation_quantiles(spark, messy_folder).collect()
    assert len(results) == groups.ngroups
    for forecast_date, year, count, *estimates in results:
        factors = groups.get_group((forecast_date, year)).inflation_factor
        assert count == len(factors)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_is_quantile(estimate, factors, quantile)


def test_approx_location_counts_are_close_to_exact_counts(spark, messy_folder):
    history_pdf = get_expected_rows("usable_history", messy_folder)
    results = history.approx_location_counts(spark, messy_folder).collect()
    assert len(results) == history_pdf.month.nunique()
    for month, count, locations, locations_12m in results:
        months_ago = month.year * 12 + month.month - month_number(history_pdf.month)
        assert count == (months_ago == 0).sum()
        assert locations == pytest.approx(
            history_pdf.loc_num[months_ago == 0].nunique(), abs=1
        )
        assert locations_12m == pytest.approx(
            history_pdf.loc_num[months_ago.between(0, 11)].nunique(), abs=1
        )


@pytest.mark.parametrize("locations", [3_000, 200_000])
def test_approx_location_counts_ignore_duplicates_and_row_order(spark, locations):
    raw_df = spark.range(locations).selectExpr(
        "string(id) AS loc_num",
        "'2026-01-01' AS month",
        "26 AS days",
        "'' AS open_date",
        "1D AS inflation_factor_ending",
        "NULL AS loaded_at",
    )
    [baseline] = approx_location_counts(raw_df.coalesce(1)).collect()
    [with_duplicates] = approx_location_counts(
        raw_df.union(raw_df).repartition(13)
    ).collect()
    assert (
        baseline.locations
        == with_duplicates.locations
        == pytest.approx(locations, rel=0.03)
    )
