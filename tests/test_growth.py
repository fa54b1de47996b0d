"""Tests that shuffle volume, file size and task memory stay bounded as tables grow."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, expected
from tests.tables import (
    create_df,
    month_range,
    create_raw_df,
    make_clean_tables,
    write_tables,
)
from tillcast import execution
from tillcast.jobs import catalog, history, prepare, reconcile, refresh
from tillcast.jobs.forecast import build_forecast_write, run_forecast
from tillcast.jobs.intake import Intake
from tillcast.operators.conform import FORECAST_KEY, HISTORY_RULES, PRICED_HISTORY_RULES
from tillcast.operators.runs import merge_runs, pack_runs
from tillcast.plans import hindsight
from tillcast.plans.forecast import ForecastPlan, build_forecast_plan
from tillcast.plans.inputs import read_inputs, usable
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports.history import compute_monthly_control_totals
from tillcast.sources.files import load_file, save_file
from tillcast.sources.inputs import InputFolder
from tillcast.streaming.requests import RequestForecaster


@pytest.fixture
def tidy(spark, tmp_path) -> InputFolder:
    return InputFolder(spark, write_tables(tmp_path / "tidy", **make_clean_tables()))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(spark, monkeypatch, plan_of) -> Iterator[str]:
    """Return a lazy iterator over the physical plans of all DataFrames written so far."""
    df_class, captured_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or get_writer(df)),
    )
    return map(plan_of, captured_dfs)


@pytest.fixture
def settling_for(spark, tidy, output, monkeypatch, plan_of):
    """Run a forecast with MAX_SORTED_ROWS=20 and return a per-column pre-dedup plan lookup."""
    df_class, captured_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or get_writer(df)),
    )
    monkeypatch.setattr(execution, "MAX_SORTED_ROWS", 20)
    run_forecast(tidy, output, DEFAULT_CONFIG)

    def get_pre_dedup_plan(column: str) -> str:
        step_df = next(df for df in captured_dfs if column in df.columns)
        upstream_plan = plan_of(step_df.select("*")).partition(
            "partial_max(struct(loaded_at"
        )[2]
        return upstream_plan.partition("FileScan")[0]

    return get_pre_dedup_plan


def assert_no_sort_before_shuffle(plans: Iterable[str]) -> None:
    [plan] = [plan for plan in plans if "max(struct(loaded_at" in plan]
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.partition("Exchange")[2]


def get_first_exchange_partitions(plan: str) -> int:
    return int(re.search(r"Exchange \w+\(.*, (\d+)\)", plan)[1])


def test_packs_consecutive_rows_and_merges_runs_by_key(spark):
    rows = [("a", 1, None), ("a", 2, 0.5), ("b", 3, 1.5), ("a", 4, 2.5)]
    runs_df = pack_runs(
        create_df(spark, rows, "key string, n int, x double").coalesce(1), ["key"]
    )
    assert runs_df.collect() == [
        ("a", [1, 2], [None, 0.5]),
        ("b", [3], [1.5]),
        ("a", [4], [2.5]),
    ]
    merged = {
        row.key: dict(zip(row.n, row.x))
        for row in merge_runs(runs_df, ["key"]).collect()
    }
    assert merged == {"a": {1: None, 2: 0.5, 4: 2.5}, "b": {3: 1.5}}


def test_previous_values_are_packed_before_shuffle(spark, tidy, plan_of):
    plan = build_forecast_plan(spark, tidy.uri, DEFAULT_CONFIG)
    is_stored = F.col("age") % 5 > 0
    previous_columns = {
        "previous_days": F.when(
            is_stored & (F.col("loc_num") == "00001"), F.col("age")
        ),
        "previous_inflation_factor": F.when(is_stored, F.col("age") / 7),
    }
    expected_df = plan.forecast().withColumns(previous_columns)
    stored_df = execution.stage(expected_df.filter(is_stored).repartition(3, "month"))
    refreshed_df = refresh._forecast_with_previous_values(plan, stored_df)
    assert "MapInArrow" in plan_of(refreshed_df).partition("Exchange")[2]
    assert_same_rows(refreshed_df, expected_df)


def test_reconcile_shuffles_by_request_and_handles_gaps_duplicates_and_nulls(
    spark, output, written_plans
):
    forecast_date, (jan, feb, mar, apr) = date(2026, 1, 1), month_range(
        date(2026, 1, 1), 4
    )

    def create_forecast_df(*rows):
        return create_df(
            spark, rows, "loc_num string, month date, age int, days int"
        ).selectExpr(
            "*",
            f"date '{forecast_date}' as date_forecast",
            *(
                f"1d as {name}"
                for name in ("inflation_factor", "reinvestment_factor", "gocf")
            ),
            *(f"'STD' as {name}" for name in ("concept_code", "location_type_code")),
            "0.2d as age_years",
            "'<1' as age_group",
        )

    shared_rows = [
        (None, jan, 2, 26),
        ("a", mar, 3, 26),
        ("b", jan, 2, 26),
        ("b", feb, 3, 26),
    ]
    old_df = create_forecast_df(
        *shared_rows, *[("a", jan, 1, 26)] * 2, ("a", feb, 2, 24), ("c", jan, 2, 26)
    )
    new_df = create_forecast_df(
        ("a", apr, 4, 26), *shared_rows, ("b", feb, 9, 26), ("a", feb, 2, None)
    )
    counts_df = reconcile.reconcile(
        old_df.coalesce(1), new_df.coalesce(2), output
    ).written
    assert {row[2:5] for row in counts_df.collect()} == {(5, 4, 2)}
    assert sorted(
        output.read(reconcile.DIFFERING_VALUES).drop("date_forecast").collect()
    ) == [
        ("a", feb, "days", "24", None, None),
        ("b", feb, "age", "3", "9", 6),
    ]
    row_key_pattern = ", ".join(rf"{name}#\d+" for name in FORECAST_KEY)
    assert not any(
        re.search(rf"hashpartitioning\({row_key_pattern}", plan)
        for plan in written_plans
    )


def test_write_tasks_sort_at_most_two_million_rows(spark):
    for row_count in (10**7, 10**8, 10**9):
        assert (
            row_count / execution.estimate_write_task_count(spark, row_count)
            <= 2_000_000
        )


def test_intake_limits_rows_per_file(tidy, monkeypatch):
    monkeypatch.setattr(execution, "MAX_ROWS_PER_PIECE", 100)
    staged_df = Intake.read(tidy, [HISTORY_RULES]).sifted[HISTORY_RULES]
    assert (staged_df.count(), len(staged_df.inputFiles())) == (688, 7)


@pytest.mark.parametrize("name", ["history.csv", "history.Json"])
def test_compressed_text_files_round_trip(spark, tidy, tmp_path, name):
    raw_df = tidy.read(HISTORY_RULES.table)
    save_file(raw_df, str(tmp_path), name, compress=True)
    assert {file.suffix for file in (tmp_path / name).glob("part-*")} == {".gz"}
    assert_same_rows(load_file(spark, str(tmp_path), name, raw_df.schema), raw_df)


def test_control_totals_avoid_shuffle_by_month_and_location(spark, plan_of):
    months = [
        None,
        date(1, 1, 1),
        date(9999, 12, 1),
        *month_range(date(2010, 1, 1), 130),
    ]
    loaded_at = datetime(2026, 1, 1)
    rows = [
        (location, str(month), 2, None, 1.5, loaded_at)
        for n, month in enumerate(months)
        for location in [None, "1", "01", "2"][: n % 4 + 1]
    ]
    totals_df = compute_monthly_control_totals(
        create_raw_df(spark, HISTORY_RULES.table, rows)
    )
    assert not re.search(r"hashpartitioning\(month#\d+, loc_num", plan_of(totals_df))
    assert {row[0]: row[1:] for row in totals_df.collect()} == {
        month: (n % 4 + 1, [0, 1, 1, 2][n % 4], 2 * (n % 4 + 1), 1.5, loaded_at)
        for n, month in enumerate(months)
    }


def test_request_forecaster_does_not_sort_history_before_shuffle(tidy, written_plans):
    RequestForecaster(tidy, DEFAULT_CONFIG)
    assert_no_sort_before_shuffle(written_plans)


def test_large_forecast_write_has_bounded_task_size(spark, tidy, plan_of):
    plan = build_forecast_plan(spark, tidy.uri, DEFAULT_CONFIG)
    plan.extent = replace(plan.extent, max_forecast_rows=10**9)
    assert (
        get_first_exchange_partitions(plan_of(plan.months_by_date(plan.prepared)))
        >= 500
    )


def test_history_is_deduplicated_and_partitioned_in_one_shuffle(
    tidy, output, written_plans
):
    history.store_history(tidy, output)
    assert_no_sort_before_shuffle(written_plans)
    files = Path(output.root.path(history.HISTORY_TABLE)).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_hot_key_is_preaggregated_before_range_shuffle(
    spark, output, tmp_path, written_plans
):
    hot_key_rows = [
        (
            "1",
            "2026-01-01",
            n % 27,
            None,
            1.5,
            datetime(2026, 3, 1) + timedelta(seconds=n // 3),
        )
        for n in range(3 * execution.HOT_KEY_ROWS)
    ]
    folder = write_tables(
        tmp_path / "hot",
        sales_monthly=make_clean_tables()["sales_monthly"] + hot_key_rows,
    )
    stored_df = history.store_history(InputFolder(spark, folder), output).written
    assert_same_rows(
        stored_df.select(*HISTORY_RULES.readers), expected("conform_history", folder)
    )
    assert any(
        "partial_max" in plan.partition("rangepartitioning")[2]
        for plan in written_plans
    )


def test_forecast_write_with_price_calendar_has_bounded_task_size(spark, tidy, plan_of):
    price_changes = [("00001", date(2026, 10, 1), 0.1)]
    calendar_df = create_df(
        spark, price_changes, "loc_num string, effective date, inc double"
    )
    plan = ForecastPlan(
        replace(read_inputs(tidy), price_calendar=calendar_df), DEFAULT_CONFIG
    )
    prepared_df = plan.prepared
    plan.extent = replace(plan.extent, max_forecast_rows=10**9)
    assert (
        get_first_exchange_partitions(
            plan_of(build_forecast_write("forecast", plan, prepared_df).rows)
        )
        >= 500
    )


def test_point_in_time_versions_use_one_shuffle(tidy, plan_of):
    versions_df = hindsight._build_history_versions(
        usable(tidy, PRICED_HISTORY_RULES), [date(2026, 9, 20)]
    )
    assert_no_sort_before_shuffle([plan_of(versions_df)])


def test_large_batch_is_merged_in_one_shuffle(tidy, output, plan_of, monkeypatch):
    history.store_history(tidy, output)
    updates_df = usable(tidy, HISTORY_RULES).withColumn(
        "days", 25 + F.col("loc_num").cast("int")
    )
    merged_df = history.build_history_merge_write(updates_df, output, "year").rows
    assert_no_sort_before_shuffle([plan_of(merged_df)])
    assert (
        merged_df.filter("change_kind = 'updated' and replaced.days = 26").count()
        == 344
    )

    monkeypatch.setattr(execution, "HOT_KEY_ROWS", 100)
    hot_key_merged_df = history.build_history_merge_write(
        updates_df, output, "year"
    ).rows
    assert sorted(hot_key_merged_df.collect()) == sorted(merged_df.collect())


def test_load_tables_does_not_sort_history_before_shuffle(
    spark, tidy, output, written_plans
):
    catalog.load_tables(tidy, output, "growth")
    assert_no_sort_before_shuffle(written_plans)
    assert spark.table("growth.sales_monthly").count() == 688


def test_prepare_inputs_does_not_sort_history_before_shuffle(
    tidy, output, written_plans
):
    assert prepare.prepare_inputs(tidy, output, DEFAULT_CONFIG).written.count() == 688
    assert_no_sort_before_shuffle(written_plans)


def test_calendar_dedup_partitions_scale_with_row_count(settling_for):
    pre_dedup_plan = settling_for("year_ref")
    assert "Exchange" in pre_dedup_plan
    assert (
        get_first_exchange_partitions(pre_dedup_plan) >= 688 / execution.MAX_SORTED_ROWS
    )


def test_day_caps_are_shuffled_by_location_without_prices(settling_for):
    pre_dedup_plan = settling_for("own_year")
    assert re.search(r"Exchange hashpartitioning\(loc_num#\d+, \d+\)", pre_dedup_plan)
    assert "inflation_factor_ending" not in pre_dedup_plan


def test_price_level_dedup_partitions_scale_with_row_count(settling_for):
    pre_dedup_plan = settling_for("own_anchor")
    assert (
        "Exchange" in pre_dedup_plan
        and "unix_date(month" in pre_dedup_plan.partition("Exchange")[2]
    )
    assert (
        get_first_exchange_partitions(pre_dedup_plan) >= 688 / execution.MAX_SORTED_ROWS
    )
