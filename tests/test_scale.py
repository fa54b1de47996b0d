"""Tests for query plan scalability: shuffle placement, broadcasts and hot key handling."""

import re
import statistics
import time
from datetime import datetime, timedelta
from random import Random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, expected
from tests.tables import create_df, make_dirty_tables, write_tables
from tillcast import execution
from tillcast.operators import medians
from tillcast.operators.versions import history_versions
from tillcast.queries import backtests, days, inputs, planning, prices, quality
from tillcast.sources.inputs import InputFolder


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [planning.forecast, planning.forecast_long_horizon])
def test_forecast_months_are_neither_shuffled_nor_sorted(
    spark, messy_folder, plan_of, query
):
    plan = plan_of(query(spark, messy_folder))
    post_explode_plan, _ = plan.split("Generate explode", 1)
    assert not re.search("Exchange|Sort|Window", post_explode_plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_forecast_triggers_fewer_than_forty_spark_jobs(spark, sample_folder):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counted")
    try:
        planning.forecast(spark, sample_folder).write.format("noop").mode(
            "overwrite"
        ).save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("counted")) < 40


@pytest.mark.parametrize("query", [prices.inflation_impute, quality.guard_days])
def test_request_queries_explode_months_per_span_not_per_location(
    spark, messy_folder, plan_of, query
):
    explode_nodes = re.findall(
        r"Generate explode.*months_out.*", plan_of(query(spark, messy_folder))
    )
    assert explode_nodes and not any("loc_num" in node for node in explode_nodes)


def test_history_is_filtered_to_analogue_months_before_dedup(
    spark, messy_folder, plan_of
):
    plan = plan_of(days.day_details(spark, messy_folder))
    assert "LeftSemi" in plan.partition("partial_max(struct(loaded_at")[2]


def test_history_dedup_preaggregates_before_single_shuffle(
    spark, messy_folder, plan_of
):
    _, pre_shuffle_plan = plan_of(inputs.conform_history(spark, messy_folder)).split(
        "Exchange"
    )
    assert "partial_max" in pre_shuffle_plan


def test_columns_not_needed_for_dedup_are_pruned(spark, messy_folder, plan_of):
    assert "open_date" not in plan_of(inputs.known_actuals(spark, messy_folder))


def test_history_is_filtered_to_anchor_months_before_dedup(
    spark, messy_folder, plan_of
):
    _, pre_dedup_plan = plan_of(prices.inflation_anchor(spark, messy_folder)).split(
        "partial_max"
    )
    assert "LeftSemi" in pre_dedup_plan


def test_coverage_check_skips_history_dedup(spark, messy_folder, plan_of):
    assert "loaded_at" not in plan_of(quality.uncovered_months(spark, messy_folder))


def test_filters_do_not_reparse_month(spark, messy_folder, plan_of):
    assert plan_of(inputs.known_actuals(spark, messy_folder)).count("RLIKE") == 1


def test_worst_locations_applies_partial_limit_before_shuffle(
    spark, messy_folder, plan_of
):
    assert "20, Partial" in plan_of(
        backtests.backtest_worst_locations(spark, messy_folder)
    )


@pytest.mark.parametrize("slice_rows", [20, 400])
def test_hot_key_versions_are_merged_across_slices(spark, tmp_path, slice_rows):
    rng = Random(0)
    first_loaded_at = datetime(2026, 2, 3)
    runs = [[rng.choice([None, 26])] * rng.choice([1, 2, 45]) for _ in range(90)]
    day_counts = [day_count for run in runs for day_count in run]
    hot_key_rows = [
        (
            "1",
            "2026-01-01",
            day_count,
            None,
            1.5,
            first_loaded_at + timedelta(microseconds=n),
        )
        for n, day_count in enumerate(day_counts)
    ]
    folder = write_tables(
        tmp_path, sales_monthly=make_dirty_tables(2, 5)["sales_monthly"] + hot_key_rows
    )
    versions_df = history_versions(
        InputFolder(spark, folder).read("sales_monthly"), slice_rows
    )
    assert_same_rows(versions_df, expected("history_versions", folder))


def test_clamping_preserves_median_and_reduces_cardinality(spark):
    rng = Random(0)
    groups = {
        str(size): [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 10, 3_333, 3_334, 10_000, 120_000)
    }
    groups["two values"] = [1.0] * 20_000 + [3.0] * 20_000
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(spark, rows, "name string, value double").repartition(9)
    bounds_df = df.groupBy("name").agg(
        medians.approx_median_bounds("value").alias("bracket")
    )
    clamped_df = df.join(execution.materialize(bounds_df), "name").withColumn(
        "value", medians.clamp_to_median_bounds("value", "bracket")
    )
    results = medians.median_low_cardinality(
        clamped_df, ["name"], "value", "median", F.count("*")
    ).collect()
    assert {row[0]: row[1] for row in results} == {
        n: statistics.median(v) for n, v in groups.items()
    }
    assert max(row[2] for row in results) <= 120


def test_failed_parallel_step_cancels_concurrent_jobs(spark):
    outcomes = []

    def run_long_job():
        try:
            outcomes.append(spark.range(10**11).agg(F.max(F.xxhash64("id"))).collect())
        except Exception as error:
            outcomes.append(str(error))

    def fail_after_job_starts():
        while (
            not outcomes and not spark.sparkContext.statusTracker().getActiveJobsIds()
        ):
            time.sleep(0.05)
        raise FileNotFoundError

    with pytest.raises(FileNotFoundError):
        execution.run_in_parallel(spark, [run_long_job, fail_after_job_starts])
    assert "cancelled" in outcomes[0]


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        execution.create_temp_folder(mock_spark)


def test_temp_folder_is_created_under_configured_dir(spark, tmp_path):
    execution.create_temp_folder(spark)
    with mock.patch.object(spark.conf, "get", return_value=str(tmp_path)):
        assert execution.create_temp_folder(spark).uri.startswith(f"{tmp_path}/")
