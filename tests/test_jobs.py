"""Tests for batch job outputs, failure recovery and idempotent reruns."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    expected,
    get_partition_paths,
    list_data_files,
)
from tests.tables import (
    create_df,
    make_dirty_tables,
    create_raw_df,
    make_clean_tables,
    write_tables,
)
from tillcast.cli import main
from tillcast.jobs import backfill, current, deliveries, history, monitoring, summary
from tillcast.jobs.catalog import load_tables
from tillcast.jobs.prepare import summarize_prepared_datasets
from tillcast.operators.conform import HISTORY_RULES
from tillcast.plans.forecast import build_forecast_plan
from tillcast.queries import DEFAULT_CONFIG, jobs
from tillcast.queries.definitions import get_definition_sql
from tillcast.sources.inputs import InputFolder
from tillcast.sources.outputs import Update

AS_OF = ["--as-of", "2026-10-10"]


@contextmanager
def stopped_before_publishing(after_updates: int = 0):
    """Publish `after_updates` updates, then interrupt the next between its write and publish."""
    original_publish, published = Update.publish, []

    def publish_or_raise(update):
        if len(published) == after_updates:
            raise InterruptedError
        published.append(original_publish(update))

    with mock.patch.object(Update, "publish", publish_or_raise), pytest.raises(
        InterruptedError
    ):
        yield


@pytest.fixture
def inputs(spark, messy_folder) -> InputFolder:
    return InputFolder(spark, messy_folder)


@pytest.fixture(scope="module")
def csv_folder(messy_folder, tmp_path_factory) -> str:
    """Write the dirty inputs as CSV with PyArrow to simulate an external producer."""
    folder = tmp_path_factory.mktemp("csv")
    for table in make_dirty_tables(seed=1):
        arrow_table = pq.read_table(f"{messy_folder}/{table}.parquet")
        pyarrow.csv.write_csv(arrow_table, folder / f"{table}.csv")
    return str(folder)


def test_strict_validation_failure_preserves_published_forecast(
    messy_folder, output, tmp_path
):
    clean_folder = write_tables(tmp_path / "tidy", **make_clean_tables())
    (tmp_path / "tidy" / "price_changes.parquet").unlink()
    assert (
        main(
            [
                "forecast",
                clean_folder,
                output.root.uri,
                "--strict",
                "--horizon",
                "7",
                *AS_OF,
            ]
        )
        == 0
    )
    assert main(["forecast", messy_folder, output.root.uri, "--strict", *AS_OF]) == 1
    assert (
        main(["forecast", clean_folder, output.root.uri, "--scope", "backtest", *AS_OF])
        == 0
    )

    assert output.read("forecast").count() == 2 * 7
    assert output.read("backtest").count() == 2 * 120
    assert not output.read("forecast_violations").isEmpty()
    log_df = (
        output.read(monitoring.RUN_LOG)
        .orderBy("started_at")
        .select("outcome", "rows_written")
    )
    assert log_df.collect() == [("succeeded", 14), ("refused", 0), ("succeeded", 240)]


def test_prepared_tables_include_all_columns(csv_folder, messy_folder, output):
    assert main(["prepare", csv_folder, output.root.uri, *AS_OF]) == 0

    query_by_table = {
        "prepared_requests": "location_enrich",
        "prepared_project_months": "project_months",
        "prepared_history": "date_enrich",
        "missing_open_dates": "guard_open_date",
    }
    for table, query_name in query_by_table.items():
        assert_same_rows(output.read(table), expected(query_name, messy_folder))
    schedule_df = summarize_prepared_datasets(output).filter("dataset = 'schedule'")
    totals_df = schedule_df.agg(
        F.sum("row_count"), F.sum("locations"), F.min("first_date")
    )
    assert totals_df.first() == (121, 0, date(2026, 10, 1))


def test_catalog_table_row_counts_reconcile_with_source(
    spark, csv_folder, messy_folder, output
):
    for _ in range(2):
        row_counts = load_tables(
            InputFolder(spark, csv_folder), output, "loaded"
        ).accounts.collect()

    raw_tables = make_dirty_tables(seed=1)
    for table, read, rejected, superseded, stored in row_counts:
        assert read == len(raw_tables[table]) == rejected + superseded + stored
        assert stored == spark.table(f"loaded.{table}").count()
        quarantine_df = spark.table("loaded.input_quarantine").filter(
            F.col("table_name") == table
        )
        assert rejected == quarantine_df.agg(F.sum("copies")).first()[0]
    history_df = spark.table("loaded.sales_monthly").drop("year")
    assert_same_rows(history_df, expected("conform_history", messy_folder))
    assert ("year=2024",) in spark.sql("SHOW PARTITIONS loaded.sales_monthly").collect()


def test_load_tables_does_not_replace_managed_table(spark, inputs, output):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.sales_monthly")
    with pytest.raises(ValueError, match=r"taken\.sales_monthly"):
        load_tables(inputs, output, "taken")
    assert spark.table("taken.sales_monthly").count() == 3


def test_deliveries_are_ingested_exactly_once(inputs, output):
    lines_df = inputs.read("delivery_lines")
    deliveries.ingest_deliveries(lines_df, output, arrived_before=date(2026, 11, 20))
    with stopped_before_publishing():
        deliveries.ingest_deliveries(lines_df, output)
    deliveries.ingest_deliveries(lines_df, output)
    assert deliveries.ingest_deliveries(lines_df, output).written.isEmpty()

    stored_df = output.read(deliveries.DELIVERED_HISTORY)
    assert_same_rows(stored_df, expected("loaded_lines", inputs.uri))
    rejected_sum = F.sum(F.expr("malformed_lines + keyless_lines + unsupported_lines"))
    rejected_count = output.read(deliveries.DELIVERIES).agg(rejected_sum).first()[0]
    assert output.read(deliveries.DELIVERY_QUARANTINE).count() == rejected_count


def test_upsert_handles_split_reordered_interrupted_and_replayed_batches(
    inputs, output
):
    history.store_history(inputs, output)
    initial_files = list_data_files(output, history.HISTORY_TABLE)
    lines_df = inputs.read("delivery_lines")
    history.upsert_history(lines_df.filter("line_id >= 90"), output)
    with stopped_before_publishing():
        history.upsert_history(lines_df, output)
    history.upsert_history(lines_df.filter("line_id < 90"), output)
    history.upsert_history(lines_df, output)

    merged_df = output.read(history.HISTORY_TABLE).select(
        *HISTORY_RULES.readers, "change_kind"
    )
    assert_same_rows(merged_df, expected("history_upsert", inputs.uri))
    assert get_partition_paths(
        initial_files ^ list_data_files(output, history.HISTORY_TABLE)
    ) == {"year=2026"}
    quarantine_df = output.read(history.MERGE_QUARANTINE)
    assert (
        0 < quarantine_df.count() == quarantine_df.select("line_id").distinct().count()
    )


def test_summary_recomputes_only_new_and_restated_months(spark, output):
    def run_summary(as_of, rows):
        raw_df = create_raw_df(
            spark, "sales_monthly", [(*row[:3], None, 1.0, row[3]) for row in rows]
        )
        summary.update_monthly_summary(
            raw_df, output, replace(DEFAULT_CONFIG, as_of=as_of)
        )

    first_as_of = date(2026, 3, 20)
    second_as_of = date(2026, 4, 20)
    initial_rows = [("1", f"2026-0{n}-01", 20, datetime(2026, 3, 5)) for n in (1, 2, 3)]
    late_rows = [
        ("1", "2026-01-01", 25, datetime(2026, 3, 5, 0, 0, 0, 1)),
        (None, "2026-02-01", 25, datetime(2026, 4, 1)),
    ]
    run_summary(first_as_of, initial_rows)
    with stopped_before_publishing():
        run_summary(second_as_of, initial_rows + late_rows)
    run_summary(second_as_of, initial_rows + late_rows)
    run_summary(second_as_of + timedelta(days=1), initial_rows + late_rows)

    stored_df = output.read(summary.SUMMARY_TABLE).orderBy("month")
    totals = stored_df.select("total_days", "written_as_of").collect()
    assert totals == [(25, second_as_of), (20, first_as_of), (20, second_as_of)]


def test_summary_detects_late_rows_with_null_loaded_at(spark, output):
    for locations in ("1", "12"):
        rows = [(location, "2026-01-01", 20, None, 1.0, None) for location in locations]
        raw_df = create_raw_df(spark, "sales_monthly", rows)
        summary.update_monthly_summary(raw_df, output, DEFAULT_CONFIG)
    assert output.read(summary.SUMMARY_TABLE).select("total_days").collect() == [(40,)]


def test_stale_run_does_not_restore_closed_location(spark, output, tmp_path):
    requests = [
        ("1", "2025-09-20", "1990-01-01", "null", "STD", None),
        ("2", "2025-09-20", "1990-01-01", "null", "STD", None),
        ("1", "2026-09-20", "1990-01-01", "2026-01-31", "STD", None),
    ]
    folder = write_tables(
        tmp_path / "inputs", **make_clean_tables() | {"sales_days_future": requests}
    )
    plan = build_forecast_plan(spark, folder, DEFAULT_CONFIG)

    def publish(year):
        current.publish_current(
            plan, plan.requests.filter(F.year("date_forecast") == year), output
        )
        return dict(
            output.read(current.CURRENT_FORECAST).groupBy("loc_num").count().collect()
        )

    assert publish(2025) == {"00001": 120, "00002": 120}
    with stopped_before_publishing():
        publish(2026)
    assert publish(2026) == publish(2025) == {"00002": 120}


def test_failed_run_is_logged_with_error(output, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["ingest", str(tmp_path / "nowhere"), output.root.uri])
    [run] = monitoring.flag_unusual_runs(output.read(monitoring.RUN_LOG)).collect()
    assert (run.job, run.outcome, run.flags, run.unusual) == (
        "ingest",
        "failed",
        "failed",
        True,
    )
    assert "delivery_lines" in run.error


def test_anomaly_baseline_uses_successful_runs_of_same_job(spark):
    runs = [
        ("load", "succeeded", 10.0, 0, 100, ""),
        ("load", "failed", 1.0, None, None, "failed"),
        ("load", "failed", 1.0, None, None, "failed"),
        ("other", "succeeded", 900.0, 0, 1, ""),
        ("load", "succeeded", 20.0, 5, 120, ""),
        ("load", "succeeded", 90.0, 50, 10, "many_rejects,slow,few_rows"),
        ("load", "succeeded", 10.0, 0, 900, "many_rows"),
    ]
    log_df = create_df(
        spark,
        [(*run, 100, started_at) for started_at, run in enumerate(runs)],
        "job string, outcome string, seconds double, rows_rejected int, rows_written int, "
        "wanted string, rows_read int, started_at int",
    )
    assert (
        monitoring.flag_unusual_runs(log_df).filter("flags != wanted").collect() == []
    )
