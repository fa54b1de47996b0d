"""Dry runs of the jobs. Each writes to a scratch folder and returns the resulting table.

They preview a job's output without modifying published tables. Incremental jobs are run in
multiple batches, as they are in production.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import run_in_parallel
from tillcast.jobs import (
    backfill,
    current,
    deliveries,
    history,
    monitoring,
    refresh,
    summary,
)
from tillcast.jobs.forecast import run_backtest_as_known, run_forecast
from tillcast.jobs.reconcile import reconcile
from tillcast.operators.conform import HISTORY_RULES
from tillcast.operators.guards import count_violations
from tillcast.plans.forecast import build_forecast_plan
from tillcast.plans.inputs import read_inputs
from tillcast.queries import DEFAULT_CONFIG
from tillcast.sources.inputs import InputFolder
from tillcast.sources.outputs import OutputFolder

NEXT_AS_OF = date(2026, 12, 20)


def forecast_gate(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a strict run's violation count per blocking rule, and whether it was published."""
    output = OutputFolder.scratch(spark)
    run_forecast(InputFolder(spark, folder), output, config, strict=True)
    violation_counts = count_violations(output.read(f"{config.scope}_violations"))
    return violation_counts.withColumn("published", F.lit(output.has(config.scope)))


def forecast_from_store(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run a forecast that reads its history and calendar only from previously stored tables."""
    inputs = InputFolder(spark, folder)
    store = OutputFolder.scratch(spark)
    history.store_history(inputs, store)
    history.store_calendar(store, config)
    return run_forecast(
        inputs, OutputFolder.scratch(spark), config, store=store
    ).written


def forecast_as_known(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backtest each forecast date using only the history loaded before that date."""
    inputs = InputFolder(spark, folder)
    output = OutputFolder.scratch(spark)
    return run_backtest_as_known(inputs, output, config).written


def forecast_reconcile(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile archived backtests with point-in-time backtests to show look-ahead bias."""

    def build_archive() -> DataFrame:
        inputs = read_inputs(InputFolder(spark, folder))
        return backfill.backfill(inputs, OutputFolder.scratch(spark), config).written

    archive_df, point_in_time_df = run_in_parallel(
        spark, [build_archive, partial(forecast_as_known, spark, folder, config)]
    )
    return reconcile(archive_df, point_in_time_df, OutputFolder.scratch(spark)).written


def ingest_deliveries(
    spark: SparkSession, folder: str, first_run_date: date = date(2026, 11, 20)
) -> DataFrame:
    """Ingest deliveries in two batches, split at ``first_run_date``, and return the delivery log."""
    lines = InputFolder(spark, folder).read("delivery_lines")
    output = OutputFolder.scratch(spark)
    deliveries.ingest_deliveries(lines, output, arrived_before=first_run_date)
    deliveries.ingest_deliveries(lines, output)
    return output.read(deliveries.DELIVERIES)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert deliveries into the stored history and return it with each row's change type."""
    inputs = InputFolder(spark, folder)
    output = OutputFolder.scratch(spark)
    history.store_history(inputs, output)
    history.upsert_history(inputs.read("delivery_lines"), output)
    return output.read(history.HISTORY_TABLE).select(
        *HISTORY_RULES.readers, "change_kind"
    )


def history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the history versions for each location and month."""
    output = OutputFolder.scratch(spark)
    history.store_versions(InputFolder(spark, folder), output)
    return output.read(history.VERSIONS_TABLE)


def history_incremental(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    first_run_date: date = date(2026, 4, 20),
) -> DataFrame:
    """Return the monthly summary after incremental runs on ``first_run_date`` and the as-of date."""
    raw_history = InputFolder(spark, folder).read(HISTORY_RULES.table)
    output = OutputFolder.scratch(spark)
    summary.update_monthly_summary(
        raw_history, output, replace(config, as_of=first_run_date), first_run_date
    )
    summary.update_monthly_summary(raw_history, output, config)
    return output.read(summary.SUMMARY_TABLE).select(
        "month",
        "locations",
        "total_days",
        "median_days",
        "mean_factor",
        "written_as_of",
    )


def backtest_backfill(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    cutoff_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill forecast dates before ``cutoff_date``, then resume and return the backtest archive."""
    inputs = read_inputs(InputFolder(spark, folder))
    output = OutputFolder.scratch(spark)
    backfill.backfill(inputs, output, config, before=cutoff_date)
    backfill.backfill(inputs, output, config)
    return output.read(backfill.ARCHIVE_TABLE)


def forecast_refresh(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    next_as_of: date = NEXT_AS_OF,
) -> DataFrame:
    """Return the stored forecast after ingesting deliveries, alongside its previous values."""
    inputs = InputFolder(spark, folder)
    output = OutputFolder.scratch(spark)
    refresh.start_cycle(inputs, output, config)
    refresh.refresh_forecast(inputs, output, replace(config, as_of=next_as_of))
    return output.read(refresh.ROLLING_FORECAST)


def current_forecast_merge(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    cutoff_date: date = date(2026, 1, 1),
) -> DataFrame:
    """Return each location's latest forecast after publishing older, newer, then older runs again."""
    plan = build_forecast_plan(spark, folder, config)
    output = OutputFolder.scratch(spark)
    is_older = F.col("date_forecast") < cutoff_date
    for batch_filter in (is_older, ~is_older, is_older):
        current.publish_current(plan, plan.requests.filter(batch_filter), output)
    return output.read(current.CURRENT_FORECAST)


def run_monitoring(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    load_dates: Sequence[date] = (date(2026, 10, 20), date(2026, 11, 20)),
) -> DataFrame:
    """Run a strict forecast, ingest deliveries, and return the run log with unusual runs flagged.

    If the forecast fails validation, it is rerun without the blocking rules. Deliveries are
    ingested on each of ``load_dates`` and once more at the end.
    """
    inputs = InputFolder(spark, folder)
    output = OutputFolder.scratch(spark)
    forecast_job = partial(run_forecast, inputs, output, config)
    if monitoring.run_logged(
        output, "forecast", partial(forecast_job, strict=True)
    ).refused:
        monitoring.run_logged(output, "forecast", forecast_job)
    ingest_job = partial(
        deliveries.ingest_deliveries, inputs.read("delivery_lines"), output
    )
    for load_date in (*load_dates, None):
        monitoring.run_logged(
            output, "ingest", partial(ingest_job, arrived_before=load_date)
        )
    return monitoring.flag_unusual_runs(output.read(monitoring.RUN_LOG))
