"""Backfill the backtest archive, treating each forecast date as an independent run."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.jobs.forecast import get_archive_config, build_forecast_write
from tillcast.jobs.monitoring import JobResult
from tillcast.plans.forecast import ForecastPlan
from tillcast.plans.inputs import Inputs
from tillcast.sources.outputs import OutputFolder, collect_partition_values

ARCHIVE_TABLE = "backtest_archive"


def get_completed_dates(output: OutputFolder) -> set[date]:
    return set(map(date.fromisoformat, output.progress().get(ARCHIVE_TABLE, [])))


def backfill(
    inputs: Inputs,
    output: OutputFolder,
    config: ForecastConfig,
    before: date = date.max,
    redo: Collection[date] = (),
    dates_per_batch: int = 100,
) -> JobResult:
    """Archive pending forecast dates earlier than ``before`` and reprocess those in ``redo``.

    Dates are batched so that one Spark job computes many of them. Each batch commits its
    partitions together with its progress record, so a restart resumes at the interrupted batch.
    """
    output.finish_switch()
    completed = get_completed_dates(output)
    requested = collect_partition_values(inputs.requests, "date_forecast")
    pending = sorted(
        {day for day in requested if day < before and day not in completed} | set(redo)
    )
    if not pending and output.has(ARCHIVE_TABLE):
        return JobResult()

    requests = inputs.requests.filter(F.col("date_forecast").isin(pending))
    plan = ForecastPlan(replace(inputs, requests=requests), get_archive_config(config))
    # Run at least one batch so the table is created even when no dates are pending.
    for offset in range(0, len(pending) or 1, dates_per_batch):
        batch_dates = pending[offset : offset + dates_per_batch]
        prepared = plan.checkpointed.filter(F.col("date_forecast").isin(batch_dates))
        write = build_forecast_write(ARCHIVE_TABLE, plan, prepared)
        completed.update(batch_dates)
        with output.update() as update:
            update.write(replace(write, replacing=batch_dates))
            update.progress[ARCHIVE_TABLE] = sorted(
                day.isoformat() for day in completed
            )
    return JobResult(
        written=output.read(ARCHIVE_TABLE).filter(F.col("date_forecast").isin(pending))
    )
