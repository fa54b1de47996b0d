"""Job run logging and anomaly detection."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.rows import create_single_row
from tillcast.sources.outputs import OutputFolder, Write

RUN_LOG = "run_log"

_logger = logging.getLogger(__name__)

_LOG_COLUMNS = {
    "run_id": "string",
    "job": "string",
    "started_at": "timestamp_ntz",
    "seconds": "double",
    "outcome": "string",
    "rows_read": "bigint",
    "rows_rejected": "bigint",
    "rows_written": "bigint",
    "error": "string",
}


@dataclass(frozen=True)
class JobResult:
    """Result of a job run. The DataFrames are lazy and cost nothing unless the run is logged.

    Attributes:
        accounts: Row counts whose ``rows_read`` and ``rows_rejected`` sum to the job's totals.
        written: Rows written to the job's main output.
        refused: Whether the job declined to publish that output.
    """

    accounts: DataFrame | None = None
    written: DataFrame | None = None
    refused: bool = False


def run_logged(
    output: OutputFolder, job_name: str, run_job: Callable[[], JobResult]
) -> JobResult:
    """Run a job and record it in the output folder's run log, even on failure. Times are in UTC."""
    entry = {
        "run_id": uuid.uuid4().hex,
        "job": job_name,
        "started_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
    }
    start_time = time.monotonic()
    try:
        result = run_job()
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}"
        entry.update(
            seconds=_seconds_since(start_time), outcome="failed", error=error_message
        )
        _append_log_entry(output, entry)
        raise
    entry.update(
        seconds=_seconds_since(start_time),
        outcome="refused" if result.refused else "succeeded",
        rows_written=0 if result.written is None else result.written.count(),
    )
    if result.accounts is not None:
        totals = (F.sum(name).alias(name) for name in ("rows_read", "rows_rejected"))
        entry.update(result.accounts.agg(*totals).first().asDict())
    _append_log_entry(output, entry)
    return result


def flag_unusual_runs(
    run_log: DataFrame,
    lookback_runs: int = 10,
    deviation_factor: float = 3,
    max_rejection_rate: float = 0.1,
) -> DataFrame:
    """Add comma-separated ``flags`` and a boolean ``unusual`` column to the run log.

    A run is flagged if it didn't succeed, exceeded ``max_rejection_rate``, ran slowly, or wrote
    unusually many or few rows. Duration and row count are compared, using ``deviation_factor``,
    with the median of the successful runs among the job's previous ``lookback_runs``.
    """
    lookback_window = (
        Window.partitionBy("job").orderBy("started_at").rowsBetween(-lookback_runs, -1)
    )
    succeeded = F.col("outcome") == "succeeded"

    def rolling_median(name: str) -> Column:
        return F.percentile(F.when(succeeded, F.col(name)), 0.5).over(lookback_window)

    rows_written = F.when(succeeded, F.col("rows_written"))
    flags = F.concat_ws(
        ",",
        F.when(~succeeded, F.col("outcome")),
        F.when(
            F.col("rows_rejected") > max_rejection_rate * F.col("rows_read"),
            "many_rejects",
        ),
        F.when(F.col("seconds") > deviation_factor * rolling_median("seconds"), "slow"),
        F.when(
            rows_written > deviation_factor * rolling_median("rows_written"),
            "many_rows",
        ),
        F.when(
            rows_written * deviation_factor < rolling_median("rows_written"), "few_rows"
        ),
    )
    return run_log.withColumn("flags", flags).withColumn(
        "unusual", F.col("flags") != ""
    )


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)


def _append_log_entry(output: OutputFolder, entry: dict) -> None:
    _logger.info(" ".join(f"{name}={value}" for name, value in entry.items()))
    values = {
        name: F.lit(entry.get(name)).cast(data_type)
        for name, data_type in _LOG_COLUMNS.items()
    }
    with output.update() as update:
        update.write(Write.append(RUN_LOG, create_single_row(output.spark, **values)))
