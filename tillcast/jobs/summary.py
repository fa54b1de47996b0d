"""Incrementally maintain a monthly summary of the history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import materialize
from tillcast.functions.dates import to_timestamp_ntz, months_apart
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.calendar import known_actuals
from tillcast.operators.conform import PRICED_HISTORY_RULES
from tillcast.operators.rows import explode_range, create_single_row
from tillcast.reports.history import monthly_summary
from tillcast.sources.outputs import OutputFolder, Write

SUMMARY_TABLE = "monthly_summary"


def update_monthly_summary(
    raw_history: DataFrame,
    output: OutputFolder,
    config: ForecastConfig,
    loaded_before: date | None = None,
) -> JobResult:
    """Summarize the months that were newly reported or restated since the last run.

    The raw history is append-only, with increasing load times. Each run publishes its load-time
    watermark and last processed month together with its rows. Loads at or after ``loaded_before``
    are excluded.
    """
    read_until = loaded_before or _get_next_watermark(raw_history)
    snapshot = raw_history.filter(
        F.coalesce(F.col("loaded_at") < to_timestamp_ntz(read_until), F.lit(True))
    )
    loads = known_actuals(PRICED_HISTORY_RULES.usable(snapshot), config)
    with output.update() as update:
        checkpoint = update.progress.get(SUMMARY_TABLE)
        if checkpoint is not None:
            # Safe to broadcast: four-digit years allow at most 120,000 distinct months.
            stale_months = F.broadcast(
                _find_stale_months(snapshot, config, **checkpoint)
            )
            loads = loads.join(stale_months, "month", "left_semi")
        history = PRICED_HISTORY_RULES.winners(loads)
        summary = monthly_summary(history).withColumn(
            "written_as_of", F.lit(config.as_of)
        )
        summary = recomputed = materialize(summary)
        if checkpoint is not None:
            unchanged = output.read(SUMMARY_TABLE).join(
                recomputed, "month", "left_anti"
            )
            summary = known_actuals(unchanged, config).unionByName(recomputed)
        update.write(Write(SUMMARY_TABLE, summary))
        update.progress[SUMMARY_TABLE] = {
            "read_until": read_until.isoformat(),
            "last_month": config.last_known_month.isoformat(),
        }
    return JobResult(written=recomputed)


def _get_next_watermark(raw_history: DataFrame) -> datetime:
    max_loaded_at = raw_history.agg(F.max("loaded_at")).first()[0]
    return (max_loaded_at or datetime.min) + timedelta(microseconds=1)


def _find_stale_months(
    raw_history: DataFrame, config: ForecastConfig, read_until: str, last_month: str
) -> DataFrame:
    """Return the months with loads since the watermark, plus those reported since ``last_month``.

    The watermark filter skips older files. A row with a null load time could have arrived at any
    time, so its month is always recomputed.
    """
    loaded_at = F.col("loaded_at")
    is_new_load = loaded_at.isNull() | (
        loaded_at >= to_timestamp_ntz(datetime.fromisoformat(read_until))
    )
    restated_months = PRICED_HISTORY_RULES.usable(
        raw_history.filter(is_new_load)
    ).select("month")
    last_processed = F.lit(date.fromisoformat(last_month))
    last_known = F.lit(config.last_known_month)
    offsets = explode_range(
        create_single_row(raw_history.sparkSession),
        "step",
        1,
        months_apart(last_processed, last_known),
    )
    return restated_months.union(
        offsets.select(F.add_months(last_processed, "step"))
    ).distinct()
