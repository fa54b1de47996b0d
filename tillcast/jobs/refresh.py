"""Monthly refresh job: merge delivered history and update the stored forecast."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import stage
from tillcast.jobs.forecast import build_forecast_write
from tillcast.jobs.history import (
    HISTORY_TABLE,
    merge_deliveries,
    build_initial_history_write,
)
from tillcast.jobs.intake import Intake, get_plan_inputs
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.conform import HISTORY_RULES, REQUEST_KEY
from tillcast.operators.runs import pack_runs
from tillcast.plans.forecast import FORECAST_COLUMNS, ForecastPlan
from tillcast.sources.deliveries import parse_lines
from tillcast.sources.inputs import RawInputs
from tillcast.sources.outputs import OutputFolder, Write

ROLLING_FORECAST = "rolling_forecast"
ROLLING_QUARANTINE = "rolling_forecast_quarantine"

# Maps each previous-value column to the forecast column it is copied from.
_PREVIOUS_COLUMNS = {
    "previous_days": "days",
    "previous_inflation_factor": "inflation_factor",
}


def start_cycle(
    inputs: RawInputs, output: OutputFolder, config: ForecastConfig
) -> JobResult:
    """Write the initial history and forecast tables that :func:`refresh_forecast` updates."""
    intake = Intake.read(inputs, [HISTORY_RULES, *get_plan_inputs(inputs)])
    with output.update() as update:
        update.write(
            build_initial_history_write(intake.usable(HISTORY_RULES)),
            Write(ROLLING_QUARANTINE, intake.quarantine()),
        )
        plan = ForecastPlan(
            intake.forecast_inputs(update.written(HISTORY_TABLE)), config
        )
        write = build_forecast_write(ROLLING_FORECAST, plan)
        null_columns = {
            previous: F.lit(None).cast(write.rows.schema[name].dataType)
            for previous, name in _PREVIOUS_COLUMNS.items()
        }
        update.write(replace(write, rows=write.rows.withColumns(null_columns)))
        update.progress[ROLLING_FORECAST] = {
            "as_of": config.as_of.isoformat(),
            "refreshed": False,
        }
    return JobResult(intake.accounts(), output.read(ROLLING_FORECAST))


def refresh_forecast(
    inputs: RawInputs, output: OutputFolder, config: ForecastConfig
) -> JobResult:
    """Merge the input delivery lines into the history and reforecast for a later as-of date.

    The forecast is fully recomputed because analogues and imputed anchors make locations depend on
    each other. Each row includes its values from before this as-of date, which a rerun for the same
    date preserves. History and forecast are published together.
    """
    intake = Intake.read(inputs, get_plan_inputs(inputs))
    lines = stage(parse_lines(inputs.read("delivery_lines")))
    state = {"as_of": config.as_of.isoformat(), "refreshed": True}
    with output.update() as update:
        stored = output.read(ROLLING_FORECAST)
        if update.progress[ROLLING_FORECAST] != state:
            stored = stored.withColumns(
                {previous: F.col(name) for previous, name in _PREVIOUS_COLUMNS.items()}
            )
        updated_years = merge_deliveries(lines, output, update)
        unchanged_history = output.read(HISTORY_TABLE).filter(
            ~F.col("year").isin(updated_years)
        )
        history = unchanged_history.unionByName(update.written(HISTORY_TABLE))
        plan = ForecastPlan(intake.forecast_inputs(history), config)
        update.write(
            Write(
                ROLLING_FORECAST,
                _forecast_with_previous_values(plan, stored),
                ["date_forecast"],
                clustered=True,
            ),
            Write(ROLLING_QUARANTINE, intake.quarantine()),
        )
        update.progress[ROLLING_FORECAST] = state
    return JobResult(intake.accounts(), output.read(ROLLING_FORECAST))


def _forecast_with_previous_values(plan: ForecastPlan, stored: DataFrame) -> DataFrame:
    """Build the forecast, attaching the previous values to each request before expanding it.

    A single shuffle both combines requests with their previous values and partitions them for the
    write. The stored months are packed into arrays per request before that shuffle.
    """
    non_key_columns = [
        name for name in plan.checkpointed.columns if name not in REQUEST_KEY
    ]
    requests = plan.checkpointed.select(
        *REQUEST_KEY, F.struct(*non_key_columns).alias("request")
    )
    runs = pack_runs(
        stored.select(*REQUEST_KEY, "month", *_PREVIOUS_COLUMNS), REQUEST_KEY
    )
    previous_values = runs.select(
        *REQUEST_KEY, F.struct("month", *_PREVIOUS_COLUMNS).alias("run")
    )
    enriched_requests = (
        plan.by_date(requests.unionByName(previous_values, allowMissingColumns=True))
        .groupBy("date_forecast", "loc_num")
        .agg(
            F.first("request", ignorenulls=True).alias("request"),
            F.collect_list("run").alias("runs"),
        )
        .select(
            *REQUEST_KEY,
            "request.*",
            F.flatten("runs.month").alias("previous_months"),
            *(F.flatten(f"runs.{name}").alias(name) for name in _PREVIOUS_COLUMNS),
        )
    )
    return (
        plan.expand(enriched_requests)
        .withColumn(
            "place", F.array_position("previous_months", F.col("month")).cast("int") - 1
        )
        .select(
            *FORECAST_COLUMNS,
            *(F.get(name, "place").alias(name) for name in _PREVIOUS_COLUMNS),
        )
    )
