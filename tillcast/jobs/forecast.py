"""Main job that computes and writes a forecast from raw input files or a stored history."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig, Scope
from tillcast.functions.values import location_key
from tillcast.jobs.history import DAY_DETAILS, HISTORY_TABLE
from tillcast.jobs.intake import PLAN_INPUTS, Intake, open_inputs, get_plan_inputs
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.conform import (
    PRICE_CALENDAR_RULES,
    PRICED_HISTORY_RULES,
    PROJECT_RULES,
    REQUEST_RULES,
)
from tillcast.operators.guards import find_rule_violations
from tillcast.plans.forecast import ForecastPlan
from tillcast.plans.hindsight import build_point_in_time_inputs
from tillcast.sources.inputs import RawInputs
from tillcast.sources.outputs import OutputFolder, Write
from tillcast.sources.schemas import PRICE_CALENDAR_SCHEMA, conform_to_schema

BACKTEST_AS_KNOWN = "backtest_as_known"


def run_forecast(
    inputs: RawInputs,
    output: OutputFolder,
    config: ForecastConfig,
    strict: bool = False,
    *,
    store: OutputFolder | None = None,
    locations: Collection[str] | None = None,
    price_calendar: DataFrame | None = None,
) -> JobResult:
    """Write the forecast to a table named after its scope, partitioned by forecast date.

    Invalid input rows are written to ``<scope>_quarantine``, and rows that violate a blocking rule
    to ``<scope>_violations``. A ``strict`` run with violations is marked as refused: it writes
    only those two tables and leaves any existing forecast unchanged.

    Args:
        store: Folder containing the stored history and its calendar. If set, the raw history is
            not read and the calendar keeps its original as-of date.
        locations: Forecast as if the input contained only these locations' requests.
        price_calendar: Raw rows of ``loc_num``, ``effective`` and ``inc``, any number per location,
            used instead of ``price_changes``. Adds a ``price_multiplier`` column to the forecast.
    """
    input_rules = get_plan_inputs(inputs) if price_calendar is None else PLAN_INPUTS
    marked = open_inputs(
        inputs, [*input_rules, *([PRICED_HISTORY_RULES] if store is None else [])]
    )
    if price_calendar is not None:
        marked[PRICE_CALENDAR_RULES] = conform_to_schema(
            price_calendar, PRICE_CALENDAR_SCHEMA, "price_calendar"
        )
    location_keys = (
        None
        if locations is None
        else [location_key(F.lit(location)) for location in locations]
    )
    if location_keys is not None:
        marked[REQUEST_RULES] = marked[REQUEST_RULES].filter(
            location_key("loc_num").isin(location_keys)
        )

    intake = Intake(marked)
    if store is None:
        conformed = intake.forecast_inputs()
    else:
        history = store.read(HISTORY_TABLE)
        history = (
            history
            if location_keys is None
            else history.filter(F.col("loc_num").isin(location_keys))
        )
        conformed = replace(
            intake.forecast_inputs(history), calendar=store.read(DAY_DETAILS)
        )
    return _publish_forecast(
        str(config.scope), ForecastPlan(conformed, config), intake, output, strict
    )


def run_backtest_as_known(
    inputs: RawInputs, output: OutputFolder, config: ForecastConfig
) -> JobResult:
    """Write a point-in-time backtest for each forecast date, using history loaded before it.

    A date's rows are unaffected by later loads or other dates' requests. Projects, factors and
    price changes have no load timestamp and are used unfiltered. Quarantine and violations tables
    are written as in :func:`run_forecast`.
    """
    config = get_archive_config(config)
    intake = Intake.read(inputs, [PRICED_HISTORY_RULES, *get_plan_inputs(inputs)])
    plan = ForecastPlan(
        build_point_in_time_inputs(intake.forecast_inputs(), config), config
    )
    return _publish_forecast(BACKTEST_AS_KNOWN, plan, intake, output, strict=False)


def get_archive_config(config: ForecastConfig) -> ForecastConfig:
    """Return a backtest config that isolates each forecast date from other dates' requests."""
    return replace(config, scope=Scope.BACKTEST, pool_dates=False)


def build_forecast_write(
    table: str, plan: ForecastPlan, prepared: DataFrame | None = None
) -> Write:
    """Build the write for a plan's forecast, optionally limited to the ``prepared`` requests."""
    months = plan.months_by_date(plan.checkpointed if prepared is None else prepared)
    return Write(table, months.select(plan.columns), ["date_forecast"], clustered=True)


def _publish_forecast(
    table: str, plan: ForecastPlan, intake: Intake, output: OutputFolder, strict: bool
) -> JobResult:
    quarantine_write = Write(f"{table}_quarantine", intake.quarantine())

    def build_violations_write(forecast: DataFrame) -> Write:
        violations = find_rule_violations(
            intake.sifted[REQUEST_RULES], intake.sifted[PROJECT_RULES], forecast
        )
        return Write(f"{table}_violations", violations.hint("rebalance"))

    with output.update() as update:
        if strict:
            update.write(
                build_violations_write(plan.expand(plan.checkpointed)), quarantine_write
            )
            if not update.written(f"{table}_violations").isEmpty():
                return JobResult(intake.accounts(), refused=True)
            update.write(build_forecast_write(table, plan))
        else:
            update.write(build_forecast_write(table, plan), quarantine_write)
            update.write(build_violations_write(update.written(table)))
    return JobResult(intake.accounts(), output.read(table))
