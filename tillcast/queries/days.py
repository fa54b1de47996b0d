"""Queries for each step in deriving a request's selling days from the calendar."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig
from tillcast.operators import closures, days, horizon
from tillcast.operators.age import with_age
from tillcast.operators.conform import (
    DAYS_HISTORY_RULES,
    FORECAST_KEY,
    PROJECT_RULES,
    REQUEST_RULES,
)
from tillcast.plans.forecast import build_forecast_plan
from tillcast.plans.inputs import ForecastPart, conformed, read_calendar, read_requests
from tillcast.queries import DEFAULT_CONFIG
from tillcast.sources.inputs import InputFolder


def day_details(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the calendar analogue table, with typical selling days per calendar pattern."""
    return read_calendar(InputFolder(spark, folder), config)


def location_enrich(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each request's first month, known opening and closing months, and day deductions."""
    requests = conformed(InputFolder(spark, folder), REQUEST_RULES)
    return horizon.enrich_requests(requests, config).select(horizon.ENRICHED_COLUMNS)


def forecast_horizon(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per request and future month in which the location is open."""
    months = horizon.horizon_months(read_requests(InputFolder(spark, folder), config))
    return months.select(
        *FORECAST_KEY, "months_out", "location_type_code", "price_group"
    )


def age_bins(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each location's age and age group for every month of its horizon."""
    months = horizon.horizon_months(read_requests(InputFolder(spark, folder), config))
    return with_age(months).select(*FORECAST_KEY, "age", "age_years", "age_group")


def horizon_days(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the analogue selling days for each request month that has a calendar analogue."""
    inputs = InputFolder(spark, folder)
    months = horizon.build_horizon_days(
        read_requests(inputs, config), read_calendar(inputs, config)
    )
    return months.select(*FORECAST_KEY, "year_ref", "days_max")


def last_12_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 12 history months for each location that has at least 12."""
    return days.get_last_12_months(
        conformed(InputFolder(spark, folder), DAYS_HISTORY_RULES)
    )


def ocl_cap(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return analogue days, capping OCL locations at their latest year's actual selling days."""
    months = build_forecast_plan(spark, folder, config, ForecastPart.CAPS).months()
    return months.select(*FORECAST_KEY, "days_max", "own_days", "capped_days")


def selling_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw project's duration in selling days, calendar days and calendar months."""
    raw_projects = InputFolder(spark, folder).read(PROJECT_RULES.table)
    return closures.with_project_durations(PROJECT_RULES.typed(raw_projects))


def project_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per project and calendar month that it overlaps."""
    return closures.project_months(conformed(InputFolder(spark, folder), PROJECT_RULES))


def days_lost(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the selling days lost to projects per location and month."""
    inputs = InputFolder(spark, folder)
    return closures.days_lost(
        conformed(inputs, PROJECT_RULES), read_calendar(inputs, config)
    )


def net_days(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute selling days per request after caps, projects and partial opening/closing months."""
    months = build_forecast_plan(spark, folder, config, ForecastPart.DAYS).months()
    return months.select(
        *FORECAST_KEY,
        "capped_days",
        "project_cut",
        "opening_cut",
        "closing_cut",
        "days"
    )
