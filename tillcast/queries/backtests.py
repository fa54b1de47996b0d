"""Accuracy queries for past forecasts and their planning inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig
from tillcast.jobs.forecast import get_archive_config
from tillcast.operators.conform import (
    DAYS_HISTORY_RULES,
    HISTORY_RULES,
    PROJECT_RULES,
    REQUEST_RULES,
)
from tillcast.operators.versions import compare_point_in_time_anchors
from tillcast.plans.forecast import build_forecast_plan
from tillcast.plans.inputs import ForecastPart, conformed, read_actuals
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports import accuracy, projects
from tillcast.sources.inputs import InputFolder


def backtest_days_accuracy(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare forecast and actual selling days by location type and lead time."""
    return accuracy.summarize_days_accuracy(
        accuracy.compute_day_errors(
            build_forecast_plan(spark, folder, config, ForecastPart.DAYS)
        )
    )


def backtest_inflation_accuracy(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare backtested and actual price levels by forecast date and lead time."""
    plan = build_forecast_plan(
        spark, folder, get_archive_config(config), ForecastPart.PRICES
    )
    return accuracy.compute_inflation_accuracy(plan)


def backtest_worst_locations(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the 20 locations with the largest selling-day errors for each forecast date."""
    errors = accuracy.compute_day_errors(
        build_forecast_plan(spark, folder, config, ForecastPart.DAYS)
    )
    return accuracy.find_worst_locations(errors)


def anchor_as_known(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each request's anchor with the price level loaded as of its forecast date."""
    inputs = InputFolder(spark, folder)
    return compare_point_in_time_anchors(
        conformed(inputs, REQUEST_RULES), inputs.read(HISTORY_RULES.table), config
    )


def analogue_accuracy(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the calendar analogue's error for each reported month, without look-ahead bias."""
    actuals = read_actuals(InputFolder(spark, folder), config, DAYS_HISTORY_RULES)
    return accuracy.compute_analogue_accuracy(actuals)


def opening_slippage(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare planned and actual opening dates by planning lead time."""
    inputs = InputFolder(spark, folder)
    return accuracy.compute_opening_slippage(
        conformed(inputs, REQUEST_RULES),
        read_actuals(inputs, config, HISTORY_RULES),
        config,
    )


def project_overruns(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the full months that locations stayed closed after projects, by planned duration."""
    inputs = InputFolder(spark, folder)
    return projects.compute_project_overruns(
        conformed(inputs, PROJECT_RULES),
        read_actuals(inputs, config, DAYS_HISTORY_RULES),
    )
