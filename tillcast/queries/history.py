"""Queries for the completeness and timeliness of the history."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig
from tillcast.operators.calendar import known_actuals
from tillcast.operators.conform import DAYS_HISTORY_RULES, HISTORY_RULES
from tillcast.plans.inputs import read_actuals, usable
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports import history
from tillcast.sources.inputs import InputFolder


def history_gaps(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find ranges of consecutive months missing from each location's reported history."""
    return history.find_history_gaps(
        known_actuals(usable(InputFolder(spark, folder), HISTORY_RULES), config)
    )


def reporting_delays(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each location's data is loaded by the report day."""
    return history.compute_reporting_delays(
        InputFolder(spark, folder).read(HISTORY_RULES.table), config
    )


def approx_day_details(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the approximate median selling days for each reported month."""
    actuals = read_actuals(InputFolder(spark, folder), config, DAYS_HISTORY_RULES)
    return history.approx_median_days(actuals)


def approx_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct locations reporting in each month and its trailing year."""
    return history.approx_location_counts(
        InputFolder(spark, folder).read(HISTORY_RULES.table)
    )
