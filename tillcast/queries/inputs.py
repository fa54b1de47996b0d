"""Queries that parse, profile and conform the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig
from tillcast.jobs.intake import REQUIRED_INPUTS
from tillcast.operators import calendar
from tillcast.operators.conform import (
    HISTORY_RULES,
    PRICED_HISTORY_RULES,
    PROJECT_RULES,
    REQUEST_RULES,
)
from tillcast.operators.horizon import with_horizon
from tillcast.operators.rows import merge_max_by_month
from tillcast.plans.inputs import conformed, read_actuals, usable_factors
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports.profile import profile_inputs
from tillcast.sources.deliveries import parse_data_lines
from tillcast.sources.inputs import InputFolder


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the counts and values in each column of the five required inputs after parsing."""
    return profile_inputs(
        InputFolder(spark, folder), [rules.table for rules in REQUIRED_INPUTS]
    )


def load_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the data lines of delivered CSV files into typed rows, flagging malformed records."""
    return parse_data_lines(InputFolder(spark, folder).read("delivery_lines"), "csv")


def load_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered JSON Lines files into typed rows, flagging malformed records."""
    return parse_data_lines(InputFolder(spark, folder).read("delivery_lines"), "json")


def conform_locations(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one typed request per location and forecast date, with its horizon."""
    return with_horizon(conformed(InputFolder(spark, folder), REQUEST_RULES), config)


def conform_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest typed record for each location and month."""
    return conformed(InputFolder(spark, folder), HISTORY_RULES)


def conform_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct, valid closure intervals."""
    return conformed(InputFolder(spark, folder), PROJECT_RULES)


def conform_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cannibalization and reinvestment factors per location and month."""
    return merge_max_by_month(usable_factors(InputFolder(spark, folder)))


def date_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the conformed history with year, month and leap-year attributes."""
    return calendar.enrich_dates(conform_history(spark, folder).drop("loaded_at"))


def known_actuals(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the history months reported by the as-of date, with their calendar pattern."""
    return calendar.with_calendar_pattern(
        read_actuals(InputFolder(spark, folder), config, PRICED_HISTORY_RULES)
    )
