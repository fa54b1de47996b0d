"""Data quality checks for input problems and the forecast problems they cause."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig
from tillcast.operators import guards, horizon
from tillcast.operators.conform import (
    CANNIBALIZATION_RULES,
    HISTORY_RULES,
    PRICE_CHANGE_RULES,
    PROJECT_RULES,
    REINVEST_FACTOR_RULES,
    REQUEST_RULES,
)
from tillcast.operators.rows import union_all
from tillcast.plans.forecast import build_forecast_plan
from tillcast.plans.inputs import (
    ForecastPart,
    conformed,
    read_calendar,
    read_covered_patterns,
)
from tillcast.queries import DEFAULT_CONFIG
from tillcast.sources.inputs import InputFolder


def guard_open_date(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw requests without a valid open date."""
    marked_requests = InputFolder(spark, folder).read(REQUEST_RULES.table, marked=True)
    return guards.missing_open_dates(REQUEST_RULES.sift(marked_requests))


def guard_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations with requests that are missing a type code."""
    return guards.find_missing_codes(
        InputFolder(spark, folder).read(REQUEST_RULES.table)
    )


def guard_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw projects with a reversed or incomplete date interval."""
    return guards.find_invalid_intervals(
        InputFolder(spark, folder).read(PROJECT_RULES.table)
    )


def guard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find current history rows with an implausible day count, price level or month."""
    return guards.find_implausible_history(
        conformed(InputFolder(spark, folder), HISTORY_RULES)
    )


def guard_inflation(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find requests whose forecast price level is missing or greater than 10."""
    plan = build_forecast_plan(spark, folder, config, ForecastPart.PRICES)
    candidates = plan.anchored.filter(
        guards.may_have_invalid_inflation(plan.highest_curve())
    )
    return guards.find_invalid_inflation(plan.expand(plan.by_location(candidates)))


def guard_days(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find forecast rows with missing selling days, and the history month that caused each."""
    inputs = InputFolder(spark, folder)
    requests = horizon.enrich_requests(conformed(inputs, REQUEST_RULES), config)
    return guards.missing_days(requests, read_calendar(inputs, config))


def guard_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate input keys, distinguishing exact duplicates from conflicting records."""
    inputs = InputFolder(spark, folder)
    return union_all(
        guards.find_duplicate_keys(inputs.read(rules.table), rules)
        for rules in (
            REQUEST_RULES,
            HISTORY_RULES,
            CANNIBALIZATION_RULES,
            REINVEST_FACTOR_RULES,
        )
    )


def uncovered_months(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find future months excluded from the forecast because they have no analogue month."""
    inputs = InputFolder(spark, folder)
    requests = horizon.enrich_requests(conformed(inputs, REQUEST_RULES), config)
    return guards.find_uncovered_months(requests, read_covered_patterns(inputs, config))


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations in the other input tables with no matching forecast request."""
    inputs = InputFolder(spark, folder)
    table_rules = (
        HISTORY_RULES,
        PROJECT_RULES,
        CANNIBALIZATION_RULES,
        REINVEST_FACTOR_RULES,
        PRICE_CHANGE_RULES,
    )
    raw_tables = {
        rules.table: inputs.read(rules.table)
        for rules in table_rules
        if inputs.has(rules.table)
    }
    return guards.find_unmatched_locations(
        raw_tables, REQUEST_RULES.usable(inputs.read(REQUEST_RULES.table))
    )
