"""Model queries, each fitted on the full history of an input folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig
from tillcast.models import (
    price_growth,
    price_index,
    reopening,
    selling_days,
    trading_patterns,
)
from tillcast.operators.conform import (
    DAYS_HISTORY_RULES,
    HISTORY_RULES,
    PRICED_HISTORY_RULES,
    PROJECT_RULES,
    REQUEST_RULES,
)
from tillcast.plans.inputs import conformed, read_actuals
from tillcast.queries import DEFAULT_CONFIG
from tillcast.sources.inputs import InputFolder


def inflation_rate_calibration(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Calibrate the constant inflation rate at which each past forecast matches actuals in total."""
    inputs = InputFolder(spark, folder)
    return price_growth.calibrate_rates(
        conformed(inputs, REQUEST_RULES),
        conformed(inputs, PRICED_HISTORY_RULES),
        config,
    )


def price_index_fit(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a monthly price index that controls for changes in the location mix."""
    return price_index.price_index(
        read_actuals(InputFolder(spark, folder), config, PRICED_HISTORY_RULES)
    )


def price_trend_fit(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a long-run price trend for each location."""
    actuals = read_actuals(InputFolder(spark, folder), config, PRICED_HISTORY_RULES)
    return price_growth.fit_price_trends(actuals, config)


def selling_days_model(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    holdout_start: date = date(2025, 9, 1),
) -> DataFrame:
    """Return predicted and actual selling days for the holdout months."""
    inputs = InputFolder(spark, folder)
    return selling_days.predict_selling_days(
        read_actuals(inputs, config, HISTORY_RULES),
        conformed(inputs, PROJECT_RULES),
        holdout_start,
    )


def location_type_classifier(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score each location's likelihood of being type OCL, using only its trading pattern."""
    inputs = InputFolder(spark, folder)
    return trading_patterns.score_own_calendar_likelihood(
        read_actuals(inputs, config, DAYS_HISTORY_RULES),
        conformed(inputs, REQUEST_RULES),
    )


def season_profile_clusters(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster locations by the seasonality of their selling days."""
    actuals = read_actuals(InputFolder(spark, folder), config, DAYS_HISTORY_RULES)
    return trading_patterns.cluster_by_seasonality(actuals)


def reopen_date_model(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate a reopening date, with a range, for each project that lacks one."""
    inputs = InputFolder(spark, folder)
    projects = PROJECT_RULES.typed(inputs.read(PROJECT_RULES.table))
    return reopening.propose_reopenings(
        projects, conformed(inputs, REQUEST_RULES), config
    )
