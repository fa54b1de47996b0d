"""Queries for the full forecast and the planning reports derived from it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import ForecastConfig, Scope
from tillcast.operators.conform import (
    FORECAST_KEY,
    PROJECT_RULES,
    REINVEST_FACTOR_RULES,
)
from tillcast.operators.factors import build_factor_columns
from tillcast.plans.forecast import build_forecast_plan
from tillcast.plans.inputs import ForecastPart, conformed
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports import planning, projects
from tillcast.sources.inputs import InputFolder

LONG_RANGE_CONFIG = replace(DEFAULT_CONFIG, horizon_months=24 * 12)


def forecast(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast selling days, price level, sales adjustments and age for each request and month."""
    return build_forecast_plan(spark, folder, config).forecast()


def horizon_factors(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each forecast month's sales adjustments, as planned and as of the forecast date."""
    months = build_forecast_plan(
        spark, folder, replace(config, scope=Scope.BACKTEST), ForecastPart.FACTORS
    ).months()
    prefixes = {Scope.FORECAST: "", Scope.BACKTEST: "backtest_"}
    return months.select(
        *FORECAST_KEY,
        *(
            factor.alias(prefix + name)
            for scope, prefix in prefixes.items()
            for name, factor in build_factor_columns(scope).items()
        ),
    )


def actuals_and_forecast(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Combine each location's actuals and latest forecast into one monthly time series."""
    return planning.combine_actuals_and_forecast(
        build_forecast_plan(
            spark, folder, config, ForecastPart.DAYS | ForecastPart.PRICES
        )
    )


def forecast_long_horizon(
    spark: SparkSession, folder: str, config: ForecastConfig = LONG_RANGE_CONFIG
) -> DataFrame:
    """Aggregate a long-range forecast (24 years by default) by request and year."""
    plan = build_forecast_plan(
        spark, folder, config, ForecastPart.DAYS | ForecastPart.PRICES
    )
    return planning.compute_yearly_totals(plan.months())


def forecast_rollup(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up each forecast date by year and location type, including all subtotals."""
    return planning.rollup_forecast(forecast(spark, folder, config))


def age_segments(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the forecast locations by age group and month."""
    return planning.summarize_age_segments(
        build_forecast_plan(spark, folder, config, ForecastPart.DAYS).months()
    )


def days_bridge(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile analogue selling days to forecast selling days by year."""
    return planning.build_days_bridge(
        build_forecast_plan(spark, folder, config, ForecastPart.DAYS).months()
    )


def sales_bridge(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute yearly price, cannibalization and reinvestment effects on weighted selling days."""
    return planning.build_sales_bridge(forecast(spark, folder, config))


def forecast_revisions(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each location's forecasts between consecutive forecast dates."""
    return planning.compute_revisions(
        build_forecast_plan(
            spark, folder, config, ForecastPart.DAYS | ForecastPart.PRICES
        )
    )


def closure_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report where counting only a month's longest closure understates the days lost."""
    return projects.compute_closure_overlap(
        conformed(InputFolder(spark, folder), PROJECT_RULES)
    )


def reinvestment_lift_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the assumed sales lift by months since reopening."""
    inputs = InputFolder(spark, folder)
    return projects.compute_reinvestment_lift_curve(
        PROJECT_RULES.usable(inputs.read(PROJECT_RULES.table)),
        conformed(inputs, REINVEST_FACTOR_RULES),
    )
