"""Queries for each step from the last reported to the forecast price level, and their impact."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig, Scope
from tillcast.operators import horizon, inflation
from tillcast.operators.conform import (
    FORECAST_KEY,
    PRICE_CHANGE_RULES,
    PRICED_HISTORY_RULES,
    REQUEST_KEY,
    REQUEST_RULES,
)
from tillcast.plans.forecast import build_forecast_plan
from tillcast.plans.inputs import (
    ForecastPart,
    conformed,
    read_actuals,
    read_covered_patterns,
)
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports import prices
from tillcast.sources.inputs import InputFolder

# Pairs of near-term and long-run inflation rates, in basis points per year.
SCENARIOS = tuple(product((0, 100, 200), (200, 250, 350)))


def inflation_anchor(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each request's last reported month and the location's month-end price level."""
    inputs = InputFolder(spark, folder)
    anchored = inflation.with_own_anchor(
        conformed(inputs, REQUEST_RULES),
        conformed(inputs, PRICED_HISTORY_RULES),
        config,
    )
    return anchored.select(*REQUEST_KEY, "reported_month", "own_anchor")


def inflation_impute(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the starting price level, imputed if missing, of each request with forecast months."""
    plan = build_forecast_plan(spark, folder, config, ForecastPart.PRICES)
    concept_code = F.col("location_type_code").alias("concept_code")
    requests = plan.having_months(plan.anchored)
    return requests.select(
        *REQUEST_KEY, "reported_month", concept_code, "anchor", "imputed"
    )


def inflation_curve(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compound assumed inflation monthly per forecast date, in the forecast and backtest scopes."""
    inputs = InputFolder(spark, folder)
    requests = horizon.enrich_requests(conformed(inputs, REQUEST_RULES), config)
    curve_scopes = {"live_curve": Scope.FORECAST, "backtest_curve": Scope.BACKTEST}
    return horizon.timeline(requests, read_covered_patterns(inputs, config)).select(
        "date_forecast",
        "month",
        "months_out",
        *(
            inflation.compound_monthly_rate(
                inflation.scope_rate(config.inflation, scope)
            ).alias(name)
            for name, scope in curve_scopes.items()
        ),
    )


def inflation_schedule(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a gapless inflation rate schedule from the as-of date and from each forecast date."""
    requests = REQUEST_RULES.usable(
        InputFolder(spark, folder).read(REQUEST_RULES.table)
    )
    start_dates = requests.select(
        F.col("date_forecast").alias("start_date")
    ).unionByName(inflation.build_as_of_start_date(spark, config))
    return inflation.build_inflation_schedule(start_dates.distinct(), config)


def rolling_inflation(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Project each request's price level, lagging the inflation curve to the next pricing window."""
    months = build_forecast_plan(spark, folder, config, ForecastPart.PRICES).months()
    return months.select(
        *FORECAST_KEY,
        "shift_rows",
        "shifted_curve",
        F.col("base_factor").alias("inflation_factor"),
    )


def price_change_inflation(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Apply the announced price change to the rolling price level, unless already in actuals."""
    months = build_forecast_plan(spark, folder, config, ForecastPart.PRICES).months()
    return months.select(*FORECAST_KEY, "applied_inc", "inflation_factor")


def price_change_impact(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the price change's impact on price-weighted days by date, price group and year."""
    plan = build_forecast_plan(
        spark, folder, config, ForecastPart.DAYS | ForecastPart.PRICES
    )
    return prices.compute_price_change_impact(plan.months(), config)


def price_change_realization(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the share of the announced price change realized in actuals, by size of change."""
    inputs = InputFolder(spark, folder)
    return prices.compute_price_change_realization(
        read_actuals(inputs, config, PRICED_HISTORY_RULES),
        conformed(inputs, PRICE_CHANGE_RULES),
        config,
    )


def inflation_scenarios(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    scenarios: Iterable[tuple[int, int]] = SCENARIOS,
) -> DataFrame:
    """Compute yearly price-weighted selling days per (near-term, long-run) inflation scenario."""
    plan = build_forecast_plan(
        spark, folder, config, ForecastPart.DAYS | ForecastPart.PRICES
    )
    return prices.evaluate_inflation_scenarios(plan, scenarios)


def approx_inflation_quantiles(
    spark: SparkSession, folder: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate quantiles of the forecast price level across locations, by date and year."""
    return prices.approx_level_quantiles(
        build_forecast_plan(spark, folder, config, ForecastPart.PRICES).months()
    )
