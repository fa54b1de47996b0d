"""Estimates of actual price growth, per location and per historical forecast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import materialize, force_shuffle_join, stage
from tillcast.functions.dates import months_apart, reported_month
from tillcast.operators.calendar import known_actuals
from tillcast.operators.conform import MONTH_KEY
from tillcast.operators.guards import is_plausible_level
from tillcast.operators.inflation import with_own_anchor
from tillcast.operators.rows import explode_range

MIN_TREND_MONTHS = 12
_BISECTION_STEPS = 64


def fit_price_trends(actuals: DataFrame, config: ForecastConfig) -> DataFrame:
    """Fit a least-squares linear trend to each location's log price level.

    ``annual_rate`` is the yearly growth factor, and ``fitted_factor`` is the fitted price level in
    the last known month.
    """
    log_level = F.log("inflation_factor_ending")
    month_offset = months_apart(F.lit(config.last_known_month), "month")
    return (
        actuals.filter(is_plausible_level())
        .groupBy("loc_num")
        .agg(
            F.count("*").alias("month_count"),
            F.exp(12 * F.regr_slope(log_level, month_offset)).alias("annual_rate"),
            F.exp(F.regr_intercept(log_level, month_offset)).alias("fitted_factor"),
        )
        .filter(F.col("month_count") >= MIN_TREND_MONTHS)
    )


def calibrate_rates(
    requests: DataFrame, history: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Fit a constant growth rate from anchors to actual levels, per forecast date and location type.

    Each request that has its own anchor is joined to every later reported month for its location.
    The pairs are aggregated by lead time, leaving one small equation to solve per group.
    """
    requests = materialize(requests)
    earliest_month = requests.agg(
        F.min(reported_month("date_forecast", config.report_day))
    ).first()[0]
    levels = stage(
        history.filter(F.col("month") >= earliest_month).select(
            *MONTH_KEY, "inflation_factor_ending"
        )
    )
    anchored_requests = with_own_anchor(requests, levels, config)
    actuals = known_actuals(levels, config)
    max_lead = months_apart("reported_month", F.lit(config.last_known_month))
    request_months = explode_range(
        anchored_requests.filter(is_plausible_level("own_anchor")), "lead", 1, max_lead
    ).withColumn("month", F.add_months("reported_month", "lead"))
    group_keys = ["date_forecast", "location_type_code"]
    totals_by_lead = (
        request_months.join(
            force_shuffle_join(actuals.filter(is_plausible_level())), MONTH_KEY
        )
        .groupBy(*group_keys, "lead")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("own_anchor").alias("anchors"),
            F.sum("inflation_factor_ending").alias("actuals"),
        )
    )
    equations = totals_by_lead.groupBy(group_keys).agg(
        F.sum("pairs").alias("pairs"),
        F.sort_array(F.collect_list(F.struct("lead", "anchors"))).alias("terms"),
        F.sum("actuals").alias("target"),
        (F.log(F.sum("actuals")) - F.log(F.sum("anchors"))).alias("growth"),
    )
    return equations.select(
        *group_keys, "pairs", F.exp(12 * _solve_monthly_log_rate()).alias("annual_rate")
    )


def _solve_monthly_log_rate() -> Column:
    """Solve ``sum(anchors * exp(lead * x)) = target`` for x by bisection.

    The sum increases with x and every lead is at least 1, so x lies between 0 and the total ``growth``.
    """

    def make_interval(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def midpoint(bounds: Column) -> Column:
        return (bounds["low"] + bounds["high"]) / 2

    def bisect_interval(bounds: Column, _step: Column) -> Column:
        x = midpoint(bounds)
        projected_total = F.aggregate(
            "terms",
            F.lit(0.0),
            lambda acc, term: acc + term.anchors * F.exp(term.lead * x),
        )
        return F.when(
            projected_total < F.col("target"), make_interval(x, bounds["high"])
        ).otherwise(make_interval(bounds["low"], x))

    initial_bounds = make_interval(
        F.least("growth", F.lit(0.0)), F.greatest("growth", F.lit(0.0))
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        initial_bounds,
        bisect_interval,
        midpoint,
    )
