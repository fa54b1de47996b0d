"""Reports on how price assumptions affect the forecast."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import materialize, force_shuffle_join
from tillcast.functions.dates import months_apart
from tillcast.operators import inflation
from tillcast.operators.guards import is_plausible_level
from tillcast.operators.horizon import TIMELINE_KEY
from tillcast.plans.forecast import ForecastPlan
from tillcast.reports.history import QUANTILE_ACCURACY
from tillcast.reports.planning import year_num

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_price_change_impact(months: DataFrame, config: ForecastConfig) -> DataFrame:
    """Sum price-weighted selling days with and without the price change, for affected forecasts."""
    group_key = ["date_forecast", "price_group", "year_num"]
    per_location = (
        _filter_priced_months(months)
        .filter(inflation.in_price_window(config))
        .withColumn("year_num", year_num())
        .groupBy("loc_num", *group_key)
        .agg(
            F.bool_or(F.col("applied_inc") != 0).alias("changed"),
            F.sum(F.col("days") * F.col("base_factor")).alias("base"),
            F.sum(F.col("days") * F.col("inflation_factor")).alias("priced"),
        )
    )
    return per_location.groupBy(group_key).agg(
        F.count("*").alias("locations"),
        F.count_if("changed").alias("changed_locations"),
        F.sum("base").alias("base_priced_days"),
        F.sum("priced").alias("priced_days"),
    )


def compute_price_change_realization(
    actuals: DataFrame, price_changes: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Compute the share of the announced price change realized in actuals, by size of change.

    The forecast assumes full realization. Growth is a location's month-over-month price level
    change in the effective month. Locations without a change (null ``announced_pct``) are the
    control group: ``realized_share`` is mean growth net of theirs, divided by the announced change.
    """
    months_since_change = months_apart(F.lit(config.price_change.effective), "month")
    level_before, level_after = (
        F.max(F.when(months_since_change == offset, F.col("inflation_factor_ending")))
        for offset in (-1, 0)
    )
    growth_by_pct = materialize(
        actuals.filter(months_since_change.between(-1, 0) & is_plausible_level())
        .groupBy("loc_num")
        .agg((level_after / level_before - 1).alias("growth"))
        .filter(F.col("growth").isNotNull())
        .join(price_changes, "loc_num", "left")
        .groupBy(F.rint(F.col("inc") * 100).alias("announced_pct"))
        .agg(
            F.count("*").alias("locations"),
            F.avg("inc").alias("mean_inc"),
            F.avg("growth").alias("mean_growth"),
        )
    )
    announced_pct = F.col("announced_pct")
    baseline_growth = F.coalesce(
        growth_by_pct.filter(announced_pct.isNull()).select("mean_growth").scalar(),
        F.lit(0.0),
    )
    realized_share = F.when(
        announced_pct != 0, (F.col("mean_growth") - baseline_growth) / F.col("mean_inc")
    )
    return growth_by_pct.withColumn("realized_share", realized_share)


def evaluate_inflation_scenarios(
    plan: ForecastPlan, scenarios: Iterable[tuple[int, int]]
) -> DataFrame:
    """Compute yearly price-weighted selling days per (near-term, long-run) inflation scenario.

    Rates are in basis points. Rows with the same forecast date, month and first month share a
    curve value in every scenario, so they are pre-aggregated to avoid an extra pass per scenario.
    """
    uninflated_days = F.col("days") * F.col("anchor") * (1 + F.col("applied_inc"))
    totals = (
        _filter_priced_months(plan.months())
        .groupBy(*TIMELINE_KEY, "first_out")
        .agg(F.count("*").alias("rows"), F.sum(uninflated_days).alias("unpriced"))
    )
    scenario_key = ["near_bp", "long_bp"]
    scenario_structs = [
        F.struct(F.lit(near_bp).alias("near_bp"), F.lit(long_bp).alias("long_bp"))
        for near_bp, long_bp in scenarios
    ]
    near_factor, long_factor = (1 + F.col(name) / 10_000 for name in scenario_key)
    curves = inflation.with_lagged_curve(
        inflation.with_pricing_window_shift(plan.timeline, plan.config).select(
            "*", F.inline(F.array(*scenario_structs))
        ),
        inflation.annual_rate(plan.config.inflation, near_factor, long_factor),
        by=[*scenario_key, "date_forecast"],
    )
    return (
        totals.join(force_shuffle_join(curves), TIMELINE_KEY)
        .groupBy(*scenario_key, "date_forecast", year_num())
        .agg(
            F.sum("rows").alias("location_months"),
            F.sum(F.col("unpriced") * inflation.shifted_curve()).alias("priced_days"),
        )
    )


def approx_level_quantiles(forecast: DataFrame) -> DataFrame:
    """Estimate price level quantiles across locations, by forecast date and year."""
    quantiles = F.percentile_approx(
        "inflation_factor", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        forecast.groupBy("date_forecast", year_num())
        .agg(
            F.count("inflation_factor").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(F.col("value_count") > 0)
    )


def _filter_priced_months(months: DataFrame) -> DataFrame:
    """Keep rows that have both days and a price level, by null-checking their source columns."""
    return months.filter(F.col("days_max").isNotNull() & F.col("anchor").isNotNull())
