"""Project price levels by applying a compound inflation curve to each request's anchor level.

Calculations that depend on month order run once per forecast date, so each forecast row needs
only a lookup and two multiplications.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig, InflationPath, Scope
from tillcast.functions.dates import (
    month_start,
    months_apart,
    report_date,
    reported_month,
    selling_days,
    selling_days_in_month,
)
from tillcast.operators.conform import get_history_owner_keys
from tillcast.operators.horizon import HORIZON_SPAN_COLUMNS
from tillcast.operators.rows import explode_range, create_single_row


def with_own_anchor(
    requests: DataFrame,
    history: DataFrame,
    config: ForecastConfig,
    reported_months: Sequence[int] | None = None,
) -> DataFrame:
    """Add each request's ``reported_month`` and ``own_anchor``, that month's ending price level.

    The history is filtered to the reported months before the shuffle. If they are already known,
    pass them as ``reported_months`` (days since the Unix epoch) to avoid a scan of the requests.
    """
    requests_with_month = requests.withColumn(
        "reported_month", reported_month("date_forecast", config.report_day)
    )
    owner_keys = get_history_owner_keys(history)
    price_levels = history.select(
        *owner_keys,
        F.col("month").alias("reported_month"),
        F.col("inflation_factor_ending").alias("own_anchor"),
    )
    if reported_months is None:
        # Safe to broadcast: four-digit years allow at most 120,000 distinct months.
        distinct_months = F.broadcast(
            requests_with_month.select("reported_month").distinct()
        )
        price_levels = price_levels.join(distinct_months, "reported_month", "left_semi")
    else:
        price_levels = price_levels.filter(
            F.unix_date("reported_month").isin(list(reported_months))
        )
    return requests_with_month.join(
        price_levels, [*owner_keys, "reported_month"], "left"
    )


def compute_peer_anchors(
    requests: DataFrame,
    explode_months: Callable[[DataFrame], DataFrame],
    config: ForecastConfig,
) -> DataFrame:
    """Compute ``peer_anchor``, the weighted mean ``own_anchor`` of each peer group.

    Peers share a location type and forecast date, or reported month if dates are pooled. Each
    request is weighted by the number of rows ``explode_months`` produces for it. Requests with the
    same months are pre-aggregated to avoid exploding rows for every location.
    """
    spans = requests.groupBy(
        *HORIZON_SPAN_COLUMNS, "reported_month", "location_type_code"
    ).agg(F.sum("own_anchor").alias("total"), F.count("own_anchor").alias("anchors"))
    return (
        explode_months(spans)
        .groupBy(_get_peer_group_keys(config))
        .agg(F.try_divide(F.sum("total"), F.sum("anchors")).alias("peer_anchor"))
    )


def with_imputed_anchor(
    requests: DataFrame, peer_anchors: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Add ``anchor``: ``own_anchor``, with nulls imputed from :func:`compute_peer_anchors`."""
    return requests.join(
        peer_anchors, _get_peer_group_keys(config), "left"
    ).withColumns(
        {
            "anchor": F.coalesce("own_anchor", "peer_anchor"),
            "imputed": F.isnull("own_anchor") & F.isnotnull("peer_anchor"),
        }
    )


def begin_rate(path: InflationPath, near_rate: Column | float) -> Column:
    """Return the annual rate for ``month`` without the ramp to the long-run rate."""
    return F.when(F.col("month") < path.near_from, 1.0).otherwise(near_rate)


def annual_rate(
    path: InflationPath, near_rate: Column | float, long_rate: Column | float
) -> Column:
    """Interpolate the annual rate for ``month`` between the near-term and long-run rates."""
    start_rate = begin_rate(path, near_rate)
    progress = (months_apart(F.lit(path.ramp_from), "month") + 1) / path.ramp_months
    return F.least(
        F.greatest(start_rate + (long_rate - start_rate) * progress, start_rate),
        F.lit(long_rate),
    )


def scope_rate(path: InflationPath, scope: Scope) -> Column:
    return annual_rate(path, path.near_rate(scope), path.long_rate)


def compound_monthly_rate(
    rate: Column, by: Sequence[str] = ("date_forecast",)
) -> Column:
    """Return the cumulative product of the annual ``rate``'s monthly factors per ``by`` group.

    The month before the forecast date's month has already ended, so its factor is 1.
    """
    monthly_factor = F.when(F.col("months_out") == 0, 1.0).otherwise(
        F.pow(rate, 1 / 12)
    )
    return F.product(monthly_factor).over(_cumulative_month_window(by))


def with_pricing_window_shift(timeline: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add ``shift_rows``: the months from the run's first month to the next pricing window."""
    if config.pool_dates:
        first_month = timeline.agg(F.min("month")).scalar()
    else:
        first_month = F.min("month").over(Window.partitionBy("date_forecast"))
    change = config.price_change
    next_window = F.add_months(F.lit(change.effective), change.hold_months)
    return (
        timeline.withColumn("first_month", first_month)
        .withColumn(
            "shift_rows", F.greatest(months_apart("first_month", next_window), F.lit(0))
        )
        .drop("first_month")
    )


def with_lagged_curve(
    timeline: DataFrame, rate: Column, by: Sequence[str] = ("date_forecast",)
) -> DataFrame:
    """Add the curve lagged by ``shift_rows`` to the output of :func:`with_pricing_window_shift`.

    ``held`` is a struct of the lagged row's ``months_out`` and ``curve``, or null if there is no
    such row. ``lag`` requires a constant offset, so the row is looked up in an array of the rows up
    to the current one, whose size is bounded by the horizon.
    """
    curve_points = F.collect_list(F.struct("months_out", "curve")).over(
        _cumulative_month_window(by)
    )
    return (
        timeline.withColumn("curve", compound_monthly_rate(rate, by))
        .withColumn("held", F.try_element_at(curve_points, -F.col("shift_rows") - 1))
        .drop("curve")
    )


def shifted_curve() -> Column:
    """Return a forecast row's lagged curve value, or 1 if its request has too few preceding rows.

    A request's months are a contiguous range of its forecast date's curve, so the lagged row is
    within the request's horizon unless it precedes the request's first month.
    """
    is_in_horizon = F.col("held.months_out") >= F.col("first_out")
    return F.when(is_in_horizon, F.col("held.curve")).otherwise(1.0)


def in_price_window(config: ForecastConfig, effective: Column | None = None) -> Column:
    """Return whether a price change is announced by ``date_forecast`` but not yet in actuals."""
    change = config.price_change
    forecast_date = F.col("date_forecast")
    effective = F.lit(change.effective) if effective is None else effective
    is_announced = forecast_date >= F.date_sub(effective, change.notice_days)
    return is_announced & (forecast_date < report_date(effective, config.report_day))


def realized_share(config: ForecastConfig, effective: Column) -> Column:
    """Return the share of a price change realized in ``month``, or null if it starts later."""
    month = F.col("month")
    change_month = month_start(effective)
    days_in_effect = selling_days(effective, F.last_day(effective))
    prorated_share = F.when(month > change_month, 1.0).when(
        month == change_month, days_in_effect / selling_days_in_month(change_month)
    )
    return prorated_share * config.price_change.realized_share


def with_change_share(timeline: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add ``change_share``: the month's realized share of the price change, or null if none."""
    share = realized_share(config, F.lit(config.price_change.effective))
    return timeline.withColumn("change_share", F.when(in_price_window(config), share))


def with_dated_price_changes(
    requests: DataFrame, price_calendar: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Add ``changes``: the location's conformed price changes that pass :func:`in_price_window`."""
    change = F.struct("effective", "inc")
    changes_by_location = price_calendar.groupBy("loc_num").agg(
        F.sort_array(F.collect_list(change)).alias("changes")
    )
    pending = F.filter(
        "changes", lambda change: in_price_window(config, change["effective"])
    )
    return requests.join(changes_by_location, "loc_num", "left").withColumn(
        "changes", pending
    )


def with_price_multiplier(months: DataFrame, config: ForecastConfig) -> DataFrame:
    """Compound the request's ``changes`` into ``price_multiplier`` and scale the price level."""

    def apply_change(acc: Column, change: Column) -> Column:
        share = F.coalesce(realized_share(config, change["effective"]), F.lit(0.0))
        return acc * (1 + change["inc"] * share)

    return months.withColumn(
        "price_multiplier",
        F.coalesce(F.aggregate("changes", F.lit(1.0), apply_change), F.lit(1.0)),
    ).withColumn("inflation_factor", F.col("base_factor") * F.col("price_multiplier"))


def with_price_level(months: DataFrame) -> DataFrame:
    """Add ``base_factor`` and ``inflation_factor``, the levels before and after the price change.

    The input must contain the request's ``anchor`` and price change (``inc``), plus the columns
    added by :func:`with_lagged_curve` and :func:`with_change_share`.
    """
    applied_inc = F.coalesce(F.col("inc") * F.col("change_share"), F.lit(0.0))
    return (
        months.withColumns(
            {"shifted_curve": shifted_curve(), "applied_inc": applied_inc}
        )
        .withColumn("base_factor", F.col("anchor") * F.col("shifted_curve"))
        .withColumn(
            "inflation_factor", F.col("base_factor") * (1 + F.col("applied_inc"))
        )
    )


def build_as_of_start_date(spark: SparkSession, config: ForecastConfig) -> DataFrame:
    """Return a single-row DataFrame with the as-of date as the schedule's ``start_date``."""
    return create_single_row(spark, start_date=F.lit(config.as_of))


def build_inflation_schedule(
    start_dates: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Build a gap-free monthly rate schedule for each distinct ``start_date`` and scope.

    A schedule covers the start date's month and the following ``horizon_months`` months.
    """
    path = config.inflation
    near_rates = F.create_map(
        *(
            F.lit(item)
            for scope in Scope
            for item in (scope.value, path.near_rate(scope))
        )
    )
    scope_rates = start_dates.select(
        "start_date", F.explode(near_rates).alias("scope_name", "near")
    )
    return (
        explode_range(scope_rates, "offset", 0, config.horizon_months)
        .withColumn("month", F.add_months(month_start("start_date"), "offset"))
        .select(
            "start_date",
            "scope_name",
            "month",
            begin_rate(path, F.col("near")).alias("begin_rate"),
            annual_rate(path, F.col("near"), path.long_rate).alias("annual_rate"),
        )
        .withColumn("monthly_rate", F.pow("annual_rate", 1 / 12))
        .withColumn(
            "cumulative_inflation",
            F.product("monthly_rate").over(
                _cumulative_month_window(["start_date", "scope_name"])
            ),
        )
    )


def _get_peer_group_keys(config: ForecastConfig) -> list[str]:
    return [
        "reported_month" if config.pool_dates else "date_forecast",
        "location_type_code",
    ]


def _cumulative_month_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
