"""Accuracy reports that compare past forecasts with actuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import materialize, force_shuffle_join
from tillcast.functions.dates import months_apart, selling_days_in_month
from tillcast.operators.calendar import CALENDAR_PATTERN_COLUMNS, with_calendar_pattern
from tillcast.operators.conform import MONTH_KEY, REQUEST_KEY
from tillcast.operators.guards import is_plausible_days, is_plausible_level
from tillcast.operators.horizon import TIMELINE_KEY, months_out
from tillcast.operators.medians import (
    clamp_to_median_bounds,
    approx_median_bounds,
    median_from_histogram,
    median_low_cardinality,
)
from tillcast.operators.rows import pack_months
from tillcast.plans.forecast import ForecastPlan


def compute_day_errors(plan: ForecastPlan) -> DataFrame:
    """Return forecast months with plausible actual days, adding ``error`` (forecast - actual)."""
    return (
        _join_actuals(plan, "days")
        .filter(F.isnotnull("days_max") & is_plausible_days("actual"))
        .withColumn("error", F.col("days").cast("bigint") - F.col("actual"))
    )


def summarize_days_accuracy(errors: DataFrame) -> DataFrame:
    """Summarize the output of :func:`compute_day_errors` by location type and lead time."""
    error = F.col("error")
    return errors.groupBy("location_type_code", "months_out").agg(
        F.count("*").alias("pairs"),
        F.count_if(error == 0).alias("exact_pairs"),
        F.sum(error).alias("total_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rms_error"),
    )


def find_worst_locations(errors: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` requests by total absolute error for each forecast date.

    ``errors`` is the output of :func:`compute_day_errors`. Spark applies the limit within each
    task first, so a date with many requests isn't sorted in a single partition.
    """
    rank_window = Window.partitionBy("date_forecast").orderBy(
        F.desc("abs_error"), "loc_num"
    )
    return (
        errors.groupBy(REQUEST_KEY)
        .agg(F.count("*").alias("pairs"), F.sum(F.abs("error")).alias("abs_error"))
        .withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= top_n)
        .select("date_forecast", "error_rank", "loc_num", "pairs", "abs_error")
    )


def compute_inflation_accuracy(plan: ForecastPlan) -> DataFrame:
    """Summarize the ratio of forecast to actual price level by forecast date and lead time.

    Each group has one ratio per location. A first pass computes approximate bounds on the median,
    so the second can find the exact value among the few ratios within those bounds.
    """
    ratios = materialize(
        _join_actuals(plan, "inflation_factor_ending")
        .filter(is_plausible_level("inflation_factor") & is_plausible_level("actual"))
        .select(
            *TIMELINE_KEY, (F.col("inflation_factor") / F.col("actual")).alias("ratio")
        )
    )
    summary = ratios.groupBy(TIMELINE_KEY).agg(
        F.count("*").alias("pairs"),
        F.avg("ratio").alias("mean_ratio"),
        F.avg(F.abs(F.col("ratio") - 1)).alias("mean_abs_deviation"),
        approx_median_bounds("ratio").alias("bracket"),
    )
    summary = plan.sized_like_timeline(materialize(summary))
    clamped = ratios.join(summary, TIMELINE_KEY).withColumn(
        "ratio", clamp_to_median_bounds("ratio", "bracket")
    )
    return (
        median_low_cardinality(clamped, TIMELINE_KEY, "ratio", "median_ratio")
        .join(summary, TIMELINE_KEY)
        .select(
            *TIMELINE_KEY, "pairs", "mean_ratio", "median_ratio", "mean_abs_deviation"
        )
    )


def compute_analogue_accuracy(actuals: DataFrame) -> DataFrame:
    """Backtest each reported month against the previous month with the same calendar pattern.

    :func:`compute_day_errors` overstates accuracy because a past month is often its own analogue.
    This reports the analogue's mean absolute error alongside that of a baseline that counts all
    days except Sundays. Both are computed from each month's histogram of days.
    """
    histogram = materialize(actuals.groupBy("month", "days").count())
    pattern_window = Window.partitionBy(CALENDAR_PATTERN_COLUMNS).orderBy("month")
    analogues = with_calendar_pattern(
        median_from_histogram(histogram, ["month"], "days", "median_days")
    ).select(
        "month",
        F.lag("month").over(pattern_window).alias("year_ref"),
        F.lag("median_days").over(pattern_window).cast("int").alias("days_max"),
    )

    def mean_absolute_error(predicted: Column) -> Column:
        return F.sum(F.abs(predicted - F.col("days")) * F.col("count")) / F.sum("count")

    return (
        histogram.filter(is_plausible_days())
        .join(analogues.filter(is_plausible_days("days_max")), "month")
        .groupBy(analogues.columns)
        .agg(
            F.sum("count").alias("locations"),
            mean_absolute_error(F.col("days_max")).alias("analogue_error"),
            mean_absolute_error(selling_days_in_month("month")).alias("plain_error"),
        )
    )


def compute_opening_slippage(
    requests: DataFrame, actuals: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Summarize the delay between planned and actual open dates, by lead time in months.

    The actual open date is the location's latest non-null reported value. Openings planned for a
    reported month with no actual date count as ``overdue_openings``; their delay isn't known yet.
    """
    actual_openings = (
        actuals.filter(F.col("open_date").isNotNull())
        .groupBy("loc_num")
        .agg(F.max_by("open_date", "month").alias("opened"))
    )
    slip_days = F.datediff("opened", "open_date")
    return (
        requests.filter(F.col("open_date") > F.col("date_forecast"))
        .join(actual_openings, "loc_num", "left")
        .filter(
            F.isnotnull("opened")
            | (F.trunc("open_date", "month") <= config.last_known_month)
        )
        .groupBy(months_apart("date_forecast", "open_date").alias("months_ahead"))
        .agg(
            F.count("opened").alias("openings"),
            F.count_if(slip_days > 0).alias("late_openings"),
            F.avg(slip_days).alias("mean_slip_days"),
            F.max(slip_days).alias("max_slip_days"),
            F.count_if(F.isnull("opened")).alias("overdue_openings"),
        )
    )


def _join_actuals(plan: ForecastPlan, column: str) -> DataFrame:
    """Join a history column, as ``actual``, to the forecast months that have been reported.

    Later months aren't generated, and history before the run's month range isn't shuffled.
    """
    in_range = F.col("month").between(*plan.extent.month_range)
    actuals = plan.actuals().filter(in_range)
    packed_actuals = pack_months(
        plan.by_location(actuals.select(*MONTH_KEY, column)), ["loc_num"], "seen"
    )
    last_reported_offset = F.least(
        "last_out", months_out(F.lit(plan.config.last_known_month))
    )
    requests = plan.prepared.join(
        force_shuffle_join(packed_actuals), "loc_num"
    ).withColumn("last_out", last_reported_offset)
    return plan.expand(requests).withColumn(
        "actual", F.try_element_at("seen", "month")[column]
    )
