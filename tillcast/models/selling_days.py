"""Challenger model to the calendar analogue that learns each location's trading pattern.

The prediction for a month is the product of:

* the number of days in the location's weekly schedule, excluding those before its opening or
  within a planned closure, and
* the share of scheduled days that it typically trades in that month of the year, which accounts
  for holidays and seasonal closures.

Both are fitted with loss functions that are robust to outliers, such as an unplanned closure.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join, stage
from tillcast.functions.dates import days_in_month, month_start
from tillcast.functions.day_sets import (
    MONDAY_TO_SATURDAY,
    count_on_weekdays,
    day_range_mask,
    weekday_mask,
)
from tillcast.operators.closures import closed_interval, project_months
from tillcast.operators.conform import MONTH_KEY
from tillcast.operators.guards import is_plausible_days
from tillcast.operators.medians import median_low_cardinality

# Candidate weekly schedules, most likely first: closed on Sundays, open every day, or closed on
# Sundays and one other day.
SCHEDULES = [
    MONDAY_TO_SATURDAY,
    weekday_mask(range(7)),
    *(weekday_mask(set(range(6)) - {closed_day}) for closed_day in range(6)),
]
# Cap on each month's error, in days, when selecting a schedule.
_MAX_ERROR_DAYS = 3
# Margin, in days of error, that another schedule must exceed to replace the default.
_DEFAULT_SCHEDULE_BONUS = 1


def predict_selling_days(
    actuals: DataFrame, projects: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on the months before ``holdout_start`` and predict the remaining months.

    Observed days in the holdout period are returned as ``actual_days`` and never used in
    training. Locations without training months fall back to the chain-wide pattern.
    """
    is_holdout = F.col("month") >= holdout_start
    is_training = ~is_holdout & (F.bit_count("open_days") == days_in_month("month"))
    months = stage(
        _with_open_days(actuals.filter(is_plausible_days()), projects)
        .withColumn("example_days", F.when(is_training, F.col("days")))
        .withColumn("scheduled", _count_scheduled_days(_select_best_schedule()))
        .select(
            *MONTH_KEY,
            F.month("month").alias("month_num"),
            "days",
            "scheduled",
            F.try_divide("example_days", "scheduled").alias("share"),
        )
    )
    train_df = months.filter(F.col("share").isNotNull())
    # Safe to broadcast: one row for each of the twelve month numbers.
    chain_shares = F.broadcast(
        median_low_cardinality(train_df, ["month_num"], "share", "chain_share")
    )
    location_shares = train_df.groupBy("loc_num", "month_num").agg(
        F.collect_list("share").alias("own_shares")
    )
    predicted = F.least(
        F.col("scheduled") * _smoothed_median_share(), days_in_month("month")
    )
    return (
        months.filter(is_holdout)
        .join(chain_shares, "month_num", "left")
        .join(force_shuffle_join(location_shares), ["loc_num", "month_num"], "left")
        .select(
            *MONTH_KEY,
            F.col("days").alias("actual_days"),
            predicted.alias("predicted_days"),
        )
    )


def _with_open_days(months: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``open_days``, a bitmask of the days from opening onward, excluding project closures."""
    month_range = tuple(
        months.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    closures = (
        project_months(projects, month_range)
        .groupBy(MONTH_KEY)
        .agg(F.bit_or(day_range_mask(*closed_interval())).alias("closed_days"))
    )
    is_opening_month = month_start("open_date") == F.col("month")
    first_day = F.when(is_opening_month, F.col("open_date")).otherwise(F.col("month"))
    not_closed = F.bitwise_not(F.coalesce("closed_days", F.lit(0)))
    return months.join(force_shuffle_join(closures), MONTH_KEY, "left").withColumn(
        "open_days",
        day_range_mask(first_day, F.last_day("month")).bitwiseAND(not_closed),
    )


def _count_scheduled_days(schedule: Column | int) -> Column:
    return count_on_weekdays(F.col("open_days"), "month", schedule)


def _select_best_schedule() -> Column:
    """Select the schedule with the lowest loss over the location's training months."""
    candidates = []
    for rank, schedule in enumerate(SCHEDULES):
        error = F.abs(F.col("example_days") - _count_scheduled_days(schedule))
        # Non-training months add the maximum error to every schedule, so the ranking is unaffected.
        loss = F.sum(F.least(error, F.lit(_MAX_ERROR_DAYS))).over(
            Window.partitionBy("loc_num")
        )
        candidates.append(
            F.struct(
                (loss + (_DEFAULT_SCHEDULE_BONUS if rank else 0)).alias("misses"),
                F.lit(rank).alias("rank"),
                F.lit(schedule).alias("schedule"),
            )
        )
    return F.least(*candidates)["schedule"]


def _smoothed_median_share() -> Column:
    """Return the median of the location's yearly shares, with the chain's as an extra sample."""
    prior = F.coalesce("chain_share", F.lit(1.0))
    shares = F.sort_array(
        F.coalesce(F.array_append("own_shares", prior), F.array(prior))
    )
    # Use the upper median for even counts, since anomalies usually reduce selling days.
    return F.get(shares, (F.size(shares) / 2).cast("int"))
