"""Adjust the analogue's selling days for each location."""

from functools import reduce
from operator import sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.closures import closure_loss
from tillcast.operators.conform import get_history_owner_keys

# Type code for locations that follow their own trading calendar.
OWN_CALENDAR_TYPE = "OCL"
RECENT_MONTHS = 12


def has_own_calendar() -> Column:
    return F.col("location_type_code") == OWN_CALENDAR_TYPE


def get_recent_months(history: DataFrame) -> DataFrame:
    """Return each location's latest conformed months, up to twelve, with ``recency`` from 1."""
    recency_window = Window.partitionBy(get_history_owner_keys(history)).orderBy(
        F.desc("month")
    )
    return history.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= RECENT_MONTHS
    )


def get_last_12_months(history: DataFrame) -> DataFrame:
    """Return the latest twelve months, consecutive or not, of locations with at least twelve."""
    return (
        get_recent_months(history)
        .withColumn("available", F.max("recency").over(Window.partitionBy("loc_num")))
        .filter(F.col("available") == RECENT_MONTHS)
        .select(
            "loc_num", "month", "recency", F.month("month").alias("month_num"), "days"
        )
    )


def build_own_calendars(history: DataFrame) -> DataFrame:
    """Collect each location's :func:`get_last_12_months` into the ``own_year`` array.

    The array holds selling days from January to December. If gaps in the history cause a month
    number to repeat, the latest occurrence is used and the missing month numbers are null.
    """

    def get_latest_days(month_num: Column) -> Column:
        return F.array_max(
            F.filter("months", lambda entry: entry["number"] == month_num)
        )["days"]

    month_struct = F.struct(F.month("month").alias("number"), "month", "days")
    group_keys = get_history_owner_keys(history)
    return (
        get_recent_months(history)
        .groupBy(group_keys)
        .agg(F.collect_list(month_struct).alias("months"))
        .filter(F.size("months") == RECENT_MONTHS)
        .select(
            *group_keys,
            F.transform(F.sequence(F.lit(1), F.lit(12)), get_latest_days).alias(
                "own_year"
            )
        )
    )


def with_own_year(requests: DataFrame, years: DataFrame) -> DataFrame:
    """Join ``own_year`` from :func:`build_own_calendars`, set only for own-calendar requests."""
    return requests.join(years, get_history_owner_keys(years), "left").withColumn(
        "own_year", F.when(has_own_calendar(), F.col("own_year"))
    )


def with_capped_days(months: DataFrame) -> DataFrame:
    """Cap ``days_max`` at the location's selling days for that month in ``own_year``, if any."""
    return months.withColumn(
        "own_days", F.try_element_at("own_year", "month_num")
    ).withColumn(
        "capped_days", F.when(F.isnotnull("days_max"), F.least("days_max", "own_days"))
    )


def with_net_days(months: DataFrame) -> DataFrame:
    """Reduce the capped days for ``planned`` closures and partial opening and closing months.

    ``days`` is floored at zero. It stays null where the analogue's days are null, so that the
    data-quality checks can detect it.
    """
    month = F.col("month")
    is_opening_month = month == F.col("month_open")
    is_closing_month = month == F.col("month_close")
    lost_days = closure_loss(F.col("planned.whole"), F.col("planned.covered"))
    deductions = {
        "project_cut": F.coalesce(lost_days, F.lit(0)),
        # The location sells on its opening day, but not on its closing day.
        "opening_cut": F.when(
            is_opening_month, F.col("days_before_open") - 1
        ).otherwise(0),
        "closing_cut": F.when(is_closing_month, F.col("days_after_close")).otherwise(0),
    }
    # Doubles represent these values exactly and avoid per-row integer overflow checks.
    net_days = reduce(sub, map(F.col, deductions), F.col("capped_days").cast("double"))
    return months.withColumns(deductions).withColumn(
        "days", F.when(net_days < 0, 0).otherwise(net_days).try_cast("int")
    )
