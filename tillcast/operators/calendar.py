"""Calendar analogues: a future month sells on as many days as the latest month of its shape.

A month's shape is its number, the weekday on which its year begins, and whether that is a leap
year. Months of one shape have the same weekdays and holidays on the same dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillcast.config import ForecastConfig
from tillcast.functions import ColumnOrName
from tillcast.functions.dates import (
    WEEKDAYS,
    days_in_month,
    is_leap_year,
    jan1_weekday,
    weekday_name,
    weekday_number,
)
from tillcast.operators.medians import median_low_cardinality

CALENDAR_PATTERN_COLUMNS = ["jan1_day", "month_num", "leap_year"]


def enrich_dates(frame: DataFrame, date_column: str = "month") -> DataFrame:
    """Add year, month and leap-year attributes of a date column.

    Raises:
        ValueError: The column is absent or isn't of date type.
    """
    if date_column not in frame.columns:
        raise ValueError(f"The date column {date_column!r} is absent")
    data_type = frame.schema[date_column].dataType
    if data_type != DateType():
        raise ValueError(
            f"Column {date_column!r} must be a date, not {data_type.simpleString()}"
        )
    is_leap = is_leap_year(date_column)
    return frame.withColumns(
        {
            "year_integer": F.year(date_column),
            "month_integer": F.month(date_column),
            "is_leap_year": is_leap,
            "first_day_of_year": weekday_name(jan1_weekday(date_column)),
            "total_days_in_month": days_in_month(date_column),
            "treated_as_leap": is_leap | _matches_leap_wednesday_year(date_column),
        }
    )


def with_calendar_pattern(months: DataFrame) -> DataFrame:
    return months.withColumns(
        {
            "jan1_day": weekday_name(jan1_weekday("month")),
            "month_num": F.month("month"),
            "leap_year": is_leap_year("month"),
        }
    )


def known_actuals(history: DataFrame, config: ForecastConfig) -> DataFrame:
    """The months whose figures count as reported on the as-of date."""
    return history.filter(F.col("month") <= config.last_known_month)


def monthly_median_days(history: DataFrame) -> DataFrame:
    """For each month, the exact ``median_days`` over all locations."""
    return median_low_cardinality(history, ["month"], "days", "median_days")


def day_details(
    history: DataFrame, config: ForecastConfig, loads: DataFrame | None = None
) -> DataFrame:
    """The analogue table of a conformed history; see :func:`analogues`.

    Only the analogue months are settled and counted. Which they are is read from ``loads``, the
    rows before their restatements were settled, if the history isn't stored.
    """
    shapes = get_covered_patterns(history if loads is None else loads, config)
    wanted = F.broadcast(shapes.select(F.col("year_ref").alias("month")))
    medians = monthly_median_days(history.join(wanted, "month", "left_semi"))
    # The histograms of at most 168 months aren't worth a further shuffle.
    return select_analogues(medians.coalesce(1))


def get_covered_patterns(history: DataFrame, config: ForecastConfig) -> DataFrame:
    """The rows of :func:`day_details` without days: enough to tell which months have an analogue.

    That depends only on which months occur, so the history's restatements needn't be settled.
    """
    # The calendar bounds the set of months, and gathering it saves a shuffle.
    months = known_actuals(history, config).agg(
        F.explode(F.collect_set("month")).alias("month")
    )
    return select_analogues(
        months.withColumn("median_days", F.lit(None).cast("double"))
    )


def select_analogues(medians: DataFrame) -> DataFrame:
    """For each shape, its latest month (``year_ref``) and that month's median (``days_max``).

    The last leap year to begin on a Wednesday was 2020, which left a hole in the history. Where
    such a shape has no month, a ``synthetic`` row takes the ordinary month with the same weekdays,
    plus a day in February. Medians that have a ``date_forecast`` give one table for each.
    """
    shaped = with_calendar_pattern(medians)
    dated = _get_forecast_date_keys(medians)
    uses = F.when(
        _matches_leap_wednesday_year("month"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    synthetic = F.col("synthetic")
    leap_day = (synthetic & (F.col("month_num") == 2)).cast("int")
    candidates = shaped.withColumn("synthetic", F.explode(uses)).select(
        *dated,
        F.when(synthetic, "Wednesday").otherwise(F.col("jan1_day")).alias("jan1_day"),
        "month_num",
        (synthetic | F.col("leap_year")).alias("leap_year"),
        F.col("month").alias("year_ref"),
        (F.col("median_days") + leap_day).try_cast("int").alias("days_max"),
        synthetic,
    )
    return (
        candidates.groupBy(*dated, *CALENDAR_PATTERN_COLUMNS)
        .agg(
            F.max(F.struct(~synthetic, "year_ref", "days_max", "synthetic")).alias(
                "best"
            )
        )
        .select(
            *dated,
            *CALENDAR_PATTERN_COLUMNS,
            "best.year_ref",
            "best.days_max",
            "best.synthetic",
        )
    )


def with_analogue(months: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``month_num``, ``year_ref`` and ``days_max``; months without an analogue drop out."""
    return _join_on_pattern(months, calendar, "inner")


def filter_missing_analogue(months: DataFrame, calendar: DataFrame) -> DataFrame:
    """The rows that :func:`with_analogue` drops."""
    return _join_on_pattern(months, calendar, "left_anti")


def _join_on_pattern(months: DataFrame, calendar: DataFrame, how: str) -> DataFrame:
    calendar_shape = _pattern_id(
        weekday_number("jan1_day"), F.col("month_num"), F.col("leap_year")
    )
    month_shape = _pattern_id(
        jan1_weekday("month"), F.month("month"), is_leap_year("month")
    )
    dated = _get_forecast_date_keys(calendar)
    by_shape = calendar.select(
        *dated, calendar_shape.alias("shape"), "month_num", "year_ref", "days_max"
    )
    # There are 7 * 12 * 2 shapes, so one calendar has at most 168 rows.
    by_shape = by_shape if dated else F.broadcast(by_shape)
    shaped = months.withColumn("shape", month_shape)
    return shaped.join(by_shape, [*dated, "shape"], how).drop("shape")


def _get_forecast_date_keys(frame: DataFrame) -> list[str]:
    return [name for name in frame.columns if name == "date_forecast"]


def _pattern_id(weekday: Column, month_num: Column, is_leap: Column) -> Column:
    # A key that can't be null spares the join a filter that would compute it a second time.
    return F.coalesce((weekday * 12 + month_num) * 2 + is_leap.cast("int"), F.lit(0))


def _matches_leap_wednesday_year(month: ColumnOrName) -> Column:
    """Whether an ordinary year's month has its weekdays as in a leap year begun on Wednesday."""
    after_leap_day = (F.month(month) > 2).cast("int")
    return ~is_leap_year(month) & (
        jan1_weekday(month) == WEEKDAYS.index("Wednesday") + after_leap_day
    )
