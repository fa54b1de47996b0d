"""Date arithmetic helpers. A month is always represented by its first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def to_timestamp_ntz(value: date) -> Column:
    """Convert a datetime or date (at midnight) to a timestamp independent of session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_at_index(index: Column) -> Column:
    """Return the month for an index. Inverse of :func:`month_index`."""
    epoch = F.lit(date(1970, 1, 1))
    return F.add_months(epoch, index - month_index(epoch))


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day. May be negative."""
    return month_index(end) - month_index(start)


def days_in_month(day: ColumnOrName) -> Column:
    return F.dayofmonth(F.last_day(day))


def is_leap_year(day: ColumnOrName) -> Column:
    year = F.year(day)
    return (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))


def jan1_weekday(day: ColumnOrName) -> Column:
    """Return the weekday of January 1 in the date's year (0 = Monday, 6 = Sunday)."""
    return F.weekday(F.trunc(day, "year"))


def weekday_name(weekday: Column) -> Column:
    """Return the English name of a weekday number, regardless of locale."""
    return F.get(F.lit(WEEKDAYS), weekday)


def weekday_number(name: ColumnOrName) -> Column:
    """Return the number for a weekday name. Inverse of :func:`weekday_name`."""
    return F.find_in_set(name, F.lit(",".join(WEEKDAYS))) - 1


def selling_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count non-Sundays from ``start`` to ``end`` inclusive, or return null if ``end < start``.

    Extending the interval back to the Monday of its first week gives exactly one Sunday per
    full week, so the count takes constant time.
    """
    total_days = F.datediff(end, start) + 1
    sundays = ((total_days + F.weekday(start)) / 7).cast("int")
    return F.when(total_days > 0, total_days - sundays)


def selling_days_in_month(month: ColumnOrName) -> Column:
    return selling_days(month, F.last_day(month))


def report_date(month: ColumnOrName, report_day: int) -> Column:
    """Return the date from which a month's figures are considered available."""
    return F.date_add(F.last_day(month), report_day)


def reported_month(day: ColumnOrName, report_day: int) -> Column:
    """Return the latest month whose figures are considered available as of ``day``."""
    return F.add_months(month_start(F.date_sub(day, report_day - 1)), -1)
