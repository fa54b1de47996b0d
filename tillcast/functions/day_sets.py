"""Bitmasks representing sets of days within a month. The least significant bit is the 1st.

Use ``bit_or`` to union masks, which aggregates any number of rows in constant space, and
``bit_count`` to count their days.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName

# Multiplying a 7-bit weekday mask by this repeats it across six weeks.
_SIX_WEEKS_MASK = sum(1 << 7 * week for week in range(6))


def weekday_mask(weekdays: Iterable[int]) -> int:
    """Encode weekday numbers (0 = Monday) as a 7-bit mask."""
    return sum(1 << weekday for weekday in set(weekdays))


MONDAY_TO_SATURDAY = weekday_mask(range(6))


def day_range_mask(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the mask for ``start`` to ``end`` inclusive. Both must be in the same month."""
    return bit(F.dayofmonth(end)) - bit(F.dayofmonth(start) - 1)


def count_on_weekdays(
    day_mask: Column, month: ColumnOrName, week_mask: Column | int
) -> Column:
    """Count the days in a month's ``day_mask`` that fall on the weekdays in ``week_mask``."""
    month_mask = F.call_function(
        "shiftright", F.lit(week_mask) * _SIX_WEEKS_MASK, F.weekday(month)
    )
    return F.bit_count(day_mask.bitwiseAND(month_mask))


def bit(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
