"""Parsers for raw values. Invalid values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName, as_column

NULL_SPELLINGS = ("", "null")
LOCATION_WIDTH = 5

# Full-match patterns. Spark's casts alone are too lenient: they accept '2024-7' and '1d'.
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\z"
)


def clean_text(column: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert empty or ``"null"`` strings to null."""
    text = F.trim(column)
    return F.when(~text.isin(*NULL_SPELLINGS), text)


def location_key(column: ColumnOrName) -> Column:
    """Zero-pad a location number to five characters. Longer values are never truncated."""
    text = F.trim(column)
    return F.when(F.length(text) >= LOCATION_WIDTH, text).when(
        ~text.isin(*NULL_SPELLINGS), F.lpad(text, LOCATION_WIDTH, "0")
    )


def parse_date(column: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _parse(column, DATE_PATTERN, "date")


def parse_month(column: ColumnOrName) -> Column:
    """Parse a date and truncate it to the first day of its month."""
    return F.trunc(parse_date(column), "month")


def parse_integer(column: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed string of digits as ``data_type``, returning null on overflow."""
    return _parse(column, INTEGER_PATTERN, data_type)


def parse_number(column: ColumnOrName) -> Column:
    """Parse a double in decimal or scientific notation, including NaN and infinities."""
    return _parse(column, NUMBER_PATTERN, "double")


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(column)
    return F.when(F.abs(number) < float("inf"), number)


def _parse(column: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = F.trim(column)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
