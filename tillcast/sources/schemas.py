"""Declared schemas of the raw inputs.

Location numbers and dates are read as strings: inference would drop leading zeros, and a single
unparseable date would change the type of its whole column.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillcast.functions.values import clean_text, parse_integer, parse_number

_STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "sales_days_future": _build_schema(
        loc_num=_STRING,
        date_forecast=_STRING,
        open_date=_STRING,
        close_date=_STRING,
        location_type_code=_STRING,
        price_group=_STRING,
        months_predict=IntegerType(),
    ),
    "sales_monthly": _build_schema(
        loc_num=_STRING,
        month=_STRING,
        days=IntegerType(),
        open_date=_STRING,
        inflation_factor_ending=DoubleType(),
        loaded_at=TimestampNTZType(),
    ),
    "reinvestment_projects": _build_schema(
        loc_num=_STRING, shutdown=_STRING, reopen=_STRING
    ),
    "cannibalization": _build_schema(loc_num=_STRING, month=_STRING, gocf=DoubleType()),
    "reinvest_factors": _build_schema(
        loc_num=_STRING, month=_STRING, factor=DoubleType()
    ),
    "price_changes": _build_schema(loc_num=_STRING, inc=DoubleType()),
    "delivery_lines": _build_schema(
        line_id=LongType(),
        file_name=_STRING,
        arrived_at=TimestampNTZType(),
        line_no=IntegerType(),
        line_text=_STRING,
    ),
}

PRICE_CALENDAR_SCHEMA = _build_schema(
    loc_num=_STRING, effective=_STRING, inc=DoubleType()
)

# The load time is only needed for restated history, and requests may omit their forecast horizon.
OPTIONAL_COLUMNS = frozenset({"loaded_at", "months_predict"})

DATE_COLUMNS = frozenset(
    {
        "date_forecast",
        "open_date",
        "close_date",
        "month",
        "shutdown",
        "reopen",
        "effective",
    }
)

# Holds the raw text of a malformed row. All other columns of that row are null.
MALFORMED_COLUMN = "malformed_row"

_DATE_PARTS = {
    "yyyy": r"(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
}


@dataclass(frozen=True)
class ParseOptions:
    """Source-specific null markers and date formats, accepted in addition to the defaults.

    Attributes:
        missing: Case-sensitive strings to treat as null, such as ``NA``.
        date_layouts: Date formats made of ``yyyy``, ``MM``, ``dd`` and separators.
    """

    missing: Sequence[str] = ()
    date_layouts: Sequence[str] = ()

    def __post_init__(self) -> None:
        for layout in self.date_layouts:
            if sorted(re.findall(r"yyyy|MM|dd|\w", layout)) != sorted(_DATE_PARTS):
                raise ValueError(
                    f"The date layout {layout!r} needs yyyy, MM and dd, once each"
                )

    def standard(self, text: Column, is_date: bool = False) -> Column:
        """Replace null markers with null and, if ``is_date``, normalize dates to ``yyyy-MM-dd``."""
        date_candidates = []
        for layout in self.date_layouts if is_date else ():
            date_regex = re.sub(
                "|".join(_DATE_PARTS),
                lambda match: _DATE_PARTS[match[0]],
                re.escape(layout),
            )
            pattern = rf"^ *{date_regex} *\z"
            iso_date = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
            date_candidates.append(F.when(text.rlike(pattern), iso_date))
        value = F.coalesce(*date_candidates, text) if date_candidates else text
        return (
            F.when(~F.trim(text).isin(*self.missing), value) if self.missing else value
        )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_name: str,
    parse_options: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Select the schema's columns by name, cast them, and add ``malformed_row``.

    A row is malformed if it is already flagged as such or has a value that can't be cast. Typed
    input is handled the same way as string input.

    Raises:
        ValueError: A required column is missing.
    """
    dtypes = dict(df.dtypes)
    if missing := [
        name for name in schema.names if name not in {*dtypes, *OPTIONAL_COLUMNS}
    ]:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")
    cast_columns, presence_flags = {}, {}
    for field in schema:
        cast_columns[field.name], source = _cast_field(
            field, dtypes.get(field.name), parse_options
        )
        if source is not None:
            presence_flags[field.name] = source.isNotNull()

    malformed_exprs = [F.col(MALFORMED_COLUMN)] if MALFORMED_COLUMN in dtypes else []
    typed_df = df.select(
        *(value.alias(name) for name, value in cast_columns.items()),
        *(
            is_present.alias(f"has_{name}")
            for name, is_present in presence_flags.items()
        ),
        F.struct(*(name for name in schema.names if name in dtypes)).alias("as_given"),
        *malformed_exprs,
    )
    if presence_flags:
        cast_failures = (
            F.col(f"has_{name}") & F.isnull(name) for name in presence_flags
        )
        malformed_exprs.append(
            F.when(reduce(or_, cast_failures), F.to_json("as_given"))
        )
    flagged_df = typed_df.select(
        *cast_columns,
        F.coalesce(*malformed_exprs, F.lit(None).cast(_STRING)).alias(MALFORMED_COLUMN),
    )
    null_if_malformed = {
        name: F.when(F.isnull(MALFORMED_COLUMN), F.col(name)) for name in cast_columns
    }
    return flagged_df.withColumns(null_if_malformed) if malformed_exprs else flagged_df


def _cast_field(
    field: StructField, source_type: str | None, parse_options: ParseOptions
) -> tuple[Column, Column | None]:
    """Return the column cast to its declared type, plus the source value if the cast can fail."""
    value = F.col(field.name)
    target_type = field.dataType.simpleString()
    if source_type is None:
        return F.lit(None).cast(target_type), None
    if source_type == "string":
        value = parse_options.standard(value, field.name in DATE_COLUMNS)
    if source_type == target_type:
        return value, None
    if target_type == "string":
        return (
            F.to_date(value) if source_type.startswith("timestamp") else value
        ).cast(target_type), None
    if source_type != "string":
        return value.try_cast(target_type), value
    if target_type in ("int", "bigint"):
        return parse_integer(value, target_type), clean_text(value)
    return (
        parse_number(value) if target_type == "double" else value.try_cast(target_type)
    ), clean_text(value)
