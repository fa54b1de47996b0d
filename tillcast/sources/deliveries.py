"""Line-level parsing of delivered history files.

Each line is parsed independently, so a delivery of any size is distributed across all tasks and
the same code works for batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import (
    clean_text,
    finite,
    location_key,
    parse_date,
    parse_integer,
    parse_month,
    parse_number,
)
from tillcast.sources.csv import field_value, split_fields

FIELDS = ("loc_num", "month", "days", "open_date", "inflation_factor_ending")
DELIVERY_KEY = ["file_name", "arrived_at"]
OUTCOMES = ("loaded", "skipped", "malformed", "keyless", "unsupported")
REJECTED_OUTCOMES = ("malformed", "keyless", "unsupported")

_JSON_SCHEMA = (
    "loc_num string, month string, days int, open_date string, "
    "inflation_factor_ending double, unparsed string"
)
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed history fields and an ``outcome`` to delivered lines.

    A line is ``unsupported`` if its file is neither CSV nor JSON Lines, ``skipped`` if it is
    blank or a CSV header, ``malformed`` if it doesn't match the schema, ``keyless`` if it lacks a
    location or month, and ``loaded`` otherwise. Fields are populated only for the last two.
    """
    line_format = _detect_line_format()
    is_skipped = _is_skipped(line_format)
    is_csv = ~is_skipped & (line_format == "csv")
    is_json = ~is_skipped & (line_format == "json")
    parsed_df = lines.withColumns(
        {
            "csv": F.when(is_csv, split_fields("line_text", len(FIELDS))),
            "json": F.when(
                is_json, F.from_json("line_text", _JSON_SCHEMA, _JSON_OPTIONS)
            ),
        }
    ).withColumn(
        "record",
        F.coalesce(_parse_csv_record(F.col("csv")), _parse_json_record(F.col("json"))),
    )
    typed_df = parsed_df.withColumns(
        {
            "loc_num": location_key("record.loc_num"),
            "month": parse_month("record.month"),
            "days": F.col("record.days"),
            "open_date": parse_date("record.open_date"),
            "inflation_factor_ending": finite("record.factor"),
        }
    )
    outcome = (
        F.when(line_format.isNull(), "unsupported")
        .when(is_skipped, "skipped")
        .when(F.col("record").isNull(), "malformed")
        .when(F.col("loc_num").isNull() | F.col("month").isNull(), "keyless")
        .otherwise("loaded")
    )
    return typed_df.select(*lines.columns, *FIELDS, outcome.alias("outcome"))


def parse_data_lines(lines: DataFrame, file_format: str) -> DataFrame:
    """Parse the data lines of one format (``csv`` or ``json``) and flag the malformed ones."""
    line_format = _detect_line_format()
    return parse_lines(
        lines.filter((line_format == file_format) & ~_is_skipped(line_format))
    ).select("line_id", (F.col("outcome") == "malformed").alias("malformed"), *FIELDS)


def loaded_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the loaded history rows from :func:`parse_lines`, with their source metadata."""
    return parsed_df.filter(F.col("outcome") == "loaded").select(
        "line_id", *DELIVERY_KEY, *FIELDS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_df.filter(F.col("outcome").isin(*REJECTED_OUTCOMES)).select(
        "line_id",
        *DELIVERY_KEY,
        "line_no",
        "line_text",
        F.col("outcome").alias("reason"),
    )


def count_delivery_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count each delivery's lines by outcome."""
    return parsed_df.groupBy(DELIVERY_KEY).agg(
        *(
            F.count_if(F.col("outcome") == name).alias(f"{name}_lines")
            for name in OUTCOMES
        )
    )


def _detect_line_format() -> Column:
    # Avoid lower(): loading its Unicode case tables takes several seconds on every executor.
    name = F.col("file_name")
    return F.when(name.rlike(r"(?i)\.csv\z"), "csv").when(
        name.rlike(r"(?i)\.json\z"), "json"
    )


def _is_skipped(line_format: Column) -> Column:
    is_blank = F.col("line_text").isNull() | (F.trim("line_text") == "")
    return is_blank | ((line_format == "csv") & (F.col("line_no") == 1))


def _parse_csv_record(raw_fields: Column) -> Column:
    fields = {
        name: field_value(F.get(raw_fields, index)) for index, name in enumerate(FIELDS)
    }
    days = parse_integer(fields["days"])
    factor = parse_number(fields["inflation_factor_ending"])
    is_valid = (days.isNotNull() | clean_text(fields["days"]).isNull()) & (
        factor.isNotNull() | clean_text(fields["inflation_factor_ending"]).isNull()
    )
    return _build_record(fields, raw_fields.isNotNull() & is_valid, days, factor)


def _parse_json_record(fields: Column) -> Column:
    # from_json ignores anything after the first object, such as a second object following a
    # missing newline. Detect this by wrapping the line in an array and counting its elements.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "line_text", F.lit("]"))) == 1
    )
    is_valid = (
        fields["unparsed"].isNull()
        & is_single_value
        & F.col("line_text").rlike(r"\}\s*\z")
    )
    factor = fields["inflation_factor_ending"]
    return _build_record(fields, fields.isNotNull() & is_valid, fields["days"], factor)


def _build_record(
    fields: Column | dict, is_valid: Column, days: Column, factor: Column
) -> Column:
    """Build the record struct shared by both formats, or return null for a malformed line."""
    return F.when(
        is_valid,
        F.struct(
            *(fields[name].alias(name) for name in ("loc_num", "month", "open_date")),
            days.alias("days"),
            factor.alias("factor"),
        ),
    )
