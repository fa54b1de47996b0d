"""Type inference for CSV columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.values import parse_date, parse_integer, parse_number
from tillcast.sources.csv import quoted_column, read_csv
from tillcast.sources.schemas import MALFORMED_COLUMN, ParseOptions

# One bit flag per candidate type, narrowest first.
_TYPE_FLAGS = {"integer": 1, "double": 2, "date": 4}
_SPARK_TYPES = {
    "integer": "bigint",
    "double": "double",
    "date": "date",
    "string": "string",
}


def infer_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """Profile a CSV file with a header but no declared schema; see :func:`infer_column_types`."""
    return infer_column_types(read_csv(spark, path).drop(MALFORMED_COLUMN))


def cast_to_inferred_types(df: DataFrame, parse_options: ParseOptions) -> DataFrame:
    """Cast each string column to its inferred type."""
    names = [name for name in df.columns if name != MALFORMED_COLUMN]
    normalized = {
        name: parse_options.standard(quoted_column(name), is_date=True)
        for name in names
    }
    profiles = infer_column_types(
        df.drop(MALFORMED_COLUMN).withColumns(normalized)
    ).collect()
    return df.withColumns(
        {
            name: parse_options.standard(quoted_column(name), dtype == "date").try_cast(
                _SPARK_TYPES[dtype]
            )
            for name, dtype, _ in profiles
        }
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Count each string column's non-empty values and infer the narrowest type that fits them all.

    The possible types are ``integer``, ``double``, ``date`` and ``string``. This is stricter than
    Spark's built-in inference, which treats ``2024-7`` as a timestamp: it shows which columns the
    library's readers can cast losslessly. All columns are profiled in a single pass.
    """
    profiles = []
    for name in df.columns:
        value = quoted_column(name)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                _narrowest_type(F.bit_and(_compatible_type_flags(value))).alias(
                    "inferred_kind"
                ),
                F.count_if(value != "").alias("filled_values"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _compatible_type_flags(value: Column) -> Column:
    return (
        F.when(parse_date(value).isNotNull(), _TYPE_FLAGS["date"])
        .when(
            parse_integer(value, "bigint").isNotNull(),
            _TYPE_FLAGS["integer"] | _TYPE_FLAGS["double"],
        )
        .when(parse_number(value).isNotNull(), _TYPE_FLAGS["double"])
        .when(value != "", 0)
    )


def _narrowest_type(flags: Column) -> Column:
    candidates = [
        F.when(flags.bitwiseAND(bit) != 0, dtype) for dtype, bit in _TYPE_FLAGS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
