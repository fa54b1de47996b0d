"""Column-level profiling of the parsed input tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import run_in_parallel
from tillcast.functions.values import (
    clean_text,
    finite,
    location_key,
    parse_date,
    parse_month,
)
from tillcast.operators.rows import union_all
from tillcast.sources.inputs import RawInputs
from tillcast.sources.schemas import DATE_COLUMNS, OPTIONAL_COLUMNS

_TYPES_BY_KIND = {"text": "string", "day": "date", "number": "double"}


def profile_inputs(inputs: RawInputs, tables: Iterable[str]) -> DataFrame:
    """Compute row, non-null and distinct counts and the value range of each required column.

    Invalid and duplicate rows are included, and no defaults are applied. All columns are profiled
    in one pass, in which each task shuffles only its distinct values.
    """
    unpivoted_tables = run_in_parallel(
        inputs.spark, [partial(_unpivot_table, inputs, table) for table in tables]
    )
    has_value = F.isnotnull("text") | F.isnotnull("day") | F.isnotnull("number")
    return (
        union_all(unpivoted_tables)
        .groupBy("table_name", "column_name", *_TYPES_BY_KIND)
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(has_value, F.col("rows")).otherwise(0)).alias("filled_values"),
            F.count_if(has_value).alias("distinct_values"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def _unpivot_table(inputs: RawInputs, table: str) -> DataFrame:
    """Unpivot to one row per cell. A zero-weight placeholder row keeps empty tables in the profile."""
    raw_df = inputs.read(table).drop(*OPTIONAL_COLUMNS)
    placeholder = inputs.spark.range(0, 1, numPartitions=1).toDF("rows")
    cells = F.array(
        *(_build_cell_struct(name, data_type) for name, data_type in raw_df.dtypes)
    )
    return (
        raw_df.withColumn("rows", F.lit(1))
        .unionByName(placeholder, allowMissingColumns=True)
        .select(F.lit(table).alias("table_name"), "rows", F.inline(cells))
    )


def _build_cell_struct(name: str, data_type: str) -> Column:
    if name in DATE_COLUMNS:
        parsed = {"day": parse_month(name) if name == "month" else parse_date(name)}
    elif data_type == "string":
        parsed = {"text": location_key(name) if name == "loc_num" else clean_text(name)}
    else:
        parsed = {"number": finite(F.col(name).cast("double"))}
    values = (
        parsed.get(kind, F.lit(None)).cast(target_type).alias(kind)
        for kind, target_type in _TYPES_BY_KIND.items()
    )
    return F.struct(F.lit(name).alias("column_name"), *values)
