"""Helpers to union DataFrames, explode ranges and collect monthly rows into maps."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName, as_column
from tillcast.operators.conform import MONTH_KEY


def create_single_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single row of constants. Unlike ``createDataFrame``, it starts no Python workers."""
    return spark.range(0, 1, numPartitions=1).select().withColumns(values)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def merge_max_by_month(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames into one row per location and month, taking the max of every other column.

    This deduplicates and joins the inputs in a single shuffle.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    value_cols = [name for name in unioned.columns if name not in MONTH_KEY]
    return unioned.groupBy(MONTH_KEY).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def explode_range(
    df: DataFrame, output_col: str, start: ColumnOrName | int, end: ColumnOrName | int
) -> DataFrame:
    """Explode each row over the integers ``start`` to ``end`` inclusive, stored in ``output_col``.

    Rows with a null bound or an empty range are dropped; an unguarded ``sequence`` counts down.
    """
    start, end = (
        F.lit(bound) if isinstance(bound, int) else as_column(bound)
        for bound in (start, end)
    )
    return df.withColumn(
        output_col, F.explode(F.when(start <= end, F.sequence(start, end)))
    )


def pack_months(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Collect each key's rows into ``output_col``, a map from ``month`` to a struct of the rest.

    The input must have one row per key and month, so map size is bounded by the calendar regardless
    of the key's raw row count. The map is joined to a request before it is exploded into months
    and looked up afterwards, which avoids shuffling the exploded rows.
    """
    values = F.struct(
        *(column for column in df.columns if column not in (*keys, "month"))
    )
    entries = F.collect_list(F.struct("month", values))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias(output_col))
