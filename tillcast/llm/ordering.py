"""Running totals over arbitrarily large groups, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def range_bucket_count(df: DataFrame) -> int:
    """Return a bucket count large enough to spread even a single group across all tasks."""
    return _BUCKETS_PER_PARTITION * get_shuffle_partitions(df)


def hash_range_bucket(hash_col: Column, n_buckets: int) -> Column:
    """Map a 64-bit hash to an equal-width range bucket, preserving order."""
    return F.floor(hash_col.cast("double") * (n_buckets / 2.0**64))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    groups: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all preceding rows in the same group.

    ``df`` must have a range bucket column ``cell`` that is non-decreasing along ``order``. Each
    bucket is sorted independently and offset by the totals of the preceding buckets, so no task
    sorts an entire group. ``df`` is scanned twice, and its group keys must not be null.
    """
    bucket_keys = [*groups, "cell"]

    def sum_preceding(column: Column, window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - column

    group_window = Window.partitionBy(*groups).orderBy("cell")
    bucket_window = Window.partitionBy(*bucket_keys)
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("cell_total"))
        .select(
            *bucket_keys,
            sum_preceding(F.col("cell_total"), group_window).alias("cell_start")
        )
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(
            output_col,
            F.col("cell_start") + sum_preceding(weight, bucket_window.orderBy(*order)),
        )
        .drop("cell", "cell_start")
    )
