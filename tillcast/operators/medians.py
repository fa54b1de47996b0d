"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A quantile sketch of this accuracy has a relative rank error of at most 1/10,000, so these
# quantiles are guaranteed to bound the middle values.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BOUND_QUANTILES = [0.4997, 0.5003]


def median_low_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact median per group of a low-cardinality column, such as a day count.

    Only one row per group and value is shuffled. See :func:`median_from_histogram`.
    """
    return median_from_histogram(
        df.groupBy(*keys, value_col).count(), keys, value_col, output_col, *extra_aggs
    )


def median_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact median per group from a histogram with value frequencies in ``count``.

    For an even number of values, the median is the mean of the middle two. Nulls are ignored, and
    an all-null group returns null. ``extra_aggs`` are additional aggregates over the histogram.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    weight = F.when(F.col(value_col).isNotNull(), F.col("count"))
    ranked = histogram.withColumns(
        {
            "rank": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "size": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    value = F.col(value_col).cast("double")
    midpoint_offset = 2 * F.col("rank") - F.col("size")
    lower = F.min(F.when(midpoint_offset >= 0, value))
    upper = F.min(F.when(midpoint_offset > 0, value))
    return ranked.groupBy(*keys).agg(
        ((lower + upper) / 2).alias(output_col), *extra_aggs
    )


def approx_median_bounds(value_col: str) -> Column:
    """Aggregate tight lower and upper bounds on the median using a mergeable quantile sketch."""
    return F.percentile_approx(value_col, _MEDIAN_BOUND_QUANTILES, _SKETCH_ACCURACY)


def clamp_to_median_bounds(value_col: str, bounds_col: str) -> Column:
    """Clamp a non-null value to its group's :func:`approx_median_bounds`.

    Clamping preserves the median and maps all but about 0.1% of values to one of the bounds,
    making a continuous column suitable for :func:`median_low_cardinality`.
    """
    return F.least(F.greatest(value_col, F.col(bounds_col)[0]), F.col(bounds_col)[1])
