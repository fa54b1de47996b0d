"""Selling days lost to reinvestment projects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start, months_apart, selling_days
from tillcast.operators.calendar import with_analogue
from tillcast.operators.conform import MONTH_KEY
from tillcast.operators.rows import explode_range, merge_max_by_month


def with_project_durations(projects: DataFrame) -> DataFrame:
    """Add each typed project's duration in selling days, calendar days and calendar months.

    A project with a missing date defaults to one selling day.
    """
    has_dates = F.col("shutdown").isNotNull() & F.col("reopen").isNotNull()
    return projects.withColumns(
        {
            "selling_days": F.when(
                has_dates, selling_days("shutdown", "reopen")
            ).otherwise(1),
            "days_between": F.datediff("reopen", "shutdown"),
            "months_apart": months_apart("shutdown", "reopen"),
        }
    )


def project_months(
    projects: DataFrame, month_range: tuple[Column, Column] | None = None
) -> DataFrame:
    """Explode each conformed project into one row per ``month`` that it overlaps.

    ``month_range`` gives the first and last month to generate. This limits the output for
    open-ended projects, which span thousands of months.
    """
    first_offset = F.lit(0)
    last_offset = F.col("month_span")
    if month_range is not None:
        first_offset = F.greatest(
            first_offset, months_apart("shutdown", month_range[0])
        )
        last_offset = F.least(last_offset, months_apart("shutdown", month_range[1]))
    with_span = projects.withColumn("month_span", months_apart("shutdown", "reopen"))
    return explode_range(with_span, "month_offset", first_offset, last_offset).select(
        *projects.columns,
        F.add_months(month_start("shutdown"), "month_offset").alias("month"),
        "month_offset",
        "month_span",
    )


def closed_interval() -> tuple[Column, Column]:
    """Return the first and last day of a project's closure, clipped to ``month``."""
    return F.greatest("shutdown", "month"), F.least("reopen", F.last_day("month"))


def expand_closure_months(
    projects: DataFrame, month_range: tuple[Column, Column] | None = None
) -> DataFrame:
    """Return the :func:`project_months` rows with each closure's coverage of the month.

    ``whole`` is true for months strictly between the shutdown and reopening months. In the first
    and last month, ``covered`` is the number of selling days within the closure.
    """
    is_full_month = F.col("month_offset").between(1, F.col("month_span") - 1)
    covered_days = F.when(~is_full_month, selling_days(*closed_interval()))
    return project_months(projects, month_range).select(
        *MONTH_KEY, is_full_month.alias("whole"), covered_days.alias("covered")
    )


def closure_loss(is_full_month: Column, covered_days: Column) -> Column:
    """Return the selling days lost in a month: the maximum across its projects, not the sum.

    The arguments are the month's maximum ``whole`` and ``covered`` values from
    :func:`expand_closure_months`. A full-month closure loses ``days_max``, which may be null.
    """
    return F.when(~is_full_month, covered_days).when(
        is_full_month & F.isnotnull("days_max"), F.greatest("days_max", covered_days)
    )


def days_lost(projects: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute selling days lost to conformed projects per location and month with an analogue."""
    return with_analogue(
        merge_max_by_month(expand_closure_months(projects)), calendar
    ).select(
        *MONTH_KEY, closure_loss(F.col("whole"), F.col("covered")).alias("days_lost")
    )
