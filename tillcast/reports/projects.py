"""Reports on closure days and assumed sales lift for reinvestment projects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start, months_apart, selling_days
from tillcast.functions.day_sets import (
    MONDAY_TO_SATURDAY,
    count_on_weekdays,
    day_range_mask,
)
from tillcast.operators.closures import closed_interval, project_months
from tillcast.operators.conform import MONTH_KEY
from tillcast.operators.guards import is_plausible_days


def compute_closure_overlap(projects: DataFrame) -> DataFrame:
    """Compare the longest closure with total closed days in months with multiple projects."""
    closed_days = F.bit_or(day_range_mask(*closed_interval()))
    return (
        project_months(projects)
        .groupBy(MONTH_KEY)
        .agg(
            F.count("*").alias("projects"),
            F.max(selling_days(*closed_interval())).alias("longest_days"),
            count_on_weekdays(closed_days, "month", MONDAY_TO_SATURDAY).alias(
                "covered_days"
            ),
        )
        .filter(F.col("projects") > 1)
        .withColumn("understated_days", F.col("covered_days") - F.col("longest_days"))
    )


def merge_closure_intervals(projects: DataFrame) -> DataFrame:
    """Merge each location's overlapping or adjacent ``shutdown`` to ``reopen`` intervals."""
    window = Window.partitionBy("loc_num").orderBy("shutdown", "reopen")
    max_prior_reopen = F.max("reopen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        projects.withColumn("after_gap", F.datediff("shutdown", max_prior_reopen) > 1)
        .withColumn("closure", F.count_if("after_gap").over(window))
        .groupBy("loc_num", "closure")
        .agg(F.min("shutdown").alias("shutdown"), F.max("reopen").alias("reopen"))
        .drop("closure")
    )


def compute_project_overruns(projects: DataFrame, actuals: DataFrame) -> DataFrame:
    """Summarize the frequency and length of closure overruns by planned project duration.

    Overlapping or adjacent projects are merged. A location is due to resume sales in the first
    month that has a week left after the planned reopening. The overrun is the number of consecutive
    reported months with no selling days, starting at the due month and ending before the month of
    the next planned shutdown. Projects are excluded if their due month is unreported or contains
    that shutdown.
    """
    next_shutdown = F.lead("shutdown").over(
        Window.partitionBy("loc_num").orderBy("shutdown")
    )
    due_month = month_start(F.date_add("reopen", 7))
    plan = F.struct(
        due_month.alias("due"),
        months_apart("shutdown", "reopen").alias("planned_months"),
        F.col("next_month"),
    )
    closures = (
        merge_closure_intervals(projects)
        .withColumn("next_month", month_start(next_shutdown))
        .filter(F.coalesce(due_month < F.col("next_month"), F.lit(True)))
        .select("loc_num", due_month.alias("month"), plan.alias("plan"))
    )
    # One window covers both closures and actuals. The default frame includes all rows of a month.
    running_window = Window.partitionBy("loc_num").orderBy("month")
    last_sold = F.max(F.when(F.col("days") > 0, F.col("month"))).over(running_window)
    overrun = F.col("overrun")
    return (
        actuals.filter(is_plausible_days())
        .unionByName(closures, allowMissingColumns=True)
        .withColumns(
            {"plan": F.max("plan").over(running_window), "last_sold": last_sold}
        )
        .select("loc_num", "month", "days", "last_sold", "plan.*")
        .dropna(subset=["days", "due"])
        .filter("next_month is null or month < next_month")
        .groupBy("loc_num", "due", "planned_months")
        .agg(
            F.min("month").alias("first_reported"),
            F.count_if(F.expr("last_sold is null or last_sold < due")).alias("overrun"),
        )
        .filter("first_reported = due")
        .groupBy("planned_months")
        .agg(
            F.count("*").alias("projects"),
            F.count_if(overrun > 0).alias("overrun_projects"),
            F.sum(overrun).alias("overrun_months"),
            F.max(overrun).cast("int").alias("longest_overrun"),
        )
    )


def compute_reinvestment_lift_curve(
    projects: DataFrame, factors: DataFrame
) -> DataFrame:
    """Aggregate conformed reinvestment factors by months since the location's latest reopening.

    Reopenings are unioned with the factors and forward-filled in month order, so each factor
    matches at most one project. Unmatched factors are grouped under null.
    """
    reopenings = (
        projects.select("loc_num", month_start("reopen").alias("month"))
        .distinct()
        .withColumn("reopened", F.col("month"))
    )
    # The default window frame includes all rows of the same month.
    latest_reopening = F.max("reopened").over(
        Window.partitionBy("loc_num").orderBy("month")
    )
    return (
        factors.unionByName(reopenings, allowMissingColumns=True)
        .withColumn("reopened", latest_reopening)
        .filter(F.col("factor").isNotNull())
        .groupBy(months_apart("reopened", "month").alias("months_since_reopen"))
        .agg(
            F.count("*").alias("location_months"),
            F.avg("factor").alias("mean_factor"),
            F.min("factor").alias("min_factor"),
            F.max("factor").alias("max_factor"),
        )
    )
