"""Planning reports derived from the forecast.

Per-request aggregations run in the partition that generates the request's months, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join
from tillcast.functions.dates import reported_month
from tillcast.operators.age import age_group, age_years
from tillcast.operators.conform import MONTH_KEY, REQUEST_KEY
from tillcast.operators.horizon import get_latest_requests
from tillcast.plans.forecast import ForecastPlan


def year_num() -> Column:
    return F.year("month").alias("year_num")


def compute_yearly_totals(forecast: DataFrame) -> DataFrame:
    """Sum selling days by request and year, with the year-end price level and age group."""
    return forecast.groupBy(*REQUEST_KEY, year_num()).agg(
        F.count("*").alias("month_count"),
        F.sum("days").alias("total_days"),
        F.max_by("inflation_factor", "month").alias("last_inflation_factor"),
        age_group(age_years(F.max("age"))).alias("last_age_group"),
    )


def rollup_forecast(forecast: DataFrame) -> DataFrame:
    """Compute totals and means per forecast date by year and location type, with all subtotals.

    A location has one request per date, so counting requests avoids a distinct count. In subtotals
    across years, a request is counted only in its first year.
    """
    mean_columns = {
        "mean_inflation": "inflation_factor",
        "mean_gocf": "gocf",
        "mean_reinvestment": "reinvestment_factor",
    }
    request_years = (
        forecast.groupBy(*REQUEST_KEY, "location_type_code", year_num())
        .agg(
            F.count("*").alias("months"),
            F.sum("days").alias("days"),
            *(F.sum(name).alias(f"{name}_sum") for name in mean_columns.values()),
            *(F.count(name).alias(f"{name}_count") for name in mean_columns.values()),
        )
        .withColumn(
            "nth_year",
            F.row_number().over(Window.partitionBy(REQUEST_KEY).orderBy("year_num")),
        )
    )
    date_col = "date_forecast"
    year_col = "year_num"
    type_col = "location_type_code"
    location_count = F.when(F.grouping(year_col) == 0, F.count("*")).otherwise(
        F.count_if(F.col("nth_year") == 1)
    )
    return request_years.groupingSets(
        [
            [date_col, year_col, type_col],
            [date_col, year_col],
            [date_col, type_col],
            [date_col],
        ],
        date_col,
        year_col,
        type_col,
    ).agg(
        location_count.alias("locations"),
        F.sum("months").alias("location_months"),
        F.sum("days").alias("total_days"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(alias)
            for alias, name in mean_columns.items()
        ),
    )


def summarize_age_segments(forecast: DataFrame) -> DataFrame:
    """Summarize location counts, openings and selling days by forecast date, month and age group."""
    total_locations = F.sum("locations").over(
        Window.partitionBy("date_forecast", "month")
    )
    return (
        forecast.groupBy("date_forecast", "month", "age_group")
        .agg(
            F.count("*").alias("locations"),
            F.count_if(F.col("age") == 0).alias("openings"),
            F.sum("days").alias("total_days"),
        )
        .withColumn("fleet_share", F.col("locations") / total_locations)
    )


def build_days_bridge(months: DataFrame) -> DataFrame:
    """Reconcile analogue selling days to forecast selling days by forecast date and year."""
    analogue_days, capped_days, days = (
        F.col(name).cast("bigint") for name in ("days_max", "capped_days", "days")
    )
    deductions = F.col("project_cut") + F.col("opening_cut") + F.col("closing_cut")
    steps = {
        "analogue_days": analogue_days,
        "cap_days": analogue_days - capped_days,
        "project_days": "project_cut",
        "opening_days": "opening_cut",
        "closing_days": "closing_cut",
        "floor_days": days - (capped_days - deductions),
        "total_days": days,
    }
    return (
        months.filter(F.col("days_max").isNotNull())
        .groupBy("date_forecast", year_num())
        .agg(*(F.sum(step).alias(name) for name, step in steps.items()))
    )


def build_sales_bridge(forecast: DataFrame) -> DataFrame:
    """Compute the price, cannibalization and reinvestment effects by forecast date and year.

    The effects are applied to selling days in that order. The result, ``weighted_days``, equals
    total sales if every location has daily sales of 1 at price level 1.
    """
    days = F.col("days")
    priced_days = days * F.col("inflation_factor")
    after_cannibalization = priced_days * (1 + F.col("gocf"))
    steps = {
        "total_days": days,
        "price_effect": priced_days - days,
        "cannibalization_effect": priced_days * F.col("gocf"),
        "reinvestment_effect": after_cannibalization * F.col("reinvestment_factor"),
        "weighted_days": after_cannibalization * (1 + F.col("reinvestment_factor")),
    }
    return (
        forecast.filter(steps["weighted_days"].isNotNull())
        .groupBy("date_forecast", year_num())
        .agg(*(F.sum(step).alias(name) for name, step in steps.items()))
    )


def compute_revisions(plan: ForecastPlan) -> DataFrame:
    """Compare each request's months, days and price levels with the location's previous request.

    Each request is replicated once per comparison (at most two) before it is expanded into months.
    Both sides are expanded in their location's partition, so no monthly rows are shuffled.
    """
    forecast_date = F.col("date_forecast")
    location_window = Window.partitionBy("loc_num").orderBy(forecast_date)
    comparisons = F.array(
        F.struct(
            F.lag(forecast_date).over(location_window).alias("older"),
            forecast_date.alias("newer"),
        ),
        F.struct(
            forecast_date.alias("older"),
            F.lead(forecast_date).over(location_window).alias("newer"),
        ),
    )

    def explode_comparisons(requests: DataFrame) -> DataFrame:
        return (
            requests.withColumn("comparisons", comparisons)
            .select(*requests.columns, F.inline("comparisons"))
            .dropna(subset=["older", "newer"])
        )

    comparison_key = ["loc_num", "newer", "older"]
    pivot_columns = [
        F.max(F.when(forecast_date == F.col(side), F.col(name))).alias(f"{side}_{name}")
        for side in ("older", "newer")
        for name in ("month", "days", "inflation_factor")
    ]
    grouped_months = plan.expand(explode_comparisons(plan.prepared)).groupBy(
        *comparison_key, "month"
    )
    old_level = F.col("older_inflation_factor")
    new_level = F.col("newer_inflation_factor")
    counts = {
        "common_months": F.count_if(F.col("older_month") == F.col("newer_month")),
        "added_months": F.count_if(F.col("older_month").isNull()),
        "dropped_months": F.count_if(F.col("newer_month").isNull()),
        "days_change": F.sum(F.col("newer_days") - F.col("older_days")),
    }
    ratio = F.avg(F.when((old_level > 0) & (new_level > 0), new_level / old_level))
    changes = (
        grouped_months.agg(*pivot_columns)
        .groupBy(comparison_key)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            ratio.alias("inflation_ratio"),
        )
    )
    return (
        explode_comparisons(plan.requests.select(REQUEST_KEY))
        .filter(forecast_date == F.col("newer"))
        .join(force_shuffle_join(changes), comparison_key, "left")
        .select(
            *REQUEST_KEY,
            F.col("older").alias("previous_date"),
            *counts,
            "inflation_ratio",
        )
        .fillna(0, list(counts))
    )


def combine_actuals_and_forecast(plan: ForecastPlan) -> DataFrame:
    """Combine each location's actuals and latest forecast into one monthly time series."""
    latest_requests = force_shuffle_join(
        get_latest_requests(plan.by_location(plan.requests))
    )
    actuals = (
        plan.by_location(plan.actuals())
        .join(latest_requests, "loc_num")
        .filter(
            F.col("month") <= reported_month("date_forecast", plan.config.report_day)
        )
        .withColumnRenamed("inflation_factor_ending", "inflation_factor")
    )
    latest_date = F.max("date_forecast").over(Window.partitionBy("loc_num"))
    forecast = plan.expand(
        plan.prepared.withColumn(
            "newest", F.col("date_forecast") == latest_date
        ).filter("newest")
    )

    def label_rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            *MONTH_KEY, F.lit(kind).alias("kind"), "days", "inflation_factor"
        )

    yoy_window = Window.partitionBy("loc_num", "month_num").orderBy("month")
    has_prior_year = F.lag("month").over(yoy_window) == F.add_months("month", -12)
    return (
        label_rows(actuals, "actual")
        .unionByName(label_rows(forecast, "forecast"))
        .withColumn("month_num", F.month("month"))
        .withColumn(
            "days_year_before", F.when(has_prior_year, F.lag("days").over(yoy_window))
        )
        .drop("month_num")
    )
