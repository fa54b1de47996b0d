"""Reconstruct point-in-time history for each forecast date without copying it per date.

Forecast dates are indexed in order. Each load is valid from index ``since`` up to, but excluding,
``until``, the first index at which the next load for its month is visible. Calendars are built from
counts of these versions, and each request is joined only to versions of the months it needs.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import broadcast_if_small, materialize, stage_in_pieces
from tillcast.functions.dates import to_timestamp_ntz, reported_month
from tillcast.operators.calendar import select_analogues
from tillcast.operators.conform import MONTH_KEY, PRICED_HISTORY_RULES, REQUEST_KEY
from tillcast.operators.days import has_own_calendar
from tillcast.operators.medians import median_from_histogram
from tillcast.operators.rows import explode_range
from tillcast.operators.settling import deduplicate_by_location
from tillcast.plans.inputs import Inputs
from tillcast.sources.outputs import collect_partition_values


def build_point_in_time_inputs(inputs: Inputs, config: ForecastConfig) -> Inputs:
    """Restrict each request's history and calendar to data loaded before its forecast date.

    Rows without a load timestamp are always visible. Price levels are kept only for anchor months.
    """
    if inputs.loads is None:
        raise ValueError(
            "A stored history has lost its earlier versions; give the raw history"
        )
    requests = materialize(inputs.requests)
    forecast_dates = collect_partition_values(requests, "date_forecast")
    date_array = F.lit(forecast_dates).cast("array<date>")
    # Price levels don't affect a month's days, so null out unused ones before the shuffle.
    anchor_month = F.unix_date(reported_month("date_forecast", config.report_day))
    is_anchor = F.unix_date("month").isin(
        collect_partition_values(requests, anchor_month)
    )
    price_level = F.when(is_anchor, F.col("inflation_factor_ending"))
    loads = inputs.loads.withColumn("inflation_factor_ending", price_level)
    versions = stage_in_pieces(_build_history_versions(loads, forecast_dates))
    history = _select_required_months(requests, versions, date_array, config)
    calendar = _build_point_in_time_calendars(versions, date_array, config)
    return replace(
        inputs, requests=requests, history=history, calendar=calendar, staged=False
    )


def _build_history_versions(loads: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Deduplicate loads per location, month and forecast date, and add validity intervals."""
    rules = replace(
        PRICED_HISTORY_RULES,
        key=[*MONTH_KEY, "since"],
        readers={
            **PRICED_HISTORY_RULES.readers,
            "since": F.col,
        },
    )
    visible_loads = loads.withColumn("since", _count_elapsed_dates(dates)).filter(
        F.col("since") < len(dates)
    )
    valid_until = F.lead("since", default=len(dates)).over(
        Window.partitionBy(MONTH_KEY).orderBy("since")
    )
    return (
        deduplicate_by_location(rules, visible_loads)
        .withColumn("until", valid_until)
        .drop("loaded_at")
    )


def _count_elapsed_dates(dates: Sequence[date], offset: int = 0) -> Column:
    """Count the sorted dates that start at or before ``loaded_at``, using binary search."""
    if not dates:
        return F.lit(offset)
    mid = len(dates) // 2
    upper_count = _count_elapsed_dates(dates[mid + 1 :], offset + mid + 1)
    is_in_upper_half = F.col("loaded_at") >= to_timestamp_ntz(dates[mid])
    return F.when(is_in_upper_half, upper_count).otherwise(
        _count_elapsed_dates(dates[:mid], offset)
    )


def _build_point_in_time_calendars(
    versions: DataFrame, date_array: Column, config: ForecastConfig
) -> DataFrame:
    version_counts = versions.groupBy("month", "days", "since", "until").count()
    histograms = (
        explode_range(version_counts, "number", "since", F.col("until") - 1)
        .withColumn("date_forecast", F.get(date_array, "number"))
        .filter(F.col("month") <= reported_month("date_forecast", config.report_day))
        .groupBy("date_forecast", "month", "days")
        .agg(F.sum("count").alias("count"))
    )
    return select_analogues(
        median_from_histogram(
            histograms, ["date_forecast", "month"], "days", "median_days"
        )
    )


def _select_required_months(
    requests: DataFrame, versions: DataFrame, date_array: Column, config: ForecastConfig
) -> DataFrame:
    """Select each request's anchor month, or its location's full history if its days are capped."""
    indexed_requests = requests.withColumn(
        "number", F.array_position(date_array, F.col("date_forecast")) - 1
    )
    anchor_month = reported_month("date_forecast", config.report_day)
    uncapped_requests = indexed_requests.filter(~has_own_calendar()).withColumn(
        "month", anchor_month
    )
    capped_requests = indexed_requests.filter(has_own_calendar())
    # Filter out unused versions before the joins. Distinct months are few enough to broadcast.
    anchor_months = F.broadcast(uncapped_requests.select("month").distinct())
    locations = broadcast_if_small(
        capped_requests.select("loc_num"), capped_requests.count()
    )
    return (
        uncapped_requests.join(
            versions.join(anchor_months, "month", "left_semi"), MONTH_KEY
        )
        .unionByName(
            capped_requests.join(
                versions.join(locations, "loc_num", "left_semi"), "loc_num"
            )
        )
        .filter("since <= number and number < until")
        .select(*REQUEST_KEY, "month", "days", "inflation_factor_ending")
    )
