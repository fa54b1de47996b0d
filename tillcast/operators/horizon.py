"""Forecast horizon operators that determine the months to forecast for each request.

Months are indexed by ``months_out``: 1 is the month of the forecast date and 0 is the previous
month, which is also forecast until its actuals are reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import force_shuffle_join, enable_skew_join
from tillcast.functions import ColumnOrName, as_column
from tillcast.functions.dates import month_start, months_apart, selling_days
from tillcast.operators.calendar import with_analogue
from tillcast.operators.conform import FAR_FUTURE, REQUEST_KEY
from tillcast.operators.rows import explode_range

TIMELINE_KEY = ["date_forecast", "months_out"]
# Requests with equal values in these columns have the same forecast months.
HORIZON_SPAN_COLUMNS = ["date_forecast", "first_out", "last_out"]

# Output columns for enriched requests.
ENRICHED_COLUMNS = [
    *REQUEST_KEY,
    "start_offset",
    "horizon_months",
    "month_open",
    "month_close",
    "days_before_open",
    "days_after_close",
]


def with_horizon(requests: DataFrame, config: ForecastConfig) -> DataFrame:
    """Fill null ``months_predict`` values with the configured horizon."""
    return requests.fillna({"months_predict": config.horizon_months})


def enrich_requests(requests: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add opening, closing and horizon columns to each conformed request.

    ``first_out`` and ``last_out`` are the first and last month to forecast; the range is empty if
    ``first_out > last_out``. ``open_out`` is the opening month. A closing beyond
    ``closing_vision_months`` is treated as unknown, so ``month_close`` is set to ``FAR_FUTURE``.
    ``days_before_open`` and ``days_after_close`` include the opening and closing day.
    """
    closing_is_known = F.col("close_date") < F.add_months(
        "date_forecast", config.closing_vision_months
    )
    start_offset = F.col("start_offset")
    enriched = with_horizon(requests, config).withColumns(
        {
            "start_offset": -(F.dayofmonth("date_forecast") < config.report_day).cast(
                "int"
            ),
            "month_open": month_start("open_date"),
            "open_out": months_out("open_date"),
            "month_close": F.when(
                closing_is_known, month_start("close_date")
            ).otherwise(FAR_FUTURE),
            "days_before_open": selling_days(month_start("open_date"), "open_date"),
            "days_after_close": selling_days("close_date", F.last_day("close_date")),
        }
    )
    return enriched.withColumns(
        {
            "horizon_months": F.col("months_predict") - start_offset,
            "first_out": F.greatest(start_offset + 1, "open_out"),
            "last_out": F.least("months_predict", months_out("month_close")),
        }
    )


def has_forecast_months() -> Column:
    """Return whether an enriched request's location is open in any month of its horizon."""
    return F.col("first_out") <= F.col("last_out")


def get_latest_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return each location's latest ``date_forecast`` and the given ``columns`` of that request."""
    latest_request = F.max(F.struct("date_forecast", *columns)).alias("newest")
    return requests.groupBy("loc_num").agg(latest_request).select("loc_num", "newest.*")


def months_out(month: ColumnOrName) -> Column:
    return months_apart("date_forecast", month) + 1


def month_at_offset(offset: ColumnOrName) -> Column:
    """Convert a horizon offset to its calendar month; the inverse of :func:`months_out`."""
    return F.add_months(month_start("date_forecast"), as_column(offset) - 1)


def explode_horizon_offsets(requests: DataFrame) -> DataFrame:
    """Explode enriched requests into one row per ``months_out`` in which the location is open."""
    return explode_range(requests, "months_out", "first_out", "last_out")


def horizon_months(requests: DataFrame) -> DataFrame:
    """Apply :func:`explode_horizon_offsets` and add the calendar ``month``."""
    return explode_horizon_offsets(requests).withColumn(
        "month", month_at_offset("months_out")
    )


def build_horizon_days(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the :func:`horizon_months` rows that have a calendar analogue, with its day counts."""
    return with_analogue(horizon_months(requests), calendar)


def count_requests_by_month(requests: DataFrame) -> DataFrame:
    """Count the ``requests`` that cover each month, per forecast date.

    Requests with the same first and last month are aggregated before exploding, so the exploded
    row count depends on the calendar rather than the number of locations.
    """
    return (
        explode_horizon_offsets(requests.groupBy(HORIZON_SPAN_COLUMNS).count())
        .groupBy(TIMELINE_KEY)
        .agg(F.sum("count").alias("requests"))
        .withColumn("month", month_at_offset("months_out"))
    )


def timeline(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each date's requested months that have a calendar analogue, with its day counts."""
    return with_analogue(count_requests_by_month(requests).drop("requests"), calendar)


def along_timeline(
    requests: DataFrame, months: DataFrame, broadcast: bool
) -> DataFrame:
    """Inner join the rows of :func:`explode_horizon_offsets` to the ``months`` of a timeline.

    A timeline too large to ``broadcast`` is collected into one array per forecast date and joined
    to the requests before exploding. Neither strategy shuffles the exploded rows.
    """
    if not broadcast:
        month = F.struct(*(name for name in months.columns if name != "date_forecast"))
        packed = months.groupBy("date_forecast").agg(
            F.collect_list(month).alias("timeline")
        )
        return (
            requests.join(force_shuffle_join(enable_skew_join(packed)), "date_forecast")
            .select(*requests.columns, F.inline("timeline"))
            .filter(F.col("months_out").between(F.col("first_out"), F.col("last_out")))
        )
    # Spark packs two integer join keys into one long for fast lookups, but can't do so with a date.
    epoch_day = F.unix_date("date_forecast")
    timeline_lookup = F.broadcast(
        months.withColumn("day", epoch_day).drop("date_forecast")
    )
    return (
        explode_horizon_offsets(requests.withColumn("day", epoch_day))
        .join(timeline_lookup, ["day", "months_out"])
        .drop("day")
    )
