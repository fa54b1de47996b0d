"""Publish a single table with the latest forecast for each location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import stage
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.conform import REQUEST_KEY
from tillcast.operators.horizon import get_latest_requests
from tillcast.plans.forecast import FORECAST_COLUMNS, ForecastPlan
from tillcast.sources.outputs import OutputFolder, Write, collect_partition_values

CURRENT_FORECAST = "current_forecast"
# Tracks the latest forecast date per location, including requests with no forecast months.
CURRENT_REQUESTS = "current_requests"


def publish_current(
    plan: ForecastPlan, batch: DataFrame, output: OutputFolder
) -> JobResult:
    """Upsert the forecasts for a batch of a plan's requests into the published table.

    A request replaces all months for its location unless a newer request is already published.
    The latest requests are resolved first, so only their months are generated and only the
    partitions that gain or lose rows are rewritten.
    """
    incoming = get_latest_requests(batch).withColumnRenamed("date_forecast", "offered")
    with output.update() as update:
        if output.has(CURRENT_REQUESTS):
            existing = output.read(CURRENT_REQUESTS).withColumnRenamed(
                "date_forecast", "held"
            )
            locations = stage(incoming.join(existing, "loc_num", "full"))
        else:
            locations = stage(incoming.withColumn("held", F.lit(None).cast("date")))
        locations = locations.withColumn("date_forecast", F.greatest("offered", "held"))
        upsert_keys = locations.filter(F.col("offered") == F.col("date_forecast"))
        affected_dates = collect_partition_values(
            upsert_keys, F.explode(F.array_compact(F.array("offered", "held")))
        )

        upsert_requests = plan.checkpointed.join(upsert_keys, REQUEST_KEY, "left_semi")
        merged = new_rows = plan.months_by_date(upsert_requests).select(
            FORECAST_COLUMNS
        )
        if output.has(CURRENT_FORECAST):
            partition_rows = output.read(CURRENT_FORECAST).filter(
                F.col("date_forecast").isin(affected_dates)
            )
            unchanged_rows = partition_rows.join(upsert_keys, "loc_num", "left_anti")
            merged = new_rows.unionByName(
                unchanged_rows.hint("rebalance", "date_forecast")
            )
        update.write(
            Write(
                CURRENT_FORECAST,
                merged,
                ["date_forecast"],
                replacing=affected_dates,
                clustered=True,
            ),
            Write(CURRENT_REQUESTS, locations.select(REQUEST_KEY)),
        )
    return JobResult(written=new_rows)
