"""Write the enriched inputs for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.jobs.intake import Intake
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.calendar import enrich_dates
from tillcast.operators.closures import project_months
from tillcast.operators.conform import HISTORY_RULES, PROJECT_RULES, REQUEST_RULES
from tillcast.operators.guards import missing_open_dates
from tillcast.operators.horizon import ENRICHED_COLUMNS, enrich_requests
from tillcast.operators.inflation import (
    build_as_of_start_date,
    build_inflation_schedule,
)
from tillcast.operators.rows import union_all
from tillcast.operators.settling import deduplicate_by_period
from tillcast.sources.inputs import RawInputs
from tillcast.sources.outputs import OutputFolder, Write

# Maps each prepared dataset to its date column.
DATASET_DATE_COLUMNS = {
    "history": "month",
    "requests": "date_forecast",
    "project_months": "month",
    "schedule": "month",
}


def prepare_inputs(
    inputs: RawInputs, output: OutputFolder, config: ForecastConfig
) -> JobResult:
    """Write four ``prepared_<dataset>`` tables and a report of requests missing an open date.

    The tables contain the enriched history, the enriched requests, the project months, and the
    inflation schedule for the run's scope, starting from its as-of date.
    """
    intake = Intake.read(inputs, [HISTORY_RULES, REQUEST_RULES, PROJECT_RULES])
    history = deduplicate_by_period(intake.usable(HISTORY_RULES)).drop(
        "loaded_at", "year"
    )
    requests = enrich_requests(intake.conformed(REQUEST_RULES), config)
    schedule = build_inflation_schedule(
        build_as_of_start_date(inputs.spark, config), config
    )
    with output.update() as update:
        update.write(
            Write("prepared_history", enrich_dates(history)),
            Write("prepared_requests", requests.select(ENRICHED_COLUMNS)),
            Write(
                "prepared_project_months",
                project_months(intake.conformed(PROJECT_RULES)),
            ),
            Write(
                "prepared_schedule",
                schedule.filter(F.col("scope_name") == str(config.scope)),
            ),
            Write("prepared_quarantine", intake.quarantine()),
            Write(
                "missing_open_dates", missing_open_dates(intake.sifted[REQUEST_RULES])
            ),
        )
    return JobResult(intake.accounts(), output.read("prepared_history"))


def summarize_prepared_datasets(output: OutputFolder) -> DataFrame:
    """Return the row count, location count and date range per prepared dataset and year."""

    def read_locations_and_dates(dataset: str) -> DataFrame:
        df = output.read(f"prepared_{dataset}")
        location = (
            F.col("loc_num") if "loc_num" in df.columns else F.lit(None).cast("string")
        )
        return df.select(
            F.lit(dataset).alias("dataset"),
            location.alias("loc_num"),
            F.col(DATASET_DATE_COLUMNS[dataset]).alias("day"),
        )

    return (
        union_all(map(read_locations_and_dates, DATASET_DATE_COLUMNS))
        .groupBy("dataset", F.year("day").alias("year_num"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loc_num").alias("locations"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
