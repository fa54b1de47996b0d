"""Estimate reopening dates for projects that lack one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import materialize
from tillcast.operators.conform import FAR_FUTURE
from tillcast.operators.horizon import get_latest_requests

MIN_PROJECTS_PER_TYPE = 30

# Point estimate and 80% prediction interval, as quantiles of historical closure durations.
REOPEN_QUANTILES = {
    "earliest_reopen": 0.1,
    "proposed_reopen": 0.5,
    "latest_reopen": 0.9,
}
_QUANTILE_GRID = [step / 200 for step in range(201)]


def propose_reopenings(
    projects: DataFrame, requests: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Estimate reopening dates for typed projects whose ``reopen`` is null or open-ended.

    The forecast ignores the former and treats the latter as permanently closed. Durations are
    estimated from projects completed by the as-of date: those of the same location type if there
    are enough (``basis`` is ``type``), otherwise all of them (``chain``). The estimate is their
    median, which minimizes the expected absolute error in days. No dates are proposed if there
    are no completed projects.

    An open-ended project is known to still be closed, so only durations at least as long as its
    elapsed time are used. If there are none, a full closure duration is added to the as-of date.
    """
    location_types = get_latest_requests(requests, "location_type_code").drop(
        "date_forecast"
    )
    reopen = F.col("reopen")
    projects_with_type = materialize(
        projects.dropna(subset=["loc_num", "shutdown"])
        .groupBy(
            "loc_num", "shutdown", F.when(reopen < FAR_FUTURE, reopen).alias("reopen")
        )
        .agg(F.bool_or(reopen >= FAR_FUTURE).alias("is_endless"))
        .join(location_types, "loc_num", "left")
    )
    completed = projects_with_type.filter(
        reopen.between(F.col("shutdown"), F.lit(config.as_of))
    )
    durations_by_type = (
        completed.groupBy("location_type_code")
        .agg(_aggregate_durations("type").alias("of_type"))
        .filter(F.col("of_type.past_projects") >= MIN_PROJECTS_PER_TYPE)
    )
    elapsed = F.when(
        F.col("is_endless"), F.datediff(F.lit(config.as_of), "shutdown")
    ).otherwise(0)
    feasible = F.filter("learned.days", lambda duration: duration >= elapsed)
    fallback = F.transform("learned.days", lambda duration: duration + elapsed)
    return (
        projects_with_type.filter(reopen.isNull())
        .join(durations_by_type, "location_type_code", "left")
        .withColumn(
            "learned",
            F.coalesce(
                "of_type", completed.agg(_aggregate_durations("chain")).scalar()
            ),
        )
        .withColumn(
            "lengths", F.when(F.size(feasible) > 0, feasible).otherwise(fallback)
        )
        .select(
            "loc_num",
            "shutdown",
            "location_type_code",
            "learned.basis",
            "learned.past_projects",
            *(
                F.date_add("shutdown", _quantile(F.col("lengths"), probability)).alias(
                    name
                )
                for name, probability in REOPEN_QUANTILES.items()
            ),
        )
    )


def _quantile(sorted_values: Column, probability: float) -> Column:
    return F.get(
        sorted_values, F.round(probability * (F.size(sorted_values) - 1)).cast("int")
    )


def _aggregate_durations(basis: str) -> Column:
    quantiles = F.percentile_approx(F.datediff("reopen", "shutdown"), _QUANTILE_GRID)
    return F.struct(
        F.lit(basis).alias("basis"),
        F.count("*").alias("past_projects"),
        quantiles.alias("days"),
    )
