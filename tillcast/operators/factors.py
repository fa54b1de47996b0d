"""Sales adjustments: cannibalization by new locations and the effect of reinvestment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig, Scope

FACTORS = ["gocf", "reinvestment_factor"]


def union_factors(cannibalization: DataFrame, reinvest_factors: DataFrame) -> DataFrame:
    """Union the two typed factor tables. Each row has one factor set and the other null."""
    renamed = reinvest_factors.withColumnRenamed("factor", "reinvestment_factor")
    return cannibalization.unionByName(renamed, allowMissingColumns=True)


def with_last_known_month(timeline: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add each factor's latest month, up to the current row, known as of the forecast date."""
    lookaheads = {
        "gocf": config.opening_vision_months,
        "reinvestment_factor": config.reinvestment_vision_months,
    }
    month = F.col("month")
    window = Window.partitionBy("date_forecast").orderBy("month")

    def get_last_known_month(lookahead: int) -> Column:
        return F.max(
            F.when(month < F.add_months("date_forecast", lookahead), month)
        ).over(window)

    return timeline.withColumns(
        {
            f"{name}_visible": get_last_known_month(lookahead)
            for name, lookahead in lookaheads.items()
        }
    )


def build_factor_columns(scope: Scope) -> dict[str, Column]:
    """Build both factor columns from a forecast month's ``planned`` values, defaulting to 0.

    A backtest instead looks up the month from :func:`with_last_known_month`, which forward-fills
    its value into later months. The factor is null for locations that open after that month.
    """
    if scope == Scope.FORECAST:
        return {name: F.coalesce(f"planned.{name}", F.lit(0.0)) for name in FACTORS}
    return {name: _point_in_time_factor(name) for name in FACTORS}


def _point_in_time_factor(name: str) -> Column:
    last_known_month = F.col(f"{name}_visible")
    factor = F.try_element_at("planned_by_month", last_known_month)[name]
    return F.when(
        F.col("month_open") <= last_known_month, F.coalesce(factor, F.lit(0.0))
    )
