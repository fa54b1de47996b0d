"""A chain-wide price index that controls for which locations report in each month.

The log price level is modelled as a location effect ``a`` plus a month effect ``b``, fitted by least
squares with the ridge penalty ``sum(a ** 2)``. Given ``b``, each ``a`` is the location's residual sum
divided by (its month count + 1). Substituting this leaves a linear system in ``b`` alone, which is
solved with the conjugate gradient method. Spark aggregates over locations, so only one value per
calendar month is collected to the driver.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import materialize
from tillcast.functions.dates import month_at_index, month_index
from tillcast.operators.guards import is_plausible_level

_TOLERANCE = 1e-12
_MAX_STEPS = 2_000


def price_index(actuals: DataFrame) -> DataFrame:
    """Return each month's ``locations`` count and ``price_index``, which is 1 in the first month."""
    observation = F.struct(
        month_index("month").alias("index"),
        F.log("inflation_factor_ending").alias("level"),
    )
    locations = materialize(
        actuals.filter(is_plausible_level())
        .groupBy("loc_num")
        .agg(F.collect_list(observation).alias("seen"))
        .select(
            F.col("seen.index").alias("months"), F.col("seen.level").alias("values")
        )
    )
    monthly_totals = materialize(_sum_residuals_by_month(locations))
    monthly_rows = sorted(monthly_totals.collect())
    first_index = monthly_rows[0]["index"] if monthly_rows else 0
    positions = [row["index"] - first_index for row in monthly_rows]

    def make_month_lookup(vector: np.ndarray) -> Callable[[Column], Column]:
        dense = np.zeros(max(positions, default=0) + 1)
        dense[positions] = vector
        values = F.from_json(F.lit(json.dumps(dense.tolist())), "array<double>")
        return lambda index: F.get(values, index - first_index)

    def matvec(vector: np.ndarray) -> np.ndarray:
        location_values = locations.withColumn(
            "values", F.transform("months", make_month_lookup(vector))
        )
        return np.array(
            [
                row["residual"]
                for row in sorted(_sum_residuals_by_month(location_values).collect())
            ]
        )

    month_effects = _solve_conjugate_gradient(
        matvec,
        target=np.array([row["residual"] for row in monthly_rows]),
        diagonal=np.array([row["locations"] for row in monthly_rows]),
    )
    lookup_price_index = make_month_lookup(np.exp(month_effects - month_effects[:1]))
    return monthly_totals.select(
        month_at_index(F.col("index")).alias("month"),
        "locations",
        lookup_price_index(F.col("index")).alias("price_index"),
    )


def _sum_residuals_by_month(locations: DataFrame) -> DataFrame:
    """Sum ``values`` by month after subtracting each location's effect."""
    location_effect = F.aggregate(
        "values", F.lit(0.0), lambda acc, value: acc + value
    ) / (F.size("values") + 1)
    return (
        locations.withColumn("own_level", location_effect)
        .select(
            "own_level", "values", F.posexplode("months").alias("position", "index")
        )
        .groupBy("index")
        .agg(
            F.sum(F.get("values", "position") - F.col("own_level")).alias("residual"),
            F.count("*").alias("locations"),
        )
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target``, preconditioned with an estimate of the matrix's diagonal."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    error = residual @ direction
    convergence_threshold = error * _TOLERANCE**2
    for _ in range(_MAX_STEPS):
        if error <= convergence_threshold:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError(f"The price index did not converge in {_MAX_STEPS} steps")
