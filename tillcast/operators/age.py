"""Compute a location's age in each forecast month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each age group label to its exclusive upper bound in years.
AGE_GROUPS = {
    "<1": 1,
    "1-5": 5,
    "5-10": 10,
    "10-15": 15,
    "15-20": 20,
    "20-30": 30,
    "30-50": 50,
    "50+": 100,
}


def age_years(age_months: Column) -> Column:
    """Convert an age in months to years, rounded half to even to one decimal place."""
    # Equivalent to bround(age_months / 12, 1), but avoids per-row decimal arithmetic.
    return F.rint(age_months * 10.0 / 12) / 10


def age_group(years: Column) -> Column:
    """Return the group label for an age in years, or null if it is negative or at least 100."""
    group = F.when(years < 0, None)
    for label, upper_bound in AGE_GROUPS.items():
        group = group.when(years < upper_bound, label)
    return group


def with_age(months: DataFrame) -> DataFrame:
    """Add ``age`` in months since the opening month, ``age_years`` and ``age_group``."""
    return (
        months.withColumn("age", F.col("months_out") - F.col("open_out"))
        .withColumn("age_years", age_years(F.col("age")))
        .withColumn("age_group", age_group(F.col("age_years")))
    )
