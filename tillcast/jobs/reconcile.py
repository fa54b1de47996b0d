"""Compare two forecasts by row and column, for example before one replaces the other.

The forecasts are joined on the request key, with each request's months packed into arrays. Only
unmatched keys and differing values are expanded back into output rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join, estimate_sort_task_count, stage
from tillcast.functions.dates import months_apart
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.age import age_group, age_years
from tillcast.operators.conform import FORECAST_KEY, REQUEST_KEY
from tillcast.operators.rows import union_all
from tillcast.operators.runs import merge_runs, pack_runs
from tillcast.plans.forecast import FORECAST_COLUMNS
from tillcast.sources.outputs import OutputFolder, Write

RECONCILIATION = "reconciliation"
UNMATCHED_ROWS = "unmatched_rows"
DIFFERING_VALUES = "differing_values"

_COMPARED_COLUMNS = [name for name in FORECAST_COLUMNS if name not in FORECAST_KEY]
_OTHER_SIDE = {"old": "new", "new": "old"}


def reconcile(
    old: DataFrame, new: DataFrame, output: OutputFolder, tolerance: float = 1e-9
) -> JobResult:
    """Write the unmatched keys and differing values of two forecasts, with counts of both.

    Comparisons are null-safe: two nulls are equal, and a null differs from any value. Numbers
    differ if they are more than ``tolerance`` apart. Counts are grouped by forecast date and column.
    """
    forecasts = {"old": old, "new": new}
    num_partitions = estimate_sort_task_count(output.spark, old.count() + new.count())
    matches = stage(
        _join_by_request(forecasts, [], num_partitions, "full").select(
            *REQUEST_KEY,
            F.array_size(_matching_indices()).alias("common"),
            *(_months_only_in(side).alias(f"{side}_only") for side in forecasts),
        )
    )
    with output.update() as update:
        update.write(
            Write(UNMATCHED_ROWS, _find_unmatched_keys(forecasts, matches)),
            Write(
                DIFFERING_VALUES,
                _find_differing_values(forecasts, num_partitions, tolerance),
            ),
        )
        counts = _summarize_differences(
            matches, update.written(UNMATCHED_ROWS), update.written(DIFFERING_VALUES)
        )
        update.write(Write(RECONCILIATION, counts))
    return JobResult(written=output.read(RECONCILIATION))


def _join_by_request(
    forecasts: dict[str, DataFrame],
    columns: Sequence[str],
    num_partitions: int,
    how: str,
) -> DataFrame:
    """Return one row per request, with ``old`` and ``new`` structs of month and column arrays."""
    old, new = (
        _pack_by_request(df, columns, num_partitions).select(
            *REQUEST_KEY, F.struct("month", *columns).alias(side)
        )
        for side, df in forecasts.items()
    )
    return old.join(force_shuffle_join(new), REQUEST_KEY, how)


def _pack_by_request(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Pack each request into one row of arrays.

    To reduce shuffle size, arrays equal to :func:`_default_values` are nulled before the shuffle
    and rebuilt afterwards.
    """
    runs = pack_runs(
        df.dropna(subset=FORECAST_KEY).select(*FORECAST_KEY, *columns), REQUEST_KEY
    )
    defaults = {
        name: _default_values(name).try_cast(data_type)
        for name, data_type in runs.dtypes
        if name in columns
    }
    first_values = {f"first_{name}": F.get(name, 0) for name in columns}
    non_defaults = {
        name: F.when(~defaults[name].eqNullSafe(F.col(name)), F.col(name))
        for name in columns
    }
    runs = (
        runs.withColumns(first_values)
        .withColumns(non_defaults)
        .repartition(num_partitions, *REQUEST_KEY)
    )
    for name in columns:
        runs = runs.withColumn(name, F.coalesce(name, defaults[name]))
    return merge_runs(runs.drop(*first_values), REQUEST_KEY)


def _default_values(name: str) -> Column:
    """Return a column's default array for a packed run of rows.

    Age columns advance with the month. All other columns repeat their first value.
    """
    first_value = F.col(f"first_{name}")
    months = F.col("month")
    if name == "age":
        age = first_value.try_cast("long")
        return F.transform(
            months, lambda month: F.try_add(age, months_apart(months[0], month))
        )
    if name == "age_years":
        return F.transform("age", lambda age: age_years(age.try_cast("double")))
    if name == "age_group":
        return F.transform(
            "age_years", lambda years: age_group(years.try_cast("double"))
        )
    return F.array_repeat(first_value, F.size(months))


def _matching_indices() -> Column:
    """Return the array index pairs of a request's old and new rows that match on month."""
    old_months = F.col("old.month")
    new_months = F.col("new.month")

    def build_pair(old_index: Column, new_index: Column) -> Column:
        return F.struct(
            old_index.alias("old_place"), new_index.cast("int").alias("new_place")
        )

    def find_all_matches(month: Column, old_index: Column) -> Column:
        return F.array_compact(
            F.transform(
                new_months,
                lambda new_month, new_index: F.when(
                    new_month == month, build_pair(old_index, new_index)
                ),
            )
        )

    def find_first_match(month: Column, old_index: Column) -> Column:
        return build_pair(old_index, F.array_position(new_months, month) - 1)

    return (
        F.when(
            F.size(F.array_distinct(new_months)) < F.size(new_months),
            F.flatten(F.transform(old_months, find_all_matches)),
        )
        .when(
            old_months == new_months,
            F.transform(old_months, lambda _, index: build_pair(index, index)),
        )
        .otherwise(
            F.filter(
                F.transform(old_months, find_first_match),
                lambda pair: pair["new_place"] >= 0,
            )
        )
    )


def _months_only_in(side: str) -> Column:
    months = F.col(side)["month"]
    other_months = F.col(_OTHER_SIDE[side])["month"]
    return (
        F.when(other_months.isNull(), months)
        .when(
            F.size(F.array_distinct(months)) == F.size(months),
            F.array_except(months, other_months),
        )
        .otherwise(
            F.filter(months, lambda month: ~F.array_contains(other_months, month))
        )
    )


def _find_unmatched_keys(
    forecasts: dict[str, DataFrame], matches: DataFrame
) -> DataFrame:
    """Return the keys present in only one forecast. Keys containing a null never match."""
    has_null_key = " or ".join(f"{name} is null" for name in FORECAST_KEY)
    return union_all(
        matches.select(*REQUEST_KEY, F.explode(f"{side}_only").alias("month"))
        .unionByName(df.filter(has_null_key).select(FORECAST_KEY))
        .withColumn("side", F.lit(side))
        for side, df in forecasts.items()
    )


def _find_differing_values(
    forecasts: dict[str, DataFrame], num_partitions: int, tolerance: float
) -> DataFrame:
    dtypes = dict(forecasts["old"].dtypes)
    differences = [
        _compare_column(name, dtypes[name] == "string", tolerance)
        for name in _COMPARED_COLUMNS
    ]
    return (
        _join_by_request(forecasts, _COMPARED_COLUMNS, num_partitions, "inner")
        .withColumn("places", _matching_indices())
        # With plain inline(), Spark would recompute the indices to filter out empty arrays first.
        .select(*REQUEST_KEY, *forecasts, F.inline_outer("places"))
        .select(
            *REQUEST_KEY, F.get("old.month", "old_place").alias("month"), *differences
        )
        .unpivot(FORECAST_KEY, _COMPARED_COLUMNS, "column_name", "values")
        .filter(F.isnotnull("values"))
        .select(*FORECAST_KEY, "column_name", "values.*")
    )


def _compare_column(name: str, is_string: bool, tolerance: float) -> Column:
    """Return a column's old and new values and their absolute difference, or null if they match."""
    old = F.get(f"old.{name}", "old_place")
    new = F.get(f"new.{name}", "new_place")
    abs_diff = (
        F.lit(None).cast("double") if is_string else F.abs(old.cast("double") - new)
    )
    differs = ~old.eqNullSafe(new) & F.coalesce(abs_diff > tolerance, F.lit(True))
    values = F.struct(
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
        abs_diff.alias("difference"),
    )
    return F.when(differs, values).alias(name)


def _summarize_differences(
    matches: DataFrame, unmatched: DataFrame, differences: DataFrame
) -> DataFrame:
    row_counts = (
        matches.select("date_forecast", "common")
        .unionByName(
            unmatched.select("date_forecast", "side"), allowMissingColumns=True
        )
        .groupBy("date_forecast")
        .agg(
            F.coalesce(F.sum("common"), F.lit(0)).alias("common_rows"),
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_only_rows")
                for side in _OTHER_SIDE
            ),
        )
    )
    join_key = ["date_forecast", "column_name"]
    diff_stats = differences.groupBy(join_key).agg(
        F.count("*").alias("differing_rows"),
        F.max("difference").alias("max_difference"),
    )
    counts_by_column = row_counts.withColumn(
        "column_name", F.explode(F.lit(_COMPARED_COLUMNS))
    )
    return counts_by_column.join(diff_stats, join_key, "left").fillna(
        {"differing_rows": 0}
    )
