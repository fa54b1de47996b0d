"""Data-quality checks. Each returns its violations as rows, or no rows if it passes."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import enable_skew_join
from tillcast.functions.dates import days_in_month
from tillcast.functions.values import clean_text, location_key, parse_date
from tillcast.operators.calendar import (
    CALENDAR_PATTERN_COLUMNS,
    with_calendar_pattern,
    filter_missing_analogue,
)
from tillcast.operators.conform import (
    PROJECT_RULES,
    REQUEST_KEY,
    REQUEST_RULES,
    InputRules,
    is_reversed,
)
from tillcast.operators.horizon import (
    HORIZON_SPAN_COLUMNS,
    build_horizon_days,
    count_requests_by_month,
)
from tillcast.operators.rows import union_all

MAX_PRICE_LEVEL = 10

# A strict run publishes nothing if any of these rules is violated.
BLOCKING_RULES = [
    "missing_open_date",
    "missing_type_code",
    "reversed_project",
    "missing_inflation",
    "inflation_too_high",
    "missing_days",
]


def is_plausible_days(column: str = "days") -> Column:
    return F.col(column).between(0, 31)


def is_plausible_level(column: str = "inflation_factor_ending") -> Column:
    return (F.col(column) > 0) & (F.col(column) <= MAX_PRICE_LEVEL)


def missing_open_dates(validated_requests: DataFrame) -> DataFrame:
    """Return requests whose open date is ``missing`` or ``unreadable``, including duplicates."""
    raw_open_date = F.from_json("raw_row", "open_date string")["open_date"]
    is_missing = clean_text(raw_open_date).isNull() & (F.col("reason") != "malformed")
    return validated_requests.filter(F.col("open_date").isNull()).select(
        *REQUEST_KEY,
        raw_open_date.alias("raw_open_date"),
        F.when(is_missing, "missing").otherwise("unreadable").alias("reason"),
    )


def find_missing_codes(raw_requests: DataFrame) -> DataFrame:
    """Return locations with raw requests that lack a type code, and therefore a concept code."""
    return (
        REQUEST_RULES.typed(raw_requests)
        .groupBy("loc_num")
        .agg(
            F.count_if(F.col("location_type_code").isNull()).alias("rows_without_code"),
            F.count("*").alias("request_rows"),
        )
        .filter(F.col("rows_without_code") > 0)
    )


def find_invalid_intervals(raw_projects: DataFrame) -> DataFrame:
    """Return raw projects with a ``missing_date`` or ``reversed`` dates, including duplicates."""
    reason = F.when(is_reversed().isNull(), "missing_date").when(
        is_reversed(), "reversed"
    )
    return (
        PROJECT_RULES.typed(raw_projects)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def find_implausible_history(history: DataFrame) -> DataFrame:
    """Return conformed months with implausible values, one row per ``reason``.

    The forecast uses these values as is, so they distort its caps and anchors until restated.
    """
    month = F.col("month")
    return _explode_violations(
        history,
        "reason",
        impossible_days=~F.col("days").between(0, days_in_month(month)),
        implausible_level=~is_plausible_level(),
        future_month=month > F.to_date("loaded_at"),
        before_opening=F.last_day(month) < F.col("open_date"),
    )


def find_invalid_inflation(months: DataFrame) -> DataFrame:
    """Return requests whose price level is ``missing`` or ``too_high``, with their anchor."""
    reason = F.when(_is_inflation_missing(), "missing").when(
        _is_inflation_too_high(), "too_high"
    )
    return (
        months.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy(*REQUEST_KEY, "reason")
        .agg(
            F.count("*").alias("bad_months"),
            F.min("month").alias("first_month"),
            F.max("inflation_factor").alias("max_factor"),
            F.max("anchor").alias("anchor"),
            F.max("imputed").alias("imputed"),
        )
    )


def may_have_invalid_inflation(curve_max: Column) -> Column:
    """Check whether :func:`find_invalid_inflation` could flag any month of an anchored request."""
    change_factor = 1 + F.abs(F.coalesce("inc", F.lit(0.0)))
    upper_bound = F.abs("anchor") * F.greatest(curve_max, F.lit(1.0)) * change_factor
    return F.coalesce(upper_bound > MAX_PRICE_LEVEL, F.lit(True))


def missing_days(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return months of enriched requests whose analogue (``year_ref``) has no days at any location.

    These are computed once per distinct horizon span, so requests aren't exploded into their
    other months.
    """
    gaps = (
        build_horizon_days(
            requests.select(HORIZON_SPAN_COLUMNS).distinct(),
            calendar.filter(F.isnull("days_max")),
        )
        .groupBy(HORIZON_SPAN_COLUMNS)
        .agg(F.collect_list(F.struct("month", "year_ref")).alias("gaps"))
    )
    return requests.join(enable_skew_join(gaps), HORIZON_SPAN_COLUMNS).select(
        *REQUEST_KEY, F.inline("gaps")
    )


def find_uncovered_months(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return months dropped from each forecast because the history lacks their calendar pattern."""
    return with_calendar_pattern(
        filter_missing_analogue(count_requests_by_month(requests), calendar)
    ).select(
        "date_forecast",
        "month",
        *CALENDAR_PATTERN_COLUMNS,
        F.col("requests").alias("dropped_requests"),
    )


def find_duplicate_keys(raw_df: DataFrame, rules: InputRules) -> DataFrame:
    """Return duplicate (location, date) keys with their number of distinct ``variants``."""
    if rules is REQUEST_RULES:
        # Count a null closing date and an explicit far-future date as different variants.
        rules = replace(rules, readers={**rules.readers, "close_date": parse_date})
    value_columns = [name for name in rules.ranking if name != "loaded_at"]
    location_column, date_column = rules.key
    has_key = F.col(location_column).isNotNull() & F.col(date_column).isNotNull()
    return (
        rules.typed(raw_df)
        .groupBy(*rules.key, *value_columns)
        .agg(F.count_if(has_key).alias("copies"))
        .groupBy(
            F.lit(rules.table).alias("table_name"),
            location_column,
            F.col(date_column).alias("key_date"),
        )
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
    )


def find_unmatched_locations(
    raw_tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Return the locations in each raw table that have no request, with their row counts."""
    location_refs = union_all(
        raw_df.select(
            F.lit(name).alias("table_name"), location_key("loc_num").alias("loc_num")
        )
        for name, raw_df in raw_tables.items()
    )
    return (
        location_refs.groupBy("table_name", "loc_num")
        .agg(F.count("*").alias("row_count"))
        .join(requests.select("loc_num").distinct(), "loc_num", "left_anti")
        .select("table_name", "loc_num", "row_count")
    )


def find_rule_violations(
    requests: DataFrame, projects: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return one row per blocking rule violated by a validated input row or a forecast row.

    A malformed request counts as missing both its open date and its type code.
    """
    forecast_row = F.struct(*REQUEST_KEY, "month", "days", "inflation_factor")
    return union_all(
        [
            _violations(
                requests,
                F.col("raw_row"),
                missing_open_date=F.col("open_date").isNull(),
                missing_type_code=F.col("location_type_code").isNull(),
            ),
            _violations(projects, F.col("raw_row"), reversed_project=is_reversed()),
            _violations(
                forecast,
                F.to_json(forecast_row, {"ignoreNullFields": "false"}),
                missing_inflation=_is_inflation_missing(),
                inflation_too_high=_is_inflation_too_high(),
                missing_days=F.col("days").isNull(),
            ),
        ]
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count ``violations`` per blocking rule, including rules with a count of 0."""
    counts = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.count_if(F.col("rule_name") == rule).alias("violations"),
        )
        for rule in BLOCKING_RULES
    ]
    return violations.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _violations(rows: DataFrame, serialized_row: Column, **rules: Column) -> DataFrame:
    violations = _explode_violations(rows, "rule_name", **rules)
    return violations.select(
        "rule_name", "loc_num", serialized_row.alias("offending_row")
    )


def _explode_violations(rows: DataFrame, label: str, **rules: Column) -> DataFrame:
    """Emit each row once per rule whose condition it meets, naming the rule in column ``label``."""
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return rows.filter(reduce(or_, rules.values())).withColumn(
        label, F.explode(violated_rules)
    )


def _is_inflation_missing() -> Column:
    return F.isnull("inflation_factor") | F.isnan("inflation_factor")


def _is_inflation_too_high() -> Column:
    # Spark treats NaN as greater than any number.
    return (F.col("inflation_factor") > MAX_PRICE_LEVEL) & ~F.isnan("inflation_factor")
