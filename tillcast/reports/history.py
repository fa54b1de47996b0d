"""Completeness, timeliness and summary reports for the monthly history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import repartition_for_explode, materialize
from tillcast.functions.dates import month_at_index, month_index, report_date
from tillcast.functions.day_sets import bit
from tillcast.operators.calendar import CALENDAR_PATTERN_COLUMNS, with_calendar_pattern
from tillcast.operators.conform import HISTORY_RULES, MONTH_KEY
from tillcast.operators.medians import median_from_histogram
from tillcast.operators.rows import explode_range

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 8 KB per month.
_SKETCH_BITS = 14
# This accuracy limits the rank error of quantile sketches to 0.1%.
QUANTILE_ACCURACY = 1_000


def monthly_summary(history: DataFrame) -> DataFrame:
    """Compute chain-wide totals, exact median days and mean price level per conformed month."""
    histogram = history.groupBy("month", "days").agg(
        F.count("*").alias("count"),
        F.sum("inflation_factor_ending").alias("level_sum"),
        F.count("inflation_factor_ending").alias("levels"),
    )
    count = F.col("count")
    return median_from_histogram(
        histogram,
        ["month"],
        "days",
        "median_days",
        F.sum(count).alias("locations"),
        F.sum(F.when(F.col("days").isNull(), 0).otherwise(count)).alias(
            "locations_with_days"
        ),
        F.sum(F.col("days") * count).alias("total_days"),
        F.try_divide(F.sum("level_sum"), F.sum("levels")).alias("mean_factor"),
    )


def compute_monthly_control_totals(raw_history: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a copy of the raw history with its source.

    Counting distinct locations would shuffle nearly every row. Instead, the pass that computes the
    totals also encodes each location's months as 64-bit bitmasks, and the set bits are counted.
    """
    # Index 0 is the sentinel for a null month; no valid month uses it.
    index = F.coalesce(month_index("month"), F.lit(0))
    block = F.col("block")
    aggregated = (
        HISTORY_RULES.typed(raw_history)
        .withColumn("number", index)
        .withColumn("block", F.shiftright("number", 6))
        .withColumn("bit", bit(F.col("number") % 64))
        .groupingSets([["number"], ["loc_num", "block"]], "number", "loc_num", "block")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("days").alias("total_days"),
            F.max("inflation_factor_ending").alias("max_factor"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.bit_or("bit").alias("bits"),
        )
    )
    month_indexes = F.filter(
        F.sequence(block * 64, block * 64 + 63), lambda i: F.getbit("bits", i % 64) == 1
    )
    row_count, *totals = (
        F.max(F.when(block.isNull(), F.col(name))).alias(name)
        for name in ("row_count", "total_days", "max_factor", "last_loaded_at")
    )
    return (
        aggregated.withColumn(
            "month", F.explode(F.coalesce(month_indexes, F.array("number")))
        )
        .groupBy("month")
        .agg(row_count, F.count("loc_num").alias("locations"), *totals)
        .withColumn("month", F.when(F.col("month") > 0, month_at_index(F.col("month"))))
    )


def daily_loads(raw_history: DataFrame, config: ForecastConfig) -> DataFrame:
    """Count total, unusable, late and incomplete rows by load date.

    The input may be a streaming DataFrame.
    """
    is_usable = F.col("loc_num").isNotNull() & F.col("month").isNotNull()
    is_late = F.to_date("loaded_at") >= report_date("month", config.report_day)
    is_incomplete = F.col("days").isNull() | F.col("inflation_factor_ending").isNull()
    return (
        HISTORY_RULES.typed(raw_history)
        .groupBy(F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_usable).alias("unusable_rows"),
            F.count_if(is_usable & is_late).alias("late_rows"),
            F.count_if(is_usable & is_incomplete).alias("incomplete_rows"),
        )
    )


def find_history_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing months in each location's typed history.

    A gap is ``chain_wide`` if no location has data for any of its months. Each task first reduces
    a location's year to a bitmask, one bit per month, so only a fraction of the rows is shuffled.
    """
    location_masks = materialize(
        history.groupBy("loc_num", F.year("month").alias("year")).agg(
            F.bit_or(bit(F.month("month"))).alias("months")
        )
    )

    def explode_month_masks(masks: DataFrame) -> DataFrame:
        return (
            explode_range(masks, "number", 1, 12)
            .filter(F.bit_get("months", "number") == 1)
            .withColumn("index", F.col("year") * 12 + F.col("number"))
        )

    previous_index = F.lag("index").over(Window.partitionBy("loc_num").orderBy("index"))
    gaps = explode_month_masks(
        repartition_for_explode(location_masks, ["loc_num"])
    ).select(
        "loc_num",
        (previous_index + 1).alias("first"),
        (F.col("index") - 1).alias("last"),
    )
    chain_masks = location_masks.groupBy("year").agg(F.bit_or("months").alias("months"))
    # Safe to broadcast: four-digit years allow at most 120,000 months.
    reported_months = F.broadcast(explode_month_masks(chain_masks))
    return (
        explode_range(gaps, "index", "first", "last")
        .join(reported_months, "index", "left")
        .groupBy(
            "loc_num",
            month_at_index(F.col("first")).alias("gap_start"),
            month_at_index(F.col("last")).alias("gap_end"),
        )
        .agg(
            F.count("*").cast("int").alias("missing_months"),
            (F.count("year") == 0).alias("chain_wide"),
        )
    )


def compute_reporting_delays(
    raw_history: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Summarize the delay in days between month end and load date for each location.

    A month is late if none of its rows were loaded before the report day. One pass aggregates both
    by month and by delay, so the downstream row count per location is bounded by the date range.
    """
    delay = F.datediff(F.to_date("loaded_at"), F.add_months("month", 1))
    aggregated = (
        HISTORY_RULES.usable(raw_history)
        .select(*MONTH_KEY, delay.alias("delay"))
        .groupingSets([MONTH_KEY, ["loc_num", "delay"]], *MONTH_KEY, "delay")
        .agg(F.count("*").alias("count"), F.min("delay").alias("least_delay"))
    )
    is_late = F.col("month").isNotNull() & (
        F.col("least_delay") >= config.report_day - 1
    )
    return median_from_histogram(
        aggregated,
        ["loc_num"],
        "delay",
        "median_delay",
        F.sum(F.when(F.col("month").isNotNull(), F.col("count"))).alias("loads"),
        F.count("month").alias("reported_months"),
        F.count_if(is_late).alias("late_months"),
        F.max("delay").alias("max_delay"),
    ).select(
        "loc_num",
        "loads",
        "reported_months",
        "late_months",
        "median_delay",
        "max_delay",
    )


def approx_median_days(actuals: DataFrame) -> DataFrame:
    """Estimate median days per month and flag the analogue month of each calendar pattern."""
    medians = actuals.groupBy("month").agg(
        F.count("days").alias("value_count"),
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).alias("median_days"),
    )
    is_analogue = F.col("month") == F.max("month").over(
        Window.partitionBy(CALENDAR_PATTERN_COLUMNS)
    )
    return with_calendar_pattern(medians).select(
        *medians.columns, is_analogue.alias("is_analogue")
    )


def approx_location_counts(raw_history: DataFrame) -> DataFrame:
    """Estimate distinct locations per month and over the trailing 12 months.

    Only one HyperLogLog sketch per task and month is shuffled. Each month's sketch is then merged
    into the following 11 months, so the raw rows are read once.
    """
    sketches = (
        HISTORY_RULES.usable(raw_history)
        .groupBy("month")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("loc_num", _SKETCH_BITS).alias("sketch"),
        )
    )

    def estimate_cardinality(sketch: Column) -> Column:
        # An unmerged sketch's estimate depends on insertion order.
        # Merging it with itself makes the estimate depend only on the set of values.
        merged = F.hll_union_agg(sketch)
        return F.hll_sketch_estimate(
            F.hll_union(merged, merged, allowDifferentLgConfigK=True)
        )

    is_same_month = F.col("later") == 0
    return (
        explode_range(sketches, "later", 0, 11)
        .groupBy(F.add_months("month", "later").alias("month"))
        .agg(
            F.sum(F.when(is_same_month, F.col("rows"))).alias("row_count"),
            estimate_cardinality(F.when(is_same_month, F.col("sketch"))).alias(
                "locations"
            ),
            estimate_cardinality(F.col("sketch")).alias("locations_12m"),
        )
        .filter(F.col("row_count").isNotNull())
    )
