"""SCD Type 2 versioning of the monthly history and point-in-time price level lookups."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import (
    broadcast_if_small,
    materialize,
    force_shuffle_join,
    stage,
)
from tillcast.functions.dates import month_index, report_date, reported_month
from tillcast.operators.conform import (
    HISTORY_RULES,
    HISTORY_VALUE_COLUMNS,
    MONTH_KEY,
    PRICED_HISTORY_RULES,
    REQUEST_KEY,
)
from tillcast.operators.rows import explode_range

# Deduplicate to one row per location, month and load time.
LOAD_RULES = replace(
    HISTORY_RULES, key=[*MONTH_KEY, "loaded_at"], ranking=HISTORY_RULES.ranking[1:]
)

_SLICE_KEY = [*MONTH_KEY, "slice"]
_MAX_SLICES = 100_000


def history_versions(raw_history: DataFrame, slice_rows: int = 500_000) -> DataFrame:
    """Return every version of each location and month, with ``valid_from`` and ``valid_to``.

    A load starts a new version if its values differ from the previous load's. This requires sorting
    each month's loads, and the table may be heavily skewed towards one location. A location with
    more than ``slice_rows`` loads is therefore split into slices of about that size, which are
    versioned independently and then merged.
    """
    loads = LOAD_RULES.usable(raw_history)
    counts = LOAD_RULES.typed(raw_history).groupBy("loc_num").count()
    hot_keys = materialize(counts.filter(F.col("count") > slice_rows))
    hot_key_count, hot_row_count = hot_keys.agg(F.count("*"), F.sum("count")).first()
    if hot_key_count:
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        num_slices = min(math.ceil(hot_row_count / slice_rows), _MAX_SLICES)
        versions = _build_unsliced_versions(
            loads.join(hot_keys, "loc_num", "left_anti")
        ).unionByName(
            _build_sliced_versions(
                loads.join(hot_keys, "loc_num", "left_semi"), num_slices
            )
        )
    else:
        versions = _build_unsliced_versions(loads)
    return versions.select(
        *MONTH_KEY, "version_no", "values.*", "valid_from", "valid_to"
    )


def compare_point_in_time_anchors(
    requests: DataFrame, raw_history: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Compare each request's anchor with the latest price level loaded before its forecast date.

    This is an as-of join: each location's loads and requests are sorted by time, and a running
    maximum gives the latest known level in one pass. The few levels that a later load withdraws by
    restating them as null are joined separately to the requests made while they were valid.
    """
    is_request = F.col("is_request")
    level = F.struct("month", "day", "level")
    event_window = Window.partitionBy("loc_num").orderBy("day", "is_request")
    events = materialize(
        _build_price_level_events(requests, raw_history, config)
        .withColumn(
            "lasting",
            F.max(F.when(~is_request & ~F.col("withdrawn"), level)).over(
                event_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(is_request | (F.col("withdrawn") & F.col("level").isNotNull()))
    )
    request_anchors = events.filter(is_request).select(
        "loc_num",
        F.col("day").alias("date_forecast"),
        F.col("month").alias("reported_month"),
        F.col("final_level").alias("own_anchor"),
        "lasting",
    )
    known = F.greatest("lasting", "passing")
    own_anchor = F.col("own_anchor")
    was_known = (known["month"] == F.col("reported_month")) & (
        known["level"] == own_anchor
    )
    return request_anchors.join(
        _match_withdrawn_levels(events.filter(~is_request), request_anchors),
        REQUEST_KEY,
        "left",
    ).select(
        *REQUEST_KEY,
        "reported_month",
        own_anchor,
        known["month"].alias("known_month"),
        known["level"].alias("known_anchor"),
        (own_anchor.isNotNull() & ~F.coalesce(was_known, F.lit(False))).alias(
            "hindsight"
        ),
    )


def _build_unsliced_versions(loads: DataFrame) -> DataFrame:
    """Version each month in one task, deduplicating and ordering loads in one shuffle and sort."""
    return _build_versions_by_key(
        LOAD_RULES.winners(loads.repartition(*MONTH_KEY)), MONTH_KEY
    )


def _build_sliced_versions(loads: DataFrame, num_slices: int) -> DataFrame:
    # Range partition boundaries are nondeterministic, so stage the slices to keep them stable.
    sliced = stage(
        LOAD_RULES.winners(loads)
        .repartitionByRange(num_slices, *LOAD_RULES.key)
        .withColumn("slice", F.spark_partition_id())
    )
    return _merge_slice_versions(_build_versions_by_key(sliced, _SLICE_KEY))


def _build_versions_by_key(loads: DataFrame, keys: list[str]) -> DataFrame:
    load_window = Window.partitionBy(keys).orderBy("loaded_at")
    return (
        loads.withColumn("values", F.struct(*HISTORY_VALUE_COLUMNS))
        .withColumn(
            "is_repeat", F.col("values").eqNullSafe(F.lag("values").over(load_window))
        )
        .filter(~F.col("is_repeat"))
        .select(
            *keys,
            "values",
            F.row_number().over(load_window).alias("version_no"),
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(load_window).alias("valid_to"),
        )
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Renumber versions across slices, dropping a slice's first if it duplicates the prior one."""
    asc_window = Window.partitionBy(MONTH_KEY).orderBy("slice")
    desc_window = Window.partitionBy(MONTH_KEY).orderBy(F.desc("slice"))
    slice_stats = versions.groupBy(_SLICE_KEY).agg(
        F.count("*").alias("versions"),
        F.min_by("values", "version_no").alias("first_values"),
        F.max_by("values", "version_no").alias("last_values"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    is_continuation = F.col("continues")
    new_version_count = F.col("versions") - is_continuation.cast("int")
    first_change_at = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    slice_boundaries = slice_stats.withColumn(
        "continues",
        F.col("first_values").eqNullSafe(F.lag("last_values").over(asc_window)),
    ).select(
        *_SLICE_KEY,
        is_continuation,
        (F.sum(new_version_count).over(asc_window) - F.col("versions"))
        .cast("int")
        .alias("offset"),
        F.min(first_change_at)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next"),
    )
    return (
        versions.join(slice_boundaries, _SLICE_KEY)
        .filter((F.col("version_no") > 1) | ~is_continuation)
        .select(
            *MONTH_KEY,
            "values",
            (F.col("version_no") + F.col("offset")).alias("version_no"),
            "valid_from",
            F.coalesce("valid_to", "next").alias("valid_to"),
        )
    )


def _build_price_level_events(
    requests: DataFrame, raw_history: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Union requests with price levels, dating each level by the ``day`` it becomes available.

    Loads are first deduplicated to one per month and day, so the calendar bounds each location's
    row count. A level is valid ``until`` the next one for the same month, and is ``withdrawn`` if
    it or a later one is null.
    """
    available_from = F.greatest(
        F.date_add(F.to_date("loaded_at"), 1), report_date("month", config.report_day)
    )
    level_events = (
        PRICED_HISTORY_RULES.usable(raw_history)
        .groupBy(*MONTH_KEY, available_from.alias("day"))
        .agg(
            F.max_by(
                "inflation_factor_ending", F.struct(*PRICED_HISTORY_RULES.ranking)
            ).alias("level")
        )
        .withColumn("is_request", F.lit(False))
    )
    request_events = requests.select(
        "loc_num",
        reported_month("date_forecast", config.report_day).alias("month"),
        F.col("date_forecast").alias("day"),
        F.lit(True).alias("is_request"),
    )
    latest_first = Window.partitionBy(MONTH_KEY).orderBy("is_request", F.desc("day"))
    cumulative_window = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    return (
        level_events.unionByName(request_events, allowMissingColumns=True)
        .repartition("loc_num")
        .withColumns(
            {
                "until": F.lag("day").over(latest_first),
                "withdrawn": F.bool_or(F.col("level").isNull()).over(cumulative_window),
                "final_level": F.first("level").over(cumulative_window),
            }
        )
    )


def _match_withdrawn_levels(levels: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest withdrawn level that was valid on each request's forecast date.

    The range join is binned by calendar month to avoid a Cartesian product within each location.
    """
    binned_levels = explode_range(
        levels, "period", month_index("day"), month_index("until")
    )
    binned_requests = requests.select(
        *REQUEST_KEY, month_index("date_forecast").alias("period")
    )
    return (
        binned_requests.join(force_shuffle_join(binned_levels), ["loc_num", "period"])
        .filter(
            (F.col("day") <= F.col("date_forecast"))
            & (F.col("date_forecast") < F.col("until"))
        )
        .groupBy(REQUEST_KEY)
        .agg(F.max(F.struct("month", "day", "level")).alias("passing"))
    )
