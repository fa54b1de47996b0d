"""Incremental table updates from the stream of history loads and restatements."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.config import ForecastConfig
from tillcast.execution import broadcast_if_small
from tillcast.jobs.history import (
    DAY_DETAILS,
    HISTORY_QUARANTINE,
    HISTORY_TABLE,
    build_history_merge_write,
)
from tillcast.operators.calendar import select_analogues, known_actuals
from tillcast.operators.conform import (
    HISTORY_RULES,
    PRICED_HISTORY_RULES,
    count_rejected_rows,
)
from tillcast.operators.days import get_recent_months
from tillcast.reports.history import daily_loads, monthly_summary
from tillcast.sources.outputs import OutputFolder, Update, Write, build_partition_filter
from tillcast.streaming.batches import StreamSource, build_batch_writer, cached

MONTHLY_TOTALS = "monthly_totals"
LOCATION_STATES = "location_states"
DAILY_LOADS = "daily_loads"

_MAX_UNCOMPACTED_BATCHES = 100


def maintain_history(feed: StreamSource, output: OutputFolder) -> DataStreamWriter:
    """Upsert each batch into the history table, rewriting only the affected month partitions."""
    return _merge_batches(feed, output, lambda update, months: None)


def maintain_monthly_totals(
    feed: StreamSource, output: OutputFolder
) -> DataStreamWriter:
    """Like :func:`maintain_history`, but also update the chain-wide ``monthly_totals``."""
    return _merge_batches(
        feed,
        output,
        lambda update, months: _recompute_monthly_totals(output, update, months),
    )


def maintain_day_details(
    feed: StreamSource, output: OutputFolder, config: ForecastConfig
) -> DataStreamWriter:
    """Like :func:`maintain_monthly_totals`, but also build the analogue table from the medians."""

    def refresh_derived_tables(update: Update, months: Sequence[date]) -> None:
        _recompute_monthly_totals(output, update, months)
        medians_df = known_actuals(update.written(MONTHLY_TOTALS), config)
        update.write(Write(DAY_DETAILS, select_analogues(medians_df)))

    return _merge_batches(feed, output, refresh_derived_tables)


def maintain_location_state(
    feed: StreamSource, output: OutputFolder
) -> DataStreamWriter:
    """Maintain each location's latest 12 months and their summary; see :func:`location_state`.

    A month that leaves this window can never re-enter it, so no older state is needed. Each batch
    appends a new ``version`` for the affected locations only. The table is compacted to the latest
    versions once the appended rows outnumber the rest, or after ``_MAX_UNCOMPACTED_BATCHES`` batches.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        progress = update.progress.setdefault(
            LOCATION_STATES, {"version": 0, "batches": 0, "rows": 0}
        )
        stored_df = (
            output.read(LOCATION_STATES) if output.has(LOCATION_STATES) else None
        )
        with cached(PRICED_HISTORY_RULES.conform(batch_df)) as history_df:
            locations_df = history_df.select("loc_num").distinct()
            location_count = locations_df.count()
            if stored_df is not None:
                previous_df = stored_df.join(
                    broadcast_if_small(locations_df, location_count),
                    "loc_num",
                    "left_semi",
                )
                previous_df = _get_latest_states(previous_df).select(
                    "loc_num", F.inline("months")
                )
                history_df = PRICED_HISTORY_RULES.winners(
                    previous_df.unionByName(history_df).repartition("loc_num")
                )
            states_df = _summarize_history(history_df).withColumn(
                "version", F.lit(progress["version"]).cast("long")
            )
            progress["version"] += 1
            progress["batches"] += 1
            progress["rows"] += location_count
            if stored_df is None:
                write = Write(LOCATION_STATES, states_df)
            elif (
                progress["batches"] > _MAX_UNCOMPACTED_BATCHES
                or 2 * progress["rows"] > stored_df.count() + location_count
            ):
                write = Write(
                    LOCATION_STATES,
                    _get_latest_states(stored_df.unionByName(states_df)),
                )
            else:
                write = Write.append(LOCATION_STATES, states_df)
            if write.replacing is None:
                progress.update(batches=0, rows=0)
            update.write(write)

    return build_batch_writer(feed, output, "location_state_stream", process_batch)


def location_state(output: OutputFolder) -> DataFrame:
    """Return each location's current state: the stored row with the highest ``version``."""
    return _get_latest_states(output.read(LOCATION_STATES).drop("months")).drop(
        "version"
    )


def monitor_daily_loads(
    feed: StreamSource, output: OutputFolder, config: ForecastConfig
) -> DataStreamWriter:
    """Add each batch's load counts to the stored totals, keeping one row per day."""

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        counts_df = daily_loads(batch_df, config)
        if output.has(DAILY_LOADS):
            date_column, *metric_columns = counts_df.columns
            combined_df = counts_df.unionByName(output.read(DAILY_LOADS))
            counts_df = combined_df.groupBy(date_column).agg(
                *(F.sum(name).alias(name) for name in metric_columns)
            )
        update.write(Write(DAILY_LOADS, counts_df))

    return build_batch_writer(feed, output, "daily_loads_stream", process_batch)


def _merge_batches(
    feed: StreamSource,
    output: OutputFolder,
    after_merge: Callable[[Update, Sequence[date]], None],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, update: Update) -> None:
        with cached(HISTORY_RULES.sift(batch_df)) as validated_df:
            merge_write = build_history_merge_write(
                HISTORY_RULES.accepted(validated_df), output, "month"
            )
            rejected_df = count_rejected_rows(HISTORY_RULES.rejected(validated_df))
            update.write(merge_write, Write.append(HISTORY_QUARANTINE, rejected_df))
        after_merge(update, merge_write.replacing)

    return build_batch_writer(feed, output, "history_stream", process_batch)


def _recompute_monthly_totals(
    output: OutputFolder, update: Update, months: Sequence[date]
) -> None:
    """Recompute totals for the rewritten months so that superseded rows no longer count."""
    totals_df = monthly_summary(update.written(HISTORY_TABLE))
    if output.has(MONTHLY_TOTALS):
        totals_df = totals_df.unionByName(
            output.read(MONTHLY_TOTALS).filter(~build_partition_filter("month", months))
        )
    update.write(Write(MONTHLY_TOTALS, totals_df))


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct(*states_df.columns), "version").alias("newest")
    return states_df.groupBy("loc_num").agg(latest_state).select("newest.*")


def _summarize_history(history_df: DataFrame) -> DataFrame:
    inflation_factor = F.col("inflation_factor_ending")
    return (
        get_recent_months(history_df)
        .groupBy("loc_num")
        .agg(
            F.max("recency").alias("month_count"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum("days").alias("total_days"),
            F.max_by(
                inflation_factor, F.when(inflation_factor.isNotNull(), F.col("month"))
            ).alias("latest_factor"),
            F.collect_list(F.struct("month", *PRICED_HISTORY_RULES.ranking)).alias(
                "months"
            ),
        )
    )
