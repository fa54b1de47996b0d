"""Deduplicate the full history in the same shuffle that partitions it for downstream use.

Most months have a single load, so map-side aggregation would sort the history for no benefit. Only
locations with very many loads are pre-aggregated, which prevents hot keys from skewing a task. The
loads are scanned several times, so they should be materialized or cached.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import (
    estimate_write_task_count,
    find_hot_keys,
    estimate_sort_task_count,
)
from tillcast.operators.conform import HISTORY_RULES, MONTH_KEY, InputRules


@dataclass(frozen=True)
class LoadCensus:
    """Row count and hot location keys of a set of loads, reusable for any subset of them."""

    count: int
    busy: DataFrame | None

    @classmethod
    def take(cls, loads: DataFrame, max_rows: int | None = None) -> "LoadCensus":
        count = loads.count() if max_rows is None else max_rows
        return cls(count, find_hot_keys(loads, "loc_num", count))

    def settle(self, rules: InputRules, loads: DataFrame, *keys: str) -> DataFrame:
        """Deduplicate the loads, repartitioning by ``keys`` into partitions of bounded size."""
        num_partitions = estimate_sort_task_count(loads.sparkSession, self.count)
        return rules.winners(
            self.thinned(rules, loads).repartition(num_partitions, *keys)
        )

    def thinned(
        self, rules: InputRules, loads: DataFrame, **extra_aggs: Column
    ) -> DataFrame:
        """Deduplicate the loads of hot locations only, leaving the other rows unchanged."""
        if self.busy is None:
            return loads
        deduplicated = rules.winners(
            loads.join(self.busy, "loc_num", "left_semi"), **extra_aggs
        )
        other_loads = loads.join(self.busy, "loc_num", "left_anti")
        return other_loads.select(deduplicated.columns).unionByName(deduplicated)


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("month"))


def deduplicate_by_location(rules: InputRules, loads: DataFrame) -> DataFrame:
    """Deduplicate valid loads, repartitioning by location into partitions of bounded size."""
    return LoadCensus.take(loads).settle(rules, loads, "loc_num")


def deduplicate_by_period(
    loads: DataFrame,
    period: str = "year",
    max_rows: int | None = None,
    **extra_aggs: Column
) -> DataFrame:
    """Deduplicate valid loads and add ``year``, range partitioning by period and then location.

    Args:
        period: ``year`` or ``month``. A small period fits in one partition; a large one spans many.
        max_rows: An upper bound on the number of loads, used to skip the count.
        extra_aggs: Additional aggregates per location and month. Each must be named after its input
            column and be safe to reapply to its own partial results, like ``max``.
    """
    load_stats = LoadCensus.take(loads, max_rows)
    range_keys = list(dict.fromkeys([period, *MONTH_KEY, "year"]))
    rules = replace(
        HISTORY_RULES, key=range_keys, readers={**HISTORY_RULES.readers, "year": F.col}
    )
    df = with_year(load_stats.thinned(HISTORY_RULES, loads, **extra_aggs))
    num_partitions = estimate_write_task_count(loads.sparkSession, load_stats.count)
    return rules.winners(
        df.repartitionByRange(num_partitions, *range_keys), **extra_aggs
    )
