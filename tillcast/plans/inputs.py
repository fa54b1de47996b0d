"""Read and conform the input tables for a forecast."""

from dataclasses import dataclass
from enum import Flag, auto
from functools import partial

from pyspark.sql import DataFrame

from tillcast.config import ForecastConfig
from tillcast.execution import repartition_for_explode, run_in_parallel
from tillcast.operators.calendar import get_covered_patterns, day_details, known_actuals
from tillcast.operators.conform import (
    CANNIBALIZATION_RULES,
    DAYS_HISTORY_RULES,
    PRICE_CHANGE_RULES,
    PRICED_HISTORY_RULES,
    PROJECT_RULES,
    REINVEST_FACTOR_RULES,
    REQUEST_KEY,
    REQUEST_RULES,
    InputRules,
)
from tillcast.operators.factors import union_factors
from tillcast.operators.horizon import enrich_requests
from tillcast.sources.inputs import RawInputs


class ForecastPart(Flag):
    """Forecast components to compute. Inputs for omitted components are not read or joined."""

    CAPS = auto()
    CLOSURES = auto()
    PRICES = auto()
    FACTORS = auto()
    DAYS = CAPS | CLOSURES
    ALL = DAYS | PRICES | FACTORS


@dataclass(frozen=True)
class Inputs:
    """Typed inputs with invalid rows removed. Only projects and factors may have duplicate keys.

    Attributes:
        history: One row per location and month. Consumers filter to the months or locations they
            need, and Spark applies those filters before deduplicating restatements.
        loads: The history rows before deduplication, unless the history comes from a stored table.
        calendar: The stored analogue table, if available.
        price_calendar: Dated price changes, used instead of ``price_changes``.
        staged: Whether the history is simply the deduplicated ``loads`` and those are cheap to
            reread. If so, they are counted first and deduplicated in tasks of bounded size.
    """

    requests: DataFrame
    history: DataFrame
    projects: DataFrame | None = None
    factors: DataFrame | None = None
    price_changes: DataFrame | None = None
    loads: DataFrame | None = None
    calendar: DataFrame | None = None
    price_calendar: DataFrame | None = None
    staged: bool = False


def conformed(raw: RawInputs, rules: InputRules) -> DataFrame:
    return rules.conform(raw.read(rules.table))


def usable(raw: RawInputs, rules: InputRules) -> DataFrame:
    return rules.usable(raw.read(rules.table))


def usable_factors(raw: RawInputs) -> DataFrame:
    return union_factors(
        usable(raw, CANNIBALIZATION_RULES), usable(raw, REINVEST_FACTOR_RULES)
    )


def read_actuals(
    raw: RawInputs, config: ForecastConfig, rules: InputRules
) -> DataFrame:
    """Read the reported history months, with the columns defined by the given history rules."""
    return known_actuals(conformed(raw, rules), config).drop("loaded_at")


def read_calendar(raw: RawInputs, config: ForecastConfig) -> DataFrame:
    loads = usable(raw, DAYS_HISTORY_RULES)
    return day_details(DAYS_HISTORY_RULES.winners(loads), config, loads)


def read_covered_patterns(raw: RawInputs, config: ForecastConfig) -> DataFrame:
    return get_covered_patterns(usable(raw, DAYS_HISTORY_RULES), config)


def read_requests(raw: RawInputs, config: ForecastConfig) -> DataFrame:
    """Read and enrich the requests, repartitioned for exploding into months."""
    return enrich_requests(
        repartition_for_explode(conformed(raw, REQUEST_RULES), REQUEST_KEY), config
    )


def read_inputs(raw: RawInputs, parts: ForecastPart = ForecastPart.ALL) -> Inputs:
    """Create lazy DataFrames for the inputs required by ``parts``. No rows are read yet."""
    history_rules = (
        PRICED_HISTORY_RULES if ForecastPart.PRICES in parts else DAYS_HISTORY_RULES
    )
    readers = {
        "loads": partial(usable, raw, history_rules),
        "requests": partial(conformed, raw, REQUEST_RULES),
    }
    if ForecastPart.CLOSURES in parts:
        readers["projects"] = partial(usable, raw, PROJECT_RULES)
    if ForecastPart.FACTORS in parts:
        readers["factors"] = partial(usable_factors, raw)
    if ForecastPart.PRICES in parts and raw.has(PRICE_CHANGE_RULES.table):
        readers["price_changes"] = partial(conformed, raw, PRICE_CHANGE_RULES)
    tables = dict(zip(readers, run_in_parallel(raw.spark, readers.values())))
    return Inputs(
        history=history_rules.winners(tables["loads"]).drop("loaded_at"), **tables
    )
