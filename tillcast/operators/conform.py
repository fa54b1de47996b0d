"""Parse, validate and deduplicate raw exports into typed tables with one row per key.

Deduplication uses an aggregate rather than a window to handle skew. With partial aggregation,
even a hot key that holds a third of all rows shuffles only one row per task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import (
    clean_text,
    finite,
    location_key,
    parse_date,
    parse_month,
)
from tillcast.sources.schemas import MALFORMED_COLUMN

# Sentinel for an unknown closing date.
FAR_FUTURE = date(2200, 1, 1)

REQUEST_KEY = ["loc_num", "date_forecast"]
MONTH_KEY = ["loc_num", "month"]
FORECAST_KEY = [*REQUEST_KEY, "month"]


@dataclass(frozen=True, eq=False)
class InputRules:
    """Parsing, validation and deduplication rules for one input table.

    Attributes:
        table: Name of the raw input.
        readers: Maps each column to the function that parses its raw value.
        key: Columns that identify a row. A row with a null in any of them is invalid.
        required: Other columns that must be non-null.
        checks: Other conditions that make a typed row invalid, keyed by rejection reason.
        ranking: Non-key columns used to rank duplicates, in order of precedence.
        keep: Which ranked row to keep for each key. The whole row is kept, and nulls rank last.
    """

    table: str
    readers: Mapping[str, Callable[[str], Column]]
    key: list[str]
    required: list[str] = field(default_factory=list)
    checks: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    ranking: list[str] = field(default_factory=list)
    keep: Literal["greatest", "least"] = "greatest"

    def typed(self, raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Parse every raw row and append ``extra_columns``, evaluated on the raw values."""
        return raw_df.select(*map(self._read, self.readers), *extra_columns)

    def usable(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass validation, including duplicates."""
        required_columns = self.key + self.required
        # Predicate pushdown through a projection would make each filter re-parse its columns.
        # Spark can't push filters below stack(), which here emits one row per input row.
        parsed_once = F.stack(F.lit(1), *map(self._read, required_columns)).alias(
            *required_columns
        )
        optional_columns = [
            self._read(name) for name in self.readers if name not in required_columns
        ]
        predicates = [
            *map(F.isnotnull, required_columns),
            *(~check() for check in self.checks.values()),
        ]
        return (
            raw_df.select(parsed_once, *optional_columns)
            .filter(reduce(and_, predicates))
            .select(*self.readers)
        )

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Return one typed row per key. Downstream key filters are pushed below the shuffle."""
        return self.winners(self.usable(raw_df))

    def winners(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Deduplicate valid, typed rows by key, computing any extra ``aggregates`` per key."""
        return (
            rows.groupBy(self.key)
            .agg(
                self._winner(), *(expr.alias(name) for name, expr in aggregates.items())
            )
            .select(*self._winning_values(), *aggregates)
        )

    def sift(self, marked: DataFrame) -> DataFrame:
        """Parse and validate an input that has the malformed-record column, without a shuffle.

        Invalid rows get a ``reason`` and a ``raw_row``: the original text if malformed, else JSON.
        """
        raw_row = F.coalesce(MALFORMED_COLUMN, F.to_json("raw_row"))
        return (
            self.typed(marked, F.struct("*").alias("raw_row"), F.col(MALFORMED_COLUMN))
            .withColumn("reason", self._reason())
            .withColumn("raw_row", F.when(F.col("reason").isNotNull(), raw_row))
            .drop(MALFORMED_COLUMN)
        )

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return the valid rows from :meth:`sift`, including duplicates."""
        return validated_df.filter(F.col("reason").isNull()).select(*self.readers)

    def rejected(self, validated_df: DataFrame) -> DataFrame:
        """Return the invalid rows from :meth:`sift`, in a schema shared by all inputs."""
        return validated_df.filter(F.col("reason").isNotNull()).select(
            F.lit(self.table).alias("table_name"), "reason", "raw_row"
        )

    def through(self, column: str) -> "InputRules":
        """Return a copy of the rules with the columns ranked after ``column`` pruned.

        They can't affect the deduplicated values of the other columns, so a caller that doesn't
        need them can skip reading, parsing and shuffling them.
        """
        ranking = self.ranking[: self.ranking.index(column) + 1]
        readers = {
            name: read
            for name, read in self.readers.items()
            if name in self.key + ranking
        }
        return replace(self, readers=readers, ranking=ranking)

    def _read(self, name: str) -> Column:
        return self.readers[name](name).alias(name)

    def _reason(self) -> Column:
        null_reasons = [
            F.when(F.isnull(name), f"no_{name}") for name in self.key + self.required
        ]
        check_reasons = [
            F.when(check(), reason) for reason, check in self.checks.items()
        ]
        return F.coalesce(
            F.when(F.isnotnull(MALFORMED_COLUMN), "malformed"),
            *null_reasons,
            *check_reasons,
        )

    def _winner(self) -> Column:
        if self.keep == "greatest":
            return F.max(F.struct(*self.ranking)).alias("winner")
        nulls_last = [
            sort_key for name in self.ranking for sort_key in (F.isnull(name), name)
        ]
        return F.min(F.struct(*nulls_last)).alias("winner")

    def _winning_values(self) -> list[str]:
        return [name if name in self.key else f"winner.{name}" for name in self.readers]


def count_rejected_rows(rejected_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct rejected row as ``copies``."""
    return rejected_df.groupBy(rejected_df.columns).agg(F.count("*").alias("copies"))


def get_history_owner_keys(history: DataFrame) -> list[str]:
    """Return the grouping keys: the request key for point-in-time history, else the location."""
    return REQUEST_KEY if "date_forecast" in history.columns else ["loc_num"]


def is_reversed() -> Column:
    """Check whether a typed project reopens before it shuts down."""
    return F.col("reopen") < F.col("shutdown")


def _parse_closing_date(column: str) -> Column:
    return F.coalesce(parse_date(column), F.lit(FAR_FUTURE))


REQUEST_RULES = InputRules(
    table="sales_days_future",
    readers={
        "loc_num": location_key,
        "date_forecast": parse_date,
        "open_date": parse_date,
        "close_date": _parse_closing_date,
        "location_type_code": clean_text,
        "price_group": clean_text,
        "months_predict": F.col,
    },
    key=REQUEST_KEY,
    required=["open_date", "location_type_code"],
    checks={
        "no_horizon": lambda: F.coalesce(F.col("months_predict") < 1, F.lit(False))
    },
    ranking=[
        "open_date",
        "close_date",
        "location_type_code",
        "price_group",
        "months_predict",
    ],
    keep="least",
)

HISTORY_RULES = InputRules(
    table="sales_monthly",
    readers={
        "loc_num": location_key,
        "month": parse_month,
        "days": F.col,
        "open_date": parse_date,
        "inflation_factor_ending": finite,
        "loaded_at": F.col,
    },
    key=MONTH_KEY,
    ranking=["loaded_at", "days", "inflation_factor_ending", "open_date"],
)
DAYS_HISTORY_RULES = HISTORY_RULES.through("days")
PRICED_HISTORY_RULES = HISTORY_RULES.through("inflation_factor_ending")
HISTORY_VALUE_COLUMNS = ["days", "open_date", "inflation_factor_ending"]

PROJECT_RULES = InputRules(
    table="reinvestment_projects",
    readers={"loc_num": location_key, "shutdown": parse_date, "reopen": parse_date},
    key=["loc_num", "shutdown", "reopen"],
    checks={"reversed": is_reversed},
)

CANNIBALIZATION_RULES = InputRules(
    table="cannibalization",
    readers={"loc_num": location_key, "month": parse_month, "gocf": finite},
    key=MONTH_KEY,
    required=["gocf"],
    ranking=["gocf"],
)

REINVEST_FACTOR_RULES = InputRules(
    table="reinvest_factors",
    readers={"loc_num": location_key, "month": parse_month, "factor": finite},
    key=MONTH_KEY,
    required=["factor"],
    ranking=["factor"],
)

PRICE_CHANGE_RULES = InputRules(
    table="price_changes",
    readers={"loc_num": location_key, "inc": finite},
    key=["loc_num"],
    required=["inc"],
    ranking=["inc"],
)

PRICE_CALENDAR_RULES = InputRules(
    table="price_calendar",
    readers={"loc_num": location_key, "effective": parse_date, "inc": finite},
    key=["loc_num", "effective"],
    required=["inc"],
    ranking=["inc"],
)
