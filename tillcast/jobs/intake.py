"""Read and validate a job's raw inputs, accounting for every row."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import run_in_parallel, stage_in_pieces
from tillcast.operators.conform import (
    CANNIBALIZATION_RULES,
    HISTORY_RULES,
    PRICE_CALENDAR_RULES,
    PRICE_CHANGE_RULES,
    PRICED_HISTORY_RULES,
    PROJECT_RULES,
    REINVEST_FACTOR_RULES,
    REQUEST_RULES,
    InputRules,
    count_rejected_rows,
)
from tillcast.operators.factors import union_factors
from tillcast.operators.rows import union_all
from tillcast.plans.inputs import Inputs
from tillcast.sources.inputs import RawInputs

PLAN_INPUTS = (
    REQUEST_RULES,
    PROJECT_RULES,
    CANNIBALIZATION_RULES,
    REINVEST_FACTOR_RULES,
)
REQUIRED_INPUTS = (HISTORY_RULES, *PLAN_INPUTS)


def open_inputs(
    source: RawInputs, input_rules: Iterable[InputRules]
) -> dict[InputRules, DataFrame]:
    """Read each input's raw rows with ``marked=True``, failing fast on a missing file or column."""
    tasks = {
        rules: partial(source.read, rules.table, marked=True) for rules in input_rules
    }
    return dict(zip(tasks, run_in_parallel(source.spark, tasks.values())))


def get_plan_inputs(source: RawInputs) -> list[InputRules]:
    """Return rules for the non-history inputs: requests, projects, factors and any price changes."""
    return [
        *PLAN_INPUTS,
        *([PRICE_CHANGE_RULES] if source.has(PRICE_CHANGE_RULES.table) else []),
    ]


class Intake:
    """Raw inputs, each parsed once and split into valid and quarantined rows.

    Validation requires no shuffle. Deduplication is deferred until each consumer has applied its
    filters.
    """

    def __init__(self, marked: Mapping[InputRules, DataFrame]):
        spark = next(iter(marked.values())).sparkSession
        tasks = [
            partial(stage_in_pieces, rules.sift(df)) for rules, df in marked.items()
        ]
        self.sifted = dict(zip(marked, run_in_parallel(spark, tasks)))

    @classmethod
    def read(cls, source: RawInputs, input_rules: Iterable[InputRules]) -> "Intake":
        return cls(open_inputs(source, input_rules))

    def usable(self, rules: InputRules) -> DataFrame:
        return rules.accepted(self.sifted[rules])

    def conformed(self, rules: InputRules) -> DataFrame:
        return rules.winners(self.usable(rules))

    def forecast_inputs(self, stored_history: DataFrame | None = None) -> Inputs:
        """Build the forecast inputs, using ``stored_history`` instead of raw history if given."""
        loads = self.usable(PRICED_HISTORY_RULES) if stored_history is None else None
        optional_rules = (
            rules
            for rules in (PRICE_CHANGE_RULES, PRICE_CALENDAR_RULES)
            if rules in self.sifted
        )
        return Inputs(
            requests=self.conformed(REQUEST_RULES),
            history=(
                stored_history if loads is None else PRICED_HISTORY_RULES.winners(loads)
            ),
            loads=loads,
            staged=loads is not None,
            projects=self.usable(PROJECT_RULES),
            factors=union_factors(
                self.usable(CANNIBALIZATION_RULES), self.usable(REINVEST_FACTOR_RULES)
            ),
            **{rules.table: self.conformed(rules) for rules in optional_rules},
        )

    def quarantine(self) -> DataFrame:
        """Return each distinct rejected row with its table, reason and occurrence count."""
        return count_rejected_rows(
            union_all(rules.rejected(df) for rules, df in self.sifted.items())
        )

    def accounts(self) -> DataFrame:
        """Return the number of rows read and rejected for each input."""
        return union_all(
            df.agg(
                F.lit(rules.table).alias("table_name"),
                F.count("*").alias("rows_read"),
                F.count("reason").alias("rows_rejected"),
            )
            for rules, df in self.sifted.items()
        )
