"""Build the forecast as a Spark plan that never shuffles the forecast rows.

Each request explodes into about 120 months, so all shuffles, sorts and date arithmetic happen
before the explode, on one of two much smaller DataFrames:

* ``timeline`` has one row per forecast date and month, with analogue days and the inflation curve.
* ``prepared`` has one row per request, with its anchor and its location's caps, closures and
  factors, packed by month.

``expand`` then generates the monthly rows and populates them using lookups and simple arithmetic.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig, Scope
from tillcast.execution import (
    broadcast_if_small,
    estimate_write_task_count,
    run_in_parallel,
    is_broadcastable,
    materialize,
    force_shuffle_join,
    enable_skew_join,
    stage,
    estimate_task_count,
)
from tillcast.functions import as_column
from tillcast.functions.dates import reported_month
from tillcast.operators import days, factors, horizon, inflation
from tillcast.operators.age import with_age
from tillcast.operators.calendar import get_covered_patterns, day_details, known_actuals
from tillcast.operators.closures import expand_closure_months
from tillcast.operators.conform import (
    DAYS_HISTORY_RULES,
    MONTH_KEY,
    PRICED_HISTORY_RULES,
)
from tillcast.operators.rows import merge_max_by_month, pack_months
from tillcast.operators.settling import LoadCensus
from tillcast.plans.inputs import Inputs, ForecastPart, read_inputs
from tillcast.sources.inputs import InputFolder, InputFrames

FORECAST_COLUMNS = [
    "loc_num",
    "month",
    "date_forecast",
    "days",
    "inflation_factor",
    "age",
    "concept_code",
    "location_type_code",
    "gocf",
    "reinvestment_factor",
    "age_years",
    "age_group",
]

# Approximate number of history months that a report joins to each request. Used to size tasks.
_HISTORY_MONTHS = 360


@dataclass(frozen=True)
class RunExtent:
    """Measured size bounds for a run, used to choose broadcast joins and task counts."""

    max_timeline_rows: int
    max_forecast_rows: int
    requests: int
    capped_requests: int
    month_range: tuple[Column, Column]
    reported_months: list[int]

    @classmethod
    def measure(cls, requests: DataFrame, config: ForecastConfig) -> "RunExtent":
        def when_has_months(value: Column | str) -> Column:
            return F.when(horizon.has_forecast_months(), as_column(value))

        # Dates have low cardinality, so collect_set is safe and avoids extra shuffles.
        stats_df = requests.agg(
            F.size(F.collect_set("date_forecast")).cast("long")
            * (F.max(when_has_months("last_out")) + 1),
            F.sum(when_has_months(F.col("last_out") - F.col("first_out") + 1)),
            F.count("*"),
            F.count_if(days.has_own_calendar()),
            F.unix_date(F.min(when_has_months(horizon.month_at_offset("first_out")))),
            F.unix_date(F.max(when_has_months(horizon.month_at_offset("last_out")))),
            F.collect_set(
                F.unix_date(reported_month("date_forecast", config.report_day))
            ),
        )
        *stats, reported_months = stats_df.first()
        *row_counts, first_month, last_month = (value or 0 for value in stats)
        month_range = tuple(
            F.date_from_unix_date(F.lit(day)) for day in (first_month, last_month)
        )
        return cls(*row_counts, month_range, sorted(reported_months))


class ForecastPlan:
    """The plan for a single forecast run over conformed inputs.

    The calendar, timeline and anchors are computed eagerly on construction. The rest is lazy.

    Attributes:
        requests: The enriched requests.
        extent: Size bounds for the run.
        timeline: Each forecast date's months that have a calendar analogue, with the analogue days.
    """

    def __init__(
        self,
        inputs: Inputs,
        config: ForecastConfig,
        parts: ForecastPart = ForecastPart.ALL,
    ):
        self.inputs = inputs
        self.config = config
        self.parts = parts
        self.spark = inputs.requests.sparkSession
        self._census = LoadCensus.take(inputs.loads) if inputs.staged else None
        self.requests, calendar = run_in_parallel(
            self.spark, [self._take_requests, self._calendar]
        )
        materialize_timeline = partial(
            materialize, horizon.timeline(self.requests, calendar)
        )
        self.timeline, _ = run_in_parallel(
            self.spark, [materialize_timeline, self._take_locations]
        )

    @property
    def columns(self) -> list[str]:
        """The output columns of the forecast."""
        has_price_calendar = self.inputs.price_calendar is not None
        return (
            [*FORECAST_COLUMNS, "price_multiplier"]
            if has_price_calendar
            else FORECAST_COLUMNS
        )

    @cached_property
    def anchored(self) -> DataFrame:
        """The requests, with an observed or imputed ``anchor`` if the run forecasts prices."""
        if ForecastPart.PRICES not in self.parts:
            return self.requests
        peer_means = inflation.compute_peer_anchors(
            self._own_anchors, self.along_timeline, self.config
        )
        peer_means = (
            F.broadcast(peer_means)
            if is_broadcastable(self.extent.requests)
            else enable_skew_join(peer_means)
        )
        return inflation.with_imputed_anchor(self._own_anchors, peer_means, self.config)

    @cached_property
    def prepared(self) -> DataFrame:
        """The requests with all columns required by :meth:`expand`, partitioned by location."""
        requests = self.by_location(self.anchored)
        if ForecastPart.CAPS in self.parts:
            location_calendars = days.build_own_calendars(self._capped_history())
            requests = days.with_own_year(
                requests, force_shuffle_join(location_calendars)
            )
        if self._planned is not None:
            adjustments = pack_planned_adjustments(self.by_location(self._planned))
            requests = requests.join(force_shuffle_join(adjustments), "loc_num", "left")
        return requests

    @cached_property
    def checkpointed(self) -> DataFrame:
        """``prepared``, materialized once for jobs that read it multiple times.

        Each request includes its location's planned adjustments, which are much smaller in a
        columnar format than in a row format.
        """
        return stage(self.prepared, compression="zstd")

    def expand(self, prepared_df: DataFrame) -> DataFrame:
        """Return one row per prepared request and month, including all intermediate columns."""
        return with_forecast_measures(
            self.along_timeline(prepared_df, self._lookup), self.config, self.parts
        )

    def along_timeline(
        self, spans: DataFrame, timeline: DataFrame | None = None
    ) -> DataFrame:
        """Explode each span into its months on ``timeline``, which defaults to the plan's own."""
        months = self.timeline if timeline is None else timeline
        return horizon.along_timeline(
            spans, months, is_broadcastable(self.extent.max_timeline_rows)
        )

    def having_months(self, requests: DataFrame) -> DataFrame:
        """Filter to requests with at least one forecast row, exploding only the distinct spans."""
        span_months = self.along_timeline(
            self.requests.select(horizon.HORIZON_SPAN_COLUMNS).distinct()
        )
        nonempty_spans = broadcast_if_small(
            span_months.select(horizon.HORIZON_SPAN_COLUMNS).distinct(),
            self.extent.requests,
        )
        return requests.join(nonempty_spans, horizon.HORIZON_SPAN_COLUMNS, "left_semi")

    def highest_curve(self) -> Column:
        """Return the maximum inflation factor applied to any anchor in the run."""
        return self._lookup.agg(F.max("held.curve")).scalar()

    def actuals(self) -> DataFrame:
        """Return actuals for the requested locations, without deduplicating or shuffling others."""
        locations = broadcast_if_small(
            self.requests.select("loc_num"), self.extent.requests
        )
        actuals_df = known_actuals(self.inputs.history, self.config)
        return actuals_df.join(locations, "loc_num", "left_semi")

    def months(self) -> DataFrame:
        """Expand all requests into months. Grouping by location or request needs no shuffle."""
        return self.expand(self.prepared)

    def months_by_date(self, prepared_df: DataFrame) -> DataFrame:
        """Repartition, sort and expand materialized prepared requests for writing."""
        return self.expand(
            self.by_date(prepared_df).sortWithinPartitions("date_forecast", "loc_num")
        )

    def by_date(self, materialized_df: DataFrame) -> DataFrame:
        """Range-partition by request key, giving small forecast dates one task and large ones many."""
        num_partitions = estimate_write_task_count(
            self.spark, self.extent.max_forecast_rows
        )
        return materialized_df.repartitionByRange(
            num_partitions, "date_forecast", "loc_num"
        )

    def forecast(self) -> DataFrame:
        """Return the forecast, with one row per location, forecast date and month."""
        return self.months().select(self.columns)

    def by_location(self, df: DataFrame) -> DataFrame:
        """Co-partition conformed rows with ``prepared`` so that joining needs no further shuffle.

        The partition count is fixed because AQE sees only the data size before the explode.
        Each location's conformed row count is bounded by the calendar, so there are no hot keys.
        """
        estimated_rows = max(
            self.extent.max_forecast_rows, self.extent.requests * _HISTORY_MONTHS
        )
        return df.repartition(
            estimate_task_count(self.spark, estimated_rows), "loc_num"
        )

    def sized_like_timeline(self, df: DataFrame) -> DataFrame:
        """Choose the join strategy for data with at most one row per forecast date and month."""
        return broadcast_if_small(df, self.extent.max_timeline_rows)

    @cached_property
    def _lookup(self) -> DataFrame:
        """The timeline enriched with all columns that depend only on forecast date and month."""
        timeline, config = self.timeline, self.config
        if is_broadcastable(self.extent.max_timeline_rows):
            # The timeline will be broadcast anyway, and one partition avoids window shuffles.
            timeline = timeline.coalesce(1)
        if ForecastPart.PRICES in self.parts:
            rate = inflation.scope_rate(config.inflation, config.scope)
            timeline = inflation.with_lagged_curve(
                inflation.with_pricing_window_shift(timeline, config), rate
            )
            timeline = inflation.with_change_share(timeline, config)
        if ForecastPart.FACTORS in self.parts and config.scope == Scope.BACKTEST:
            timeline = factors.with_last_known_month(timeline, config)
        return timeline

    def _calendar(self) -> DataFrame:
        history = self.inputs.history
        loads = self.inputs.loads
        if self.inputs.calendar is not None:
            return self.inputs.calendar
        if self.parts & ForecastPart.DAYS:
            # Price levels don't affect a month's days, so exclude them from the shuffle.
            if self._census is not None:
                history = self._census.settle(DAYS_HISTORY_RULES, loads, *MONTH_KEY)
            elif loads is not None:
                history = DAYS_HISTORY_RULES.winners(loads)
            return day_details(history, self.config, loads)
        return get_covered_patterns(history if loads is None else loads, self.config)

    def _capped_history(self) -> DataFrame:
        """Return the days history of locations with their own calendar, partitioned by location."""
        capped_requests = self.requests.filter(
            horizon.has_forecast_months() & days.has_own_calendar()
        )
        capped_requests = broadcast_if_small(
            capped_requests, self.extent.capped_requests
        )
        if self._census is None:
            return self.by_location(
                self.inputs.history.join(capped_requests, "loc_num", "left_semi")
            )
        # The reduced loads have no hot keys, so one shuffle both deduplicates and partitions them.
        loads = self._census.thinned(DAYS_HISTORY_RULES, self.inputs.loads)
        return DAYS_HISTORY_RULES.winners(
            self.by_location(loads.join(capped_requests, "loc_num", "left_semi"))
        )

    def _take_requests(self) -> DataFrame:
        return materialize(horizon.enrich_requests(self.inputs.requests, self.config))

    def _take_locations(self) -> None:
        """Measure the run, then load location adjustments and anchors for the months it covers."""
        self.extent = RunExtent.measure(self.requests, self.config)
        self._planned, self._own_anchors = run_in_parallel(
            self.spark, [self._take_plans, self._take_anchors]
        )

    def _take_plans(self) -> DataFrame | None:
        extent, adjustments = self.extent, []
        if ForecastPart.CLOSURES in self.parts:
            adjustments.append(
                expand_closure_months(self.inputs.projects, extent.month_range)
            )
        if ForecastPart.FACTORS in self.parts:
            adjustments.append(
                self.inputs.factors.filter(F.col("month").between(*extent.month_range))
            )
        return merge_max_by_month(*adjustments) if adjustments else None

    def _take_anchors(self) -> DataFrame | None:
        if ForecastPart.PRICES not in self.parts:
            return None
        inputs = self.inputs
        anchor_months = self.extent.reported_months
        history = inputs.history
        if self._census is not None:
            history = self._census.settle(
                PRICED_HISTORY_RULES, inputs.loads, *MONTH_KEY
            )
        anchored_df = inflation.with_own_anchor(
            self.requests, history, self.config, anchor_months
        )
        if inputs.price_calendar is not None:
            anchored_df = inflation.with_dated_price_changes(
                anchored_df, inputs.price_calendar, self.config
            )
        if inputs.price_changes is None:
            return materialize(
                anchored_df.withColumn("inc", F.lit(None).cast("double"))
            )
        return materialize(anchored_df.join(inputs.price_changes, "loc_num", "left"))


def make_forecast(
    config: ForecastConfig,
    *,
    sales_days_future: DataFrame,
    sales_monthly: DataFrame,
    reinvestment_projects: DataFrame,
    cannibalization: DataFrame,
    reinvest_factors: DataFrame,
    price_changes: DataFrame | None = None,
) -> DataFrame:
    """Build a forecast from raw inputs. Location numbers and dates may be strings or typed."""
    raw = InputFrames(
        sales_days_future.sparkSession,
        sales_days_future=sales_days_future,
        sales_monthly=sales_monthly,
        reinvestment_projects=reinvestment_projects,
        cannibalization=cannibalization,
        reinvest_factors=reinvest_factors,
        price_changes=price_changes,
    )
    return ForecastPlan(read_inputs(raw), config).forecast()


def build_forecast_plan(
    spark: SparkSession,
    folder: str,
    config: ForecastConfig,
    parts: ForecastPart = ForecastPart.ALL,
) -> ForecastPlan:
    """Build a forecast plan from a folder of raw inputs."""
    return ForecastPlan(read_inputs(InputFolder(spark, folder), parts), config, parts)


def pack_planned_adjustments(adjustments: DataFrame) -> DataFrame:
    """Aggregate monthly closures and factors into one map per location, keyed by month."""
    return pack_months(adjustments, ["loc_num"], "planned_by_month")


def with_forecast_measures(
    df: DataFrame, config: ForecastConfig, parts: ForecastPart
) -> DataFrame:
    """Add the forecast columns for ``parts``, given one row per prepared request and month."""
    if parts & (ForecastPart.CLOSURES | ForecastPart.FACTORS):
        df = df.withColumn("planned", F.try_element_at("planned_by_month", "month"))
    if ForecastPart.CAPS in parts:
        df = days.with_capped_days(df)
    if ForecastPart.DAYS in parts:
        df = days.with_net_days(df)
    if ForecastPart.PRICES in parts:
        df = inflation.with_price_level(df)
    if "changes" in df.columns:
        df = inflation.with_price_multiplier(df, config)
    if ForecastPart.FACTORS in parts:
        df = df.withColumns(factors.build_factor_columns(config.scope))
    return with_age(df).withColumn("concept_code", F.col("location_type_code"))
