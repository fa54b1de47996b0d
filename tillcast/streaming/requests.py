"""Streaming forecasts for incoming requests, using static history and plans."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.config import ForecastConfig, Scope
from tillcast.execution import (
    broadcast_if_small,
    estimate_write_task_count,
    run_in_parallel,
    materialize,
    force_shuffle_join,
    stage,
    stage_in_pieces,
)
from tillcast.operators import days, horizon
from tillcast.operators.calendar import day_details
from tillcast.operators.closures import expand_closure_months
from tillcast.operators.conform import (
    DAYS_HISTORY_RULES,
    PROJECT_RULES,
    REQUEST_KEY,
    REQUEST_RULES,
    count_rejected_rows,
)
from tillcast.operators.factors import FACTORS
from tillcast.operators.rows import merge_max_by_month
from tillcast.operators.settling import deduplicate_by_location
from tillcast.plans.forecast import pack_planned_adjustments, with_forecast_measures
from tillcast.plans.inputs import ForecastPart, conformed, usable, usable_factors
from tillcast.sources.inputs import RawInputs
from tillcast.sources.outputs import OutputFolder, Update, Write, build_partition_filter
from tillcast.streaming.batches import StreamSource, build_batch_writer, cached

ANSWERS = "answers"
ANSWERED_REQUESTS = "answered_requests"
REQUEST_QUARANTINE = "request_quarantine"

ANSWER_COLUMNS = [*REQUEST_KEY, "month", "days", *FACTORS, "age", "age_group"]
DEFAULT_BUCKETS = 8

# Exclude prices because they depend on the other requests in the same run.
_FORECAST_PARTS = ForecastPart.DAYS | ForecastPart.FACTORS
_PARTITION_COLUMNS = ["date_forecast", "bucket"]


class RequestForecaster:
    """Computes the parts of a live forecast that do not depend on other requests.

    The constructor aggregates history, projects and factors into the analogue calendar and one row
    per location, so batches never re-read those inputs. The per-location rows and the forecasts are
    hashed by location into ``buckets`` partitions, and each batch reads only the ones it needs.
    Use about one bucket for every few thousand locations.
    """

    def __init__(
        self,
        static_inputs: RawInputs,
        config: ForecastConfig,
        buckets: int = DEFAULT_BUCKETS,
    ):
        loads_df = stage_in_pieces(usable(static_inputs, DAYS_HISTORY_RULES))
        history_df = stage_in_pieces(
            deduplicate_by_location(DAYS_HISTORY_RULES, loads_df).drop("loaded_at")
        )
        closures_df = expand_closure_months(conformed(static_inputs, PROJECT_RULES))
        adjustments_df = merge_max_by_month(closures_df, usable_factors(static_inputs))
        self.buckets = buckets
        self._config = replace(config, scope=Scope.FORECAST)

        def stage_by_bucket(lookup_df: DataFrame) -> DataFrame:
            bucketed_df = lookup_df.withColumn("bucket", self.bucket()).hint(
                "rebalance", "bucket"
            )
            return stage(bucketed_df, ["bucket"])

        self._calendar, self._own_years, self._plans = run_in_parallel(
            static_inputs.spark,
            [
                lambda: materialize(day_details(history_df, config)),
                lambda: stage_by_bucket(days.build_own_calendars(history_df)),
                lambda: stage_by_bucket(pack_planned_adjustments(adjustments_df)),
            ],
        )

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("loc_num"), F.lit(self.buckets)).cast("int")

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return monthly forecast rows, range-partitioned for writing.

        The requests must already be conformed and have a ``bucket`` column.
        """
        bucket_counts = dict(requests_df.groupBy("bucket").count().collect())
        request_count = sum(bucket_counts.values())
        locations_df = broadcast_if_small(requests_df.select("loc_num"), request_count)

        def filter_to_requested_locations(lookup_df: DataFrame) -> DataFrame:
            pruned_df = lookup_df.filter(
                build_partition_filter("bucket", bucket_counts)
            ).drop("bucket")
            return force_shuffle_join(
                pruned_df.join(locations_df, "loc_num", "left_semi")
            )

        task_count = estimate_write_task_count(
            requests_df.sparkSession, request_count * self._config.horizon_months
        )
        enriched_df = (
            horizon.enrich_requests(requests_df, self._config)
            .transform(
                days.with_own_year, filter_to_requested_locations(self._own_years)
            )
            .join(filter_to_requested_locations(self._plans), "loc_num", "left")
            .repartitionByRange(task_count, *_PARTITION_COLUMNS, "loc_num")
        )
        horizon_df = horizon.build_horizon_days(enriched_df, self._calendar)
        return with_forecast_measures(horizon_df, self._config, _FORECAST_PARTS).select(
            *ANSWER_COLUMNS, "bucket"
        )


def answer_requests(
    feed: StreamSource, output: OutputFolder, forecaster: RequestForecaster
) -> DataStreamWriter:
    """Upsert forecasts for raw requests into ``answers``, partitioned by forecast date and bucket.

    Forecasts for new requests are appended. If a request's key already exists, its partition is
    rewritten only when it outranks the stored request, whose forecast rows are then replaced.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        if (
            update.progress.setdefault(f"{ANSWERS}_buckets", forecaster.buckets)
            != forecaster.buckets
        ):
            raise ValueError(
                "The number of buckets can't change once answers are stored"
            )
        with (
            cached(REQUEST_RULES.sift(batch_df)) as validated_df,
            cached(
                _get_requests_to_upsert(
                    REQUEST_RULES.accepted(validated_df), output, forecaster.bucket()
                )
            ) as upserts_df,
        ):
            updates_df = upserts_df.filter("displaces")
            update_counts = dict(
                updates_df.groupBy(F.struct(*_PARTITION_COLUMNS)).count().collect()
            )
            updated_keys_df = broadcast_if_small(
                updates_df.select(REQUEST_KEY), sum(update_counts.values())
            )

            def build_upsert_write(
                table: str, df: DataFrame, partition_columns: list[str]
            ) -> Write:
                affected_partitions = sorted(
                    {
                        tuple(key[name] for name in partition_columns)
                        for key in update_counts
                    }
                )
                if affected_partitions:
                    stored_df = output.read(table).filter(
                        build_partition_filter(partition_columns, affected_partitions)
                    )
                    df = df.unionByName(
                        stored_df.join(updated_keys_df, REQUEST_KEY, "left_anti")
                    )
                return Write(
                    table,
                    df,
                    partition_columns,
                    replacing=affected_partitions,
                    clustered=True,
                )

            requests_df = upserts_df.drop("displaces")
            update.write(
                build_upsert_write(
                    ANSWERS, forecaster.answer(requests_df), _PARTITION_COLUMNS
                ),
                build_upsert_write(
                    ANSWERED_REQUESTS,
                    requests_df.hint("rebalance", "bucket"),
                    ["bucket"],
                ),
                Write.append(
                    REQUEST_QUARANTINE,
                    count_rejected_rows(REQUEST_RULES.rejected(validated_df)),
                ),
            )

    return build_batch_writer(feed, output, "request_stream", process_batch)


def _get_requests_to_upsert(
    requests_df: DataFrame, output: OutputFolder, bucket: Column
) -> DataFrame:
    """Return valid requests that are new or outrank a stored one; ``displaces`` flags the latter."""
    ranking = F.struct(*REQUEST_RULES.ranking)
    stored_ranking = F.col("held")
    candidates_df = requests_df.withColumn("held", F.when(F.lit(False), ranking))
    if output.has(ANSWERED_REQUESTS):
        bucket_counts = dict(requests_df.groupBy(bucket).count().collect())
        keys_df = broadcast_if_small(
            requests_df.select(REQUEST_KEY).distinct(), sum(bucket_counts.values())
        )
        stored_df = (
            output.read(ANSWERED_REQUESTS)
            .filter(build_partition_filter("bucket", bucket_counts))
            .drop("bucket")
        )
        matched_df = stored_df.join(keys_df, REQUEST_KEY, "left_semi")
        candidates_df = candidates_df.unionByName(
            matched_df.withColumn("held", ranking)
        )
    return (
        REQUEST_RULES.winners(candidates_df, held=F.max(stored_ranking))
        .filter(~ranking.eqNullSafe(stored_ranking))
        .withColumns({"displaces": stored_ranking.isNotNull(), "bucket": bucket})
        .drop("held")
    )
