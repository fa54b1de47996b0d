"""Ingest delivered history files into a raw table, loading each delivery exactly once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import broadcast_if_small, materialize, stage
from tillcast.functions.dates import to_timestamp_ntz
from tillcast.jobs.monitoring import JobResult
from tillcast.sources.deliveries import (
    DELIVERY_KEY,
    REJECTED_OUTCOMES,
    count_delivery_outcomes,
    loaded_lines,
    parse_lines,
    get_rejected_lines,
)
from tillcast.sources.outputs import OutputFolder, Write

DELIVERED_HISTORY = "delivered_history"
DELIVERY_QUARANTINE = "delivery_quarantine"
DELIVERIES = "deliveries"


def ingest_deliveries(
    lines: DataFrame, output: OutputFolder, arrived_before: date | None = None
) -> JobResult:
    """Load the deliveries that aren't yet recorded in the ``deliveries`` table.

    Loaded rows, quarantined lines and delivery records are committed together, so an interrupted
    run neither loses nor duplicates a delivery.
    """
    if arrived_before is not None:
        lines = lines.filter(F.col("arrived_at") < to_timestamp_ntz(arrived_before))
    with output.update() as update:
        if output.has(DELIVERIES):
            lines = _filter_new_deliveries(lines, output.read(DELIVERIES))
        parsed_lines = stage(parse_lines(lines))
        update.write(
            *build_delivery_writes(parsed_lines),
            Write.append(DELIVERIES, count_delivery_outcomes(parsed_lines))
        )
    return build_delivery_result(parsed_lines)


def build_delivery_writes(parsed_lines: DataFrame) -> list[Write]:
    """Build the writes that append parsed lines to the raw and quarantine tables."""
    return [
        Write.append(DELIVERED_HISTORY, loaded_lines(parsed_lines), ["month"]),
        Write.append(DELIVERY_QUARANTINE, get_rejected_lines(parsed_lines)),
    ]


def build_delivery_result(parsed_lines: DataFrame) -> JobResult:
    """Build a job result with the row counts and loaded rows for the parsed lines."""
    row_counts = parsed_lines.agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("outcome").isin(*REJECTED_OUTCOMES)).alias("rows_rejected"),
    )
    return JobResult(row_counts, loaded_lines(parsed_lines))


def _filter_new_deliveries(lines: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return lines from new deliveries, matching by key to avoid reading or shuffling old text."""
    delivery_keys = lines.select(DELIVERY_KEY).distinct()
    new_keys = materialize(delivery_keys.join(ingested, DELIVERY_KEY, "left_anti"))
    key_count, earliest_arrival = new_keys.agg(
        F.count("*"), F.min("arrived_at")
    ).first()
    recent_lines = lines.filter(
        F.col("arrived_at") >= to_timestamp_ntz(earliest_arrival or date.max)
    )
    return recent_lines.join(
        broadcast_if_small(new_keys, key_count), DELIVERY_KEY, "left_semi"
    )
