"""Maintain the conformed monthly history table, partitioned by year or month.

Each row tracks changes against the baseline (the table's initial load): ``change_kind`` is
``unchanged``, ``updated`` or ``inserted``, and updated rows keep their baseline values in
``replaced``. This makes change tracking independent of how merges are ordered or batched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import ForecastConfig
from tillcast.execution import broadcast_if_small, stage
from tillcast.jobs.deliveries import build_delivery_result
from tillcast.jobs.intake import Intake
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.calendar import day_details
from tillcast.operators.conform import HISTORY_RULES, HISTORY_VALUE_COLUMNS, MONTH_KEY
from tillcast.operators.settling import deduplicate_by_period, with_year
from tillcast.operators.versions import history_versions
from tillcast.sources.deliveries import loaded_lines, parse_lines, get_rejected_lines
from tillcast.sources.inputs import RawInputs
from tillcast.sources.outputs import OutputFolder, Update, Write, build_partition_filter

HISTORY_TABLE = "history"
DAY_DETAILS = "day_details"
HISTORY_QUARANTINE = "history_quarantine"
MERGE_QUARANTINE = "merge_quarantine"
VERSIONS_TABLE = "history_versions"

# Up to this ratio of existing to incoming rows, a merge reshuffles the affected partitions in full.
_MAX_SHUFFLED_ROWS_PER_LOAD = 4


def store_history(inputs: RawInputs, output: OutputFolder) -> JobResult:
    """Run a full refresh of the history table from the raw export."""
    intake = Intake.read(inputs, [HISTORY_RULES])
    with output.update() as update:
        update.write(
            build_initial_history_write(intake.usable(HISTORY_RULES)),
            Write(HISTORY_QUARANTINE, intake.quarantine()),
        )
    return JobResult(intake.accounts(), output.read(HISTORY_TABLE))


def store_calendar(output: OutputFolder, config: ForecastConfig) -> JobResult:
    """Write the stored history's calendar analogue table, so forecasts can run from the two."""
    with output.update() as update:
        update.write(
            Write(DAY_DETAILS, day_details(output.read(HISTORY_TABLE), config))
        )
    return JobResult(written=output.read(DAY_DETAILS))


def upsert_history(lines: DataFrame, output: OutputFolder) -> JobResult:
    """Upsert delivered lines into the history table. This operation is idempotent."""
    parsed_lines = stage(parse_lines(lines))
    with output.update() as update:
        merge_deliveries(parsed_lines, output, update)
    return build_delivery_result(parsed_lines)


def store_versions(inputs: RawInputs, output: OutputFolder) -> JobResult:
    """Write every version of each location-month record with its validity interval."""
    with output.update() as update:
        update.write(
            Write(VERSIONS_TABLE, history_versions(inputs.read(HISTORY_RULES.table)))
        )
    return JobResult(written=output.read(VERSIONS_TABLE))


def build_initial_history_write(valid_rows: DataFrame) -> Write:
    """Build the write that creates the baseline history table from persisted valid rows.

    Files are sorted by location, so queries for a few locations can skip most of each file.
    """
    history = _compare_with_baseline(
        deduplicate_by_period(valid_rows).withColumn(
            "start", F.struct(*HISTORY_VALUE_COLUMNS)
        )
    )
    sorted_history = history.sortWithinPartitions("year", "loc_num")
    return Write(HISTORY_TABLE, sorted_history, ["year"], clustered=True)


def merge_deliveries(
    parsed_lines: DataFrame, output: OutputFolder, update: Update
) -> list[int]:
    """Merge parsed lines into the history and return the years that are rewritten.

    Arrival time is used as the load timestamp. Each invalid line is quarantined only once.
    """
    rejected = get_rejected_lines(parsed_lines)
    if output.has(MERGE_QUARANTINE):
        rejected = rejected.join(output.read(MERGE_QUARANTINE), "line_id", "left_anti")
    incoming = loaded_lines(parsed_lines).withColumnRenamed("arrived_at", "loaded_at")
    merge_write = build_history_merge_write(incoming, output, "year")
    update.write(merge_write, Write.append(MERGE_QUARANTINE, rejected))
    return list(merge_write.replacing)


def build_history_merge_write(
    incoming: DataFrame, output: OutputFolder, partition_column: str
) -> Write:
    """Build the write that merges persisted or cached valid rows into the history.

    Only partitions with incoming rows are read. A small batch is deduplicated against only the
    existing rows with matching keys, and the rest are copied to the new files without a shuffle.
    """
    partition_counts = dict(
        with_year(incoming).groupBy(partition_column).count().collect()
    )
    values = F.struct(*HISTORY_VALUE_COLUMNS)
    incoming_count = sum(partition_counts.values())
    candidates = incoming.select(
        *HISTORY_RULES.readers, F.when(F.lit(False), values).alias("start")
    )
    unmatched, existing_count = None, 0
    if output.has(HISTORY_TABLE):
        entries = output.root.child(HISTORY_TABLE).names()
        if not all(
            name.startswith(("_", ".", f"{partition_column}=")) for name in entries
        ):
            raise ValueError(
                f"The history in {output.root.uri} isn't partitioned by {partition_column}"
            )
        existing = output.read(HISTORY_TABLE).filter(
            build_partition_filter(partition_column, partition_counts)
        )
        existing_count = existing.count()
        if existing_count > _MAX_SHUFFLED_ROWS_PER_LOAD * incoming_count:
            incoming_keys = broadcast_if_small(
                incoming.select(MONTH_KEY).distinct(), incoming_count
            )
            unmatched = existing.join(incoming_keys, MONTH_KEY, "left_anti")
            existing = existing.join(incoming_keys, MONTH_KEY, "left_semi")
            existing_count = incoming_count
        baseline = F.when(F.col("change_kind") == "unchanged", values).otherwise(
            F.col("replaced")
        )
        candidates = existing.select(
            *HISTORY_RULES.readers, baseline.alias("start")
        ).unionByName(candidates)
    merged = _compare_with_baseline(
        deduplicate_by_period(
            candidates,
            partition_column,
            incoming_count + existing_count,
            start=F.max("start"),
        )
    )
    merged = merged if unmatched is None else merged.unionByName(unmatched)
    return Write(
        HISTORY_TABLE,
        merged,
        [partition_column],
        replacing=sorted(partition_counts),
        clustered=True,
    )


def _compare_with_baseline(history: DataFrame) -> DataFrame:
    """Compare rows with their baseline values in ``start``, if any, and select the table schema."""
    baseline = F.col("start")
    is_updated = baseline != F.struct(*HISTORY_VALUE_COLUMNS)
    change_kind = (
        F.when(baseline.isNull(), "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
    replaced = F.when(is_updated, baseline).alias("replaced")
    return history.select(
        *HISTORY_RULES.readers, change_kind.alias("change_kind"), replaced, "year"
    )
