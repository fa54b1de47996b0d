"""Helpers for checkpointing, join hints, partition sizing and running Spark jobs concurrently.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive the loss of
the executors that computed them.
"""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.filesystem import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MIN_ROWS_PER_FILE = 50_000
MAX_ROWS_PER_TASK = 10_000_000
# Sorting this many forecast rows takes a few hundred megabytes and doesn't spill to disk.
MAX_SORTED_ROWS = 2_000_000
MAX_ROWS_PER_PIECE = 100_000
HOT_KEY_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 50

_checkpoint_folder_lock = threading.Lock()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    _get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, for large results with multiple readers.

    Unlike a checkpoint, Parquet gives each reader column pruning and predicate pushdown.
    """
    spark = frame.sparkSession
    path = create_temp_folder(spark).path("rows")
    frame.write.options(**options).parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(frame.schema).parquet(path)


def stage_in_pieces(frame: DataFrame) -> DataFrame:
    """Like :func:`stage`, but cap the rows per file, for narrow rows that are sorted downstream.

    Spark sizes input partitions by bytes, so one can hold any number of highly compressed rows. By
    default it assigns at most 32 files to a task, so capping rows per file bounds rows per task.
    """
    return stage(frame, compression="zstd", maxRecordsPerFile=MAX_ROWS_PER_PIECE)


def create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder accessible to all executors for the lifetime of the application."""
    return _get_shared_folder(spark).temporary_child("tillcast")


def is_broadcastable(max_rows: int) -> bool:
    """Return whether a narrow DataFrame of at most ``max_rows`` rows can be broadcast."""
    return max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows`` is within the limit, or force a shuffle join."""
    return (
        F.broadcast(frame) if is_broadcastable(max_rows) else force_shuffle_join(frame)
    )


def force_shuffle_join(frame: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast join.

    Spark's size estimates ignore the rows that ``explode`` adds, so it would otherwise broadcast
    a DataFrame a hundred times larger than estimated.
    """
    return frame.hint("merge")


def enable_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so Spark can split skewed partitions when joining it to its source.

    Skew join optimization only applies if both sides are shuffled for the join, and an aggregate
    already grouped by the join key would not be.
    """
    return aggregated_df.hint("rebalance")


def find_hot_keys(frame: DataFrame, key: str, max_rows: int) -> DataFrame | None:
    """Return hot keys found by sampling, with a join hint, or None if there are too few rows.

    Sampling may miss keys near the threshold, so use this to guide partitioning, never for results.
    """
    if max_rows <= HOT_KEY_ROWS:
        return None
    counts_df = (
        frame.sample(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, seed=0).groupBy(key).count()
    )
    hot_keys_df = materialize(
        counts_df.filter(F.col("count") >= _SAMPLES_PER_HOT_KEY).select(key)
    )
    return broadcast_if_small(hot_keys_df, max_rows // HOT_KEY_ROWS)


def repartition_for_explode(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before an explode.

    Adaptive query execution would otherwise coalesce partitions based on their pre-explode size.
    """
    return frame.repartition(get_shuffle_partitions(frame), *keys)


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to produce ``rows`` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MAX_ROWS_PER_TASK)
    )


def estimate_sort_task_count(spark: SparkSession, rows: int) -> int:
    """Like :func:`estimate_task_count`, but for tasks that sort all their rows in memory."""
    return max(estimate_task_count(spark, rows), math.ceil(rows / MAX_SORTED_ROWS))


def estimate_write_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a partitioned write, allowing sorts and avoiding small files."""
    return max(1, min(estimate_sort_task_count(spark, rows), rows // MIN_ROWS_PER_FILE))


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    Fails fast: the first error cancels the other steps' running Spark jobs.
    """
    sc = spark.sparkContext
    job_tag = f"tillcast-{uuid.uuid4().hex}"

    def run_step(step: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return step()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            sc.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        uri = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if uri is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            local_temp_folder = Folder(spark, Path(tempfile.gettempdir()).as_uri())
            uri = local_temp_folder.temporary_child("tillcast").uri
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(uri)
    return Folder(spark, uri)
