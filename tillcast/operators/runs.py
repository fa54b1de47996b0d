"""Pack consecutive rows into arrays to reduce shuffle size."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive rows with equal ``keys`` into one row with an array per non-key column.

    Nothing is sorted or shuffled, so a key can have several runs; :func:`merge_runs` combines them.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys
            )
            run_starts = np.flatnonzero(reduce(pc.or_, key_changes).fill_null(True)) + 1
            offsets = pa.array(np.r_[0, run_starts, len(batch)], pa.int32())
            yield pa.RecordBatch.from_pydict(
                {key: batch[key].take(offsets[:-1]) for key in keys}
                | {
                    name: pa.ListArray.from_arrays(offsets, batch[name])
                    for name in value_cols
                }
            )

    output_template = df.select(
        *keys, *(F.array(name).alias(name) for name in value_cols)
    )
    return df.mapInArrow(pack_batches, output_template.schema)


def merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge :func:`pack_runs` output into one row per key, keeping the arrays aligned by index."""
    value_cols = [name for name in runs.columns if name not in keys]
    grouped = runs.groupBy(*keys).agg(
        F.collect_list(F.struct(*value_cols)).alias("runs")
    )
    return grouped.select(
        *keys, *(F.flatten(f"runs.{name}").alias(name) for name in value_cols)
    )
