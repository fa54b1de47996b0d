"""Helpers for running vectorised functions on size-limited batches in Spark tasks.

The functions take Arrow data and return a dict mapping column names to arrays.
"""

import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.execution import create_temp_folder
from tillcast.llm.arrays import find_run_offsets
from tillcast.llm.documents import with_struct_fields

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
_MIN_ROW_BYTES = 64
_PACKAGE = __name__.partition(".")[0]

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def compute_bucket_count(
    spark: SparkSession, total_size: float, bucket_size: float
) -> int:
    """Return a bucket count that caps buckets at about ``bucket_size`` and keeps all cores busy."""
    return max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(total_size / bucket_size)
    )


def add_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes for each row. Only ``inputs`` are sent to Python.

    Each call receives about ``chunk_bytes`` of the first input column, or a single oversized row.
    """
    to_batch = _prepare_batch_converter(df.sparkSession, schema)

    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), chunk_bytes
        ):
            yield to_batch(func(chunk)).to_struct_array()

    # Mark as nondeterministic, or the optimizer may re-evaluate the UDF for each field a filter uses.
    udf = F.arrow_udf(compute, schema).asNondeterministic()
    return with_struct_fields(
        df, udf(F.struct(*(column.alias(name) for name, column in inputs.items())))
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, in chunks of about ``chunk_bytes`` of the first column."""
    to_batch = _prepare_batch_converter(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(to_batch, func(_split_batches(batches, chunk_bytes))),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must keep group sizes bounded.

    Set ``n_partitions`` to stop Spark from coalescing partitions that are small but slow to process.
    """
    to_batch = _prepare_batch_converter(df.sparkSession, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, func(pa.Table.from_batches(list(batches))))

    # Repartition explicitly, or Spark would reuse a partitioning on a subset of keys, even if skewed.
    partitioned_df = (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
    return partitioned_df.groupBy(*keys).applyInArrow(process_group, schema)


def deduplicate_within_task(
    chunks: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by ``keys`` within a task, keeping the first occurrence."""
    seen = set()
    for chunk in chunks:
        unseen_indices = []
        for index, key in enumerate(zip(*(chunk[name].to_pylist() for name in keys))):
            if key not in seen:
                seen.add(key)
                unseen_indices.append(index)
        if unseen_indices:
            yield (
                chunk
                if len(unseen_indices) == len(chunk)
                else chunk.take(unseen_indices)
            )


def concat_outputs(outputs: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate small outputs into one. Yield nothing if there are no outputs."""
    outputs = list(outputs)
    if outputs:
        yield {
            name: np.concatenate([output[name] for output in outputs])
            for name in outputs[0]
        }


def _split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch[0].type in (
            pa.binary(),
            pa.string(),
            pa.large_binary(),
            pa.large_string(),
        ):
            sizes = pc.binary_length(batch[0]).fill_null(0).to_numpy()
        else:
            sizes = np.full(len(batch), batch[0].nbytes // max(len(batch), 1))
        offsets = find_run_offsets(
            np.cumsum(sizes.clip(_MIN_ROW_BYTES), dtype=np.int64) // chunk_bytes
        )
        for start, stop in pairwise(offsets):
            yield batch.slice(start, stop - start)


def _prepare_batch_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Ship the package to executors and return a batch converter that null-fills missing columns."""
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        arrays = []
        for field in arrow_schema:
            values = (
                columns[field.name]
                if field.name in columns
                else pa.nulls(n_rows, field.type)
            )
            if isinstance(values, pa.ChunkedArray):
                values = values.combine_chunks()
            is_arrow = isinstance(values, pa.Array)
            arrays.append(
                values.cast(field.type) if is_arrow else pa.array(values, field.type)
            )
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return to_batch


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so they don't need it installed."""
    context = spark.sparkContext
    with _shipping_lock:
        if context.applicationId in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_package_files(
                resources.files(_PACKAGE), _PACKAGE
            ):
                archive.writestr(name, source)
        folder, name = create_temp_folder(spark), f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
        folder.create_file(name, zip_buffer.getvalue())
        context.addPyFile(folder.path(name))
        _shipped_to.add(context.applicationId)


def _iter_package_files(folder, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_package_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith((".py", ".sql")):
            yield f"{path}/{entry.name}", entry.read_bytes()
