"""Helpers for spans of words or bytes to remove from documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.arrays import covered, find_true_runs

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def collect_spans() -> Column:
    """Collect a document's spans. They are distinct, so the document's length bounds their count."""
    return F.collect_set(F.struct("start", "stop")).alias("spans")


def spans_to_flags(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert spans to a boolean mask over words or bytes. ``offsets`` delimits the documents."""
    doc_starts = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    return covered(doc_starts + starts, doc_starts + stops, offsets[-1])


def flags_to_spans(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a boolean mask to sorted per-document spans, one per maximal run of true values."""
    starts, stops = find_true_runs(flags, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    bounds = [
        (starts - doc_starts).astype(np.int32),
        (stops - doc_starts).astype(np.int32),
    ]
    return pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )
