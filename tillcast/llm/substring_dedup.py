"""Passage deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams, so identical windows have the same
minimiser. Consecutive windows that share one form a super-k-mer, which is shuffled to the
minimiser's bucket as a single packed string. This shuffles about 3x the corpus size before
compression, compared with 50x for individual 50-word windows. Within a bucket, duplicates are found
by sorting windows on their words; hashes are only used for partitioning.

Super-k-mers with a hot minimiser are salted across all buckets. Only the earliest occurrences of
their windows in each bucket are repartitioned by window hash and deduplicated in a second pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.documents import (
    ROW_KEY,
    row_key,
    text_bytes,
    total_bytes,
    with_lookup_row,
)
from tillcast.llm.skew import estimate_hot_keys
from tillcast.llm.spans import SPANS_TYPE, collect_spans, flags_to_spans, spans_to_flags
from tillcast.llm.tasks import (
    Columns,
    add_columns,
    compute_bucket_count,
    map_chunks,
    map_groups,
    deduplicate_within_task,
)
from tillcast.llm.texts import Texts, distinct, pack, unpack
from tillcast.llm.workspace import Workspace, keep

_MINIMISER_WORDS = 4
_PACKED_BYTES_PER_BYTE = 3
_SEND_CHUNK_BYTES = 4 << 20
# A super-k-mer's source location and length in bytes.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("size", "i4")]
)
_PACKED_BUCKET_SCHEMA = "bucket int, places binary, strings binary"
_SPAN_SCHEMA = "doc long, variant long, start int, stop int"


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    bucket_bytes: int = 16 << 20,
    hot_count: int = 4096,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, so the first document with a passage keeps all its occurrences.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (in word positions) and ``kept_text``, which
    omits the removed words and their trailing whitespace. Null texts are treated as empty, and
    texts shorter than a window are unchanged. Rows with the same id are not deduplicated against
    each other, and null ids sort last. ``bucket_bytes`` and ``hot_count`` only affect partitioning,
    never the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    spans = _find_duplicate_spans(docs, window, bucket_bytes, hot_count)

    def remove_spans(joined: DataFrame, match: Column) -> DataFrame:
        inputs = {"text": text_bytes(), "spans": match["spans"]}
        output_schema = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary"
        return add_columns(joined, inputs, _remove_word_spans, output_schema)

    return with_lookup_row(docs, spans, remove_spans).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, bucket_bytes: int, hot_count: int
) -> DataFrame:
    spark = docs.sparkSession
    n_buckets = compute_bucket_count(
        spark, _PACKED_BYTES_PER_BYTE * total_bytes(docs), bucket_bytes
    )
    hot = estimate_hot_keys(
        docs, lambda texts: _SuperKmers.of(texts, window).minimisers, hot_count
    )

    def partition_super_kmers(chunks):
        for chunk in deduplicate_within_task(chunks, ROW_KEY):
            super_kmers = _SuperKmers.of(Texts.of(chunk["text"]), window)
            occurrences = np.zeros(len(super_kmers.rows), _OCCURRENCE_DTYPE)
            occurrences["key"], occurrences["start"] = (
                super_kmers.minimisers,
                super_kmers.starts,
            )
            for name in ROW_KEY:
                occurrences[name] = chunk[name].to_numpy()[super_kmers.rows]
            salts = arrays.mix64(occurrences["doc"]) ^ occurrences["variant"].view(
                np.uint64
            )
            salts *= arrays.isin_sorted(super_kmers.minimisers, hot.value)
            yield _pack_by_bucket(
                occurrences,
                super_kmers.strings,
                super_kmers.minimisers ^ salts,
                n_buckets,
            )

    def run_first_pass(packed_rows: pa.Table) -> Iterator[Columns]:
        index = _BucketWindowIndex(packed_rows, window, hot.value)
        yield index.repeated_spans()
        for occurrences, strings in index.first_hot_windows():
            yield _pack_by_bucket(occurrences, strings, occurrences["key"], n_buckets)

    def run_second_pass(packed_rows: pa.Table) -> Iterator[Columns]:
        yield _BucketWindowIndex(
            packed_rows, window, np.zeros(0, np.uint64)
        ).repeated_spans()

    with Workspace(spark) as workspace:
        texts = docs.select(text_bytes().alias("text"), *row_key())
        bucketed = map_chunks(
            texts, partition_super_kmers, _PACKED_BUCKET_SCHEMA, _SEND_CHUNK_BYTES
        )
        first_pass_output = workspace.stage(
            map_groups(
                bucketed,
                ["bucket"],
                run_first_pass,
                f"{_SPAN_SCHEMA}, {_PACKED_BUCKET_SCHEMA}",
                n_buckets,
            )
        )
        hot_windows = first_pass_output.filter("bucket is not null").select(
            *bucketed.columns
        )
        hot_spans = map_groups(
            hot_windows, ["bucket"], run_second_pass, _SPAN_SCHEMA, n_buckets
        )
        spans = (
            first_pass_output.filter("bucket is null")
            .select(*hot_spans.columns)
            .unionByName(hot_spans)
        )
        return keep(spans.groupBy(*ROW_KEY).agg(collect_spans()))


@dataclass(frozen=True)
class _SuperKmers:
    """Parallel arrays of each super-k-mer's row index, first word position, minimiser and bytes."""

    rows: np.ndarray
    starts: np.ndarray
    minimisers: np.ndarray
    strings: pa.Array

    @classmethod
    def of(cls, texts: Texts, window: int) -> "_SuperKmers":
        words = texts.words()
        ngram_size = min(_MINIMISER_WORDS, window)
        ngram_hashes = arrays.ngram_hashes(
            texts.hashes(words.starts, words.stops), ngram_size
        )
        starts, counts = arrays.window_starts(words.offsets, window)
        rows = arrays.lengths_to_run_ids(counts)
        minimisers = arrays.sliding_min(ngram_hashes, window - ngram_size + 1)[starts]
        run_offsets = arrays.find_run_offsets(minimisers, rows)
        first = starts[run_offsets[:-1]]
        last = starts[run_offsets[1:] - 1] + window - 1
        rows = rows[run_offsets[:-1]]
        strings = texts.cut(words.starts[first], words.stops[last])
        return cls(
            rows, first - words.offsets[rows], minimisers[run_offsets[:-1]], strings
        )


def _pack_by_bucket(
    occurrences: np.ndarray,
    strings: pa.Array,
    partitioning_keys: np.ndarray,
    n_buckets: int,
) -> Columns:
    """Pack the occurrences and compressed strings into one row per non-empty bucket."""
    bucket_ids = arrays.hash_bucket(partitioning_keys, n_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    occurrences = occurrences[order]
    sorted_strings = Texts.of(strings.take(order))
    occurrences["size"] = sorted_strings.lengths
    bucket_offsets = arrays.find_run_offsets(bucket_ids)
    byte_offsets = sorted_strings.offsets[bucket_offsets]
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "places": pack(occurrences, bucket_offsets),
        "strings": [
            compress(sorted_strings.data[start:stop])
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ],
    }


class _BucketWindowIndex:
    """An index of a bucket's windows that flags those also found in an earlier document."""

    _WINDOWS_PER_BATCH = 1 << 15

    def __init__(self, packed_rows: pa.Table, window: int, hot: np.ndarray):
        occurrences, _ = unpack(packed_rows["places"], _OCCURRENCE_DTYPE)
        data = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                packed_rows["strings"].to_pylist(),
            )
        )
        strings = Texts(
            np.frombuffer(data, np.uint8),
            arrays.lengths_to_offsets(occurrences["size"]),
        ).to_arrow()

        # A super-k-mer with a unique minimiser cannot share a window with any other.
        _, key_ids, key_counts = np.unique(
            occurrences["key"], return_inverse=True, return_counts=True
        )
        is_hot = arrays.isin_sorted(occurrences["key"], hot)
        is_candidate = (key_counts[key_ids] > 1) | is_hot
        self.window = window
        self.places = occurrences[is_candidate]
        self.is_hot = is_hot[is_candidate]

        unique_strings, string_ids = distinct(strings.filter(is_candidate))
        self.texts = Texts.of(unique_strings)
        self.words = self.texts.words()
        _, word_ids = distinct(self.texts.cut(self.words.starts, self.words.stops))
        counts = np.diff(self.words.offsets)[string_ids] - window + 1
        self.offsets = arrays.lengths_to_offsets(counts)
        self.holders = arrays.lengths_to_run_ids(counts)
        self.first_words = arrays.concat_ranges(self.words.offsets[string_ids], counts)
        ranks = _rank_windows(word_ids, window)[self.first_words]
        doc_ids = self.places["doc"][self.holders]
        self.repeated = arrays.min_by_label(ranks, doc_ids)[ranks] < doc_ids

    def repeated_spans(self) -> Columns:
        run_starts, run_stops = arrays.find_true_runs(self.repeated, self.offsets)
        occurrences = self._places_of(run_starts)
        columns = {name: occurrences[name] for name in (*ROW_KEY, "start")}
        return columns | {
            "stop": occurrences["start"] + run_stops - run_starts + self.window - 1
        }

    def first_hot_windows(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield windows that may have earlier duplicates in other buckets, keyed by window hash."""
        unresolved_windows = np.flatnonzero(self.is_hot[self.holders] & ~self.repeated)
        if not len(unresolved_windows):
            return
        words = self.words
        window_hashes = arrays.ngram_hashes(
            self.texts.hashes(words.starts, words.stops), self.window
        )
        for batch_start in range(0, len(unresolved_windows), self._WINDOWS_PER_BATCH):
            windows = unresolved_windows[
                batch_start : batch_start + self._WINDOWS_PER_BATCH
            ]
            occurrences = self._places_of(windows)
            first = self.first_words[windows]
            occurrences["key"] = window_hashes[first]
            yield occurrences, self.texts.cut(
                words.starts[first], words.stops[first + self.window - 1]
            )

    def _places_of(self, windows: np.ndarray) -> np.ndarray:
        super_kmer_ids = self.holders[windows]
        occurrences = self.places[super_kmer_ids]
        occurrences["start"] += windows - self.offsets[super_kmer_ids]
        return occurrences


def _rank_windows(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Compute the dense rank of every sequence of ``window`` word ids by prefix doubling."""
    ranks = word_ids.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        _, ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)
        prefix_length += step
    return ranks


def _remove_word_spans(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words()
    is_removed = spans_to_flags(chunk["spans"], words.offsets)
    run_starts, run_stops = arrays.find_true_runs(is_removed, words.offsets)
    byte_starts = words.starts[run_starts]
    next_word_starts = np.append(words.starts, len(texts.data))[run_stops]
    byte_stops = np.minimum(
        next_word_starts, texts.offsets[texts.holding(byte_starts) + 1]
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": arrays.segment_sums(is_removed, words.offsets),
        "removed_spans": flags_to_spans(is_removed, words.offsets),
        "kept_text": texts.without(
            arrays.covered(byte_starts, byte_stops, len(texts.data))
        ).to_arrow(),
    }
