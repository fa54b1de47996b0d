"""Exact substring deduplication using a distributed suffix array.

Duplicate substrings are prefixes of adjacent suffixes, which :mod:`tillcast.llm.difference_cover`
sorts and compares. Sorting costs tens of bytes per suffix, so suffixes that provably have no match
in another text are pruned: those whose prefix contains an anchor (a shorter, content-defined
substring) that occurs in no other text. Each distinct text is indexed once, under the first
document that contains it; later copies have all their bytes removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join, enable_skew_join
from tillcast.llm import arrays
from tillcast.llm.difference_cover import (
    BLOCK_SCHEMA,
    SAMPLING_PERIOD,
    Block,
    find_repeats,
)
from tillcast.llm.documents import (
    ROW_KEY,
    row_key,
    text_bytes,
    text_digest,
    with_lookup_row,
)
from tillcast.llm.sharing import find_shared_keys
from tillcast.llm.spans import SPANS_TYPE, collect_spans, flags_to_spans, spans_to_flags
from tillcast.llm.tasks import (
    Columns,
    add_columns,
    compute_bucket_count,
    map_chunks,
    deduplicate_within_task,
)
from tillcast.llm.texts import Texts, pack, unpack
from tillcast.llm.workspace import Workspace, keep

_SUFFIXES_PER_FRAGMENT = 1 << 16
_BLOCKS_PER_TASK = 8


def remove_duplicate_bytes(
    docs: DataFrame,
    length: int = 50,
    *,
    block_bytes: int = 1 << 19,
    suffixes_per_bucket: int = 1 << 18,
    hot_count: int = 4096,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, and substrings never span documents. Duplicates are detected
    on the original input, so the first document containing a substring keeps all its occurrences.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and ``kept_bytes``,
    which may contain partial UTF-8 characters. Null texts are treated as empty, and texts shorter
    than ``length`` are unchanged. Rows with the same id are not deduplicated against each other,
    and null ids sort last. The remaining arguments tune task sizes and never affect the result.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte")
    with Workspace(docs.sparkSession) as workspace:
        text_length = F.length(text_bytes()).alias("stop")
        eligible_docs = workspace.stage(
            docs.select(*row_key(), text_digest(), text_length).filter(
                f"stop >= {length}"
            )
        )
        first_docs = workspace.stage(
            eligible_docs.groupBy("digest").agg(F.min("doc").alias("first"))
        )
        n_anchors = (
            6 * (eligible_docs.agg(F.sum("stop")).first()[0] or 0) / (length + 6)
        )
        shared_anchors = workspace.stage(
            find_shared_keys(
                docs,
                lambda texts: _SyncmerAnchors(texts, length).sets(),
                n_anchors,
                hot_count,
            )
        )
        fragments = workspace.stage(
            _extract_fragments(docs, shared_anchors.join(first_docs, "digest"), length),
            shared_anchors,
        )
        n_bytes = fragments.agg(F.sum("size")).first()[0] or 0
        blocks = workspace.stage(
            _pack_blocks(fragments, n_bytes, block_bytes), replacing=fragments
        )
        duplicate_spans = find_repeats(
            blocks,
            length,
            n_bytes,
            lambda block, is_duplicate: _duplicates_to_spans(
                block, is_duplicate, length
            ),
            "digest binary, start int, stop int",
            workspace,
            suffixes_per_bucket,
        )
        spans_by_digest = workspace.stage(
            duplicate_spans.groupBy("digest").agg(collect_spans())
        )
        full_text_span = F.array(F.struct(F.lit(0).alias("start"), "stop"))
        spans = keep(
            eligible_docs.join(
                enable_skew_join(first_docs.join(spans_by_digest, "digest", "left")),
                "digest",
            )
            .withColumn(
                "spans",
                F.when(F.expr("doc > first"), full_text_span).otherwise(F.col("spans")),
            )
            .filter("spans is not null")
            .select(*ROW_KEY, "spans")
            .dropDuplicates(list(ROW_KEY))
        )

    def remove_spans(joined_df: DataFrame, lookup_row: Column) -> DataFrame:
        inputs = {"text": text_bytes(), "spans": lookup_row["spans"]}
        output_schema = f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
        return add_columns(joined_df, inputs, _remove_byte_spans, output_schema)

    return with_lookup_row(docs, spans, remove_spans)


class _SyncmerAnchors:
    """Anchor substrings of about 2/3 of ``length``, with at least one in every ``length``-byte window.

    Anchors are closed syncmers (Edgar, 2021): among their first few 4-byte k-mers, the first or last
    has the minimum hash. A substring that is an anchor at one position is an anchor wherever it occurs.
    """

    def __init__(self, texts: Texts, length: int):
        self.width = 8 * (length // 12) or max(1, 2 * length // 3)
        self._texts = texts
        windows = texts.eights()
        is_anchor = np.ones(len(texts.data), bool)
        if (span := min(length - self.width + 1, self.width - 4)) > 0:
            hashes = windows[:-1].astype(np.uint32) * arrays.GOLDEN_RATIO_32
            min_hashes = arrays.sliding_min(hashes, span + 1)
            is_anchor = (hashes[:-span] == min_hashes) | (hashes[span:] == min_hashes)
        starts = np.flatnonzero(is_anchor)
        text_ends = texts.offsets[1:].repeat(
            np.diff(np.searchsorted(starts, texts.offsets))
        )
        self.starts = starts[starts + self.width <= text_ends]
        self.keys = np.zeros(len(self.starts), np.uint64)
        for byte_offset in range(0, self.width, 8):
            excess_bits = np.uint64(8 * max(0, byte_offset + 8 - self.width))
            self.keys = arrays.mix64(
                self.keys ^ windows[byte_offset:][self.starts] << excess_bits
            )

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(np.searchsorted(self.starts, self._texts.offsets))
        return arrays.distinct_in_runs(self.keys, counts)

    def stretches(
        self, shared_keys: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of ranges of at least ``length`` bytes with only shared anchors."""
        offsets = self._texts.offsets
        unshared_starts = self.starts[~arrays.isin_sorted(self.keys, shared_keys)]
        starts = np.sort(np.append(unshared_starts + 1, offsets[:-1]), kind="stable")
        stops = np.sort(
            np.append(unshared_starts + self.width - 1, offsets[1:]), kind="stable"
        )
        starts, stops = (
            starts[stops - starts >= length],
            stops[stops - starts >= length],
        )
        fragment_counts = (stops - starts - length) // _SUFFIXES_PER_FRAGMENT + 1
        starts = starts.repeat(
            fragment_counts
        ) + _SUFFIXES_PER_FRAGMENT * arrays.concat_ranges(0, fragment_counts)
        max_stops = starts + _SUFFIXES_PER_FRAGMENT + length - 1
        return starts, np.minimum(stops.repeat(fragment_counts), max_stops)

    def least_in(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the start position of the anchor with the minimum key in each range."""
        first_indices = np.searchsorted(self.starts, starts)
        counts = (
            np.searchsorted(self.starts, stops - self.width, "right") - first_indices
        )
        anchor_indices = arrays.concat_ranges(first_indices, counts)
        offsets = arrays.lengths_to_offsets(counts)[:-1]
        packed_keys = (
            self.keys[anchor_indices].view(np.int64) >> 32 << 32 | anchor_indices
        )
        return self.starts[np.minimum.reduceat(packed_keys, offsets) & 0xFFFFFFFF]


def _extract_fragments(
    docs: DataFrame, shared_anchors: DataFrame, length: int
) -> DataFrame:
    """Extract the fragments of each text that contain the suffixes with shared anchors."""

    def extract_from_chunks(chunks) -> Iterator[Columns]:
        for chunk in deduplicate_within_task(chunks, ["digest"]):
            texts = Texts.of(chunk["text"])
            anchors, (keys, key_offsets) = _SyncmerAnchors(texts, length), unpack(
                chunk["keys"], np.uint64
            )
            starts, stops = anchors.stretches(np.sort(keys), length)
            row_indices = texts.holding(starts)
            yield {
                "text": texts.cut(starts, stops),
                "digest": chunk["digest"].take(row_indices),
                "first": chunk["first"].take(row_indices),
                "start": starts - texts.offsets[row_indices],
                "size": stops - starts,
                "phase": anchors.least_in(starts, stops) - starts,
                "least_anchor": keys[key_offsets[row_indices]].view(np.int64),
            }

    texts_df = docs.select(
        text_bytes().alias("text"), text_digest(), row_key()[0].alias("first")
    )
    candidates_df = texts_df.join(
        force_shuffle_join(shared_anchors), ["digest", "first"]
    ).select(*texts_df.columns, "keys")
    numeric_fields = "first long, start long, size long, phase long, least_anchor long"
    return map_chunks(
        candidates_df,
        extract_from_chunks,
        f"text binary, digest binary, {numeric_fields}",
    )


def _pack_blocks(fragments: DataFrame, n_bytes: int, block_bytes: int) -> DataFrame:
    """Pack fragments into blocks.

    Similar texts are colocated, and padding aligns the fragments' minimum anchors modulo the
    sampling period. Identical passages are then sampled at the same positions and produce
    identical records, which are shuffled only once.
    """

    def build_blocks(chunks) -> Iterator[Columns]:
        for chunk in chunks:
            texts = Texts.of(chunk["text"])
            padding = (
                -np.diff(chunk["phase"].to_numpy(), append=0) - texts.lengths
            ) % SAMPLING_PERIOD
            columns = {
                "text": np.insert(texts.data, texts.offsets[1:].repeat(padding), 0),
                "lengths": texts.lengths + padding,
                "gaps": padding,
                "priorities": chunk["first"].to_numpy(),
                "starts": chunk["start"].to_numpy(),
                "digests": Texts.of(chunk["digest"]).data,
            }
            yield {name: [values.tobytes()] for name, values in columns.items()}

    n_partitions = compute_bucket_count(
        fragments.sparkSession, n_bytes, _BLOCKS_PER_TASK * block_bytes
    )
    sort_keys = ["least_anchor", "digest", "start"]
    sorted_fragments = fragments.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = map_chunks(
        sorted_fragments,
        build_blocks,
        f"{BLOCK_SCHEMA}, starts binary, digests binary",
        block_bytes,
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _duplicates_to_spans(
    block: Block, is_duplicate: np.ndarray, length: int
) -> Columns:
    offsets = arrays.lengths_to_offsets(np.frombuffer(block["lengths"], np.int64))
    starts, stops = arrays.find_true_runs(is_duplicate, offsets)
    fragment_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = (
        np.frombuffer(block["starts"], np.int64)[fragment_indices]
        - offsets[fragment_indices]
    )
    digests = np.frombuffer(block["digests"], "V16")[fragment_indices]
    return {
        "digest": pack(digests, np.arange(len(digests) + 1)),
        "start": starts + shift,
        "stop": stops + shift + length - 1,
    }


def _remove_byte_spans(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    is_removed = spans_to_flags(chunk["spans"], texts.offsets)
    deduplicated = texts.without(is_removed)
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - deduplicated.lengths,
        "removed_spans": flags_to_spans(is_removed, texts.offsets),
        "kept_bytes": deduplicated.to_arrow(),
    }
