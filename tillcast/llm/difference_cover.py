"""Distributed suffix sorting by the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders).

Suffixes are ordered by their first ``depth`` symbols, which is enough to find repeats of that
length and limits the recursion to a few levels. Each level

1. sorts the triples that start at the sampled positions, and replaces them with their ranks
   (lexicographic naming);
2. sorts the suffixes of this reduced string recursively, to a third of the depth;
3. merges all its suffixes. Any two reach sampled positions at a common offset of at most two, so a
   few symbols and one rank from the next level determine their order.

The text is stored in blocks of whole fragments, one block per row, and no suffix crosses a fragment
boundary. Every sort is a sample sort: each block's records are deduplicated, range-partitioned into
buckets and ranked, and the ranks are joined back to the block. However often a passage repeats, it
is therefore shuffled at most three times per block. Symbols, ranks and records are big-endian, so
their lexicographic byte order matches their numeric order.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join
from tillcast.llm import arrays
from tillcast.llm.records import Records
from tillcast.llm.tasks import Columns, compute_bucket_count, map_chunks, map_groups
from tillcast.llm.texts import pack, unpack
from tillcast.llm.workspace import Workspace

# Per-fragment metadata is packed as int64 arrays: the length including the trailing gap, the length
# of that gap, and the priority.
BLOCK_SCHEMA = "text binary, lengths binary, gaps binary, priorities binary"
# The sampling pattern of the first two levels repeats with this period.
SAMPLING_PERIOD = 9
# Caps the broadcast splitters at 8 MB, and the sample they are drawn from at 16 times that.
MAX_BUCKETS = 1 << 18
_SAMPLES_PER_BUCKET = 16
# With that many samples, the probability of a bucket this many times the mean size is under 1e-80.
_MAX_IMBALANCE = 16
# Buckets are kept small so that each sort fits in the CPU cache.
_BUCKETS_PER_TASK = 12
_MAX_DIRECT_DEPTH = 4
# Offsets from a position to the sampled positions, indexed by its remainder modulo 3.
_STEPS = ((1, 2), (0, 1), (0, 2))

Block = dict[str, bytes | int]


def find_repeats(
    blocks: DataFrame,
    depth: int,
    n_bytes: int,
    build_output: Callable[[Block, np.ndarray], Columns],
    schema: str,
    workspace: Workspace,
    suffixes_per_bucket: int,
) -> DataFrame:
    """Find suffixes that share their first ``depth`` bytes with one of a lower priority number.

    ``blocks`` has a unique ``block`` id and the columns of ``BLOCK_SCHEMA``, with about ``n_bytes``
    of text. ``build_output`` maps a block's non-text columns and a per-position repeat mask to
    output columns matching ``schema``.
    """
    metadata_columns = [name for name in blocks.columns if name != "text"]
    sorter = _SuffixSorter(blocks.sparkSession, workspace, n_bytes, suffixes_per_bucket)
    blocks, order = sorter.prepare(blocks, _Level(0, depth))

    def get_priorities(block: Block, request: _Request) -> np.ndarray:
        return _read_int64_array(block, "priorities").repeat(
            _read_int64_array(block, "lengths")
        )[request.positions]

    def get_min_priorities(block: Block, request: _Request) -> np.ndarray:
        return arrays.min_by_label(request.slots, get_priorities(block, request))

    def flag_duplicate_records(ranks: np.ndarray, bucket_rows: pa.Table) -> np.ndarray:
        """Flag records whose priority exceeds the minimum for their rank, i.e. for their prefix."""
        priorities, _ = unpack(bucket_rows["notes"], np.int64)
        suffix_array = np.argsort(ranks)
        run_offsets = arrays.find_run_offsets(ranks[suffix_array])
        sorted_priorities = priorities[suffix_array]
        is_duplicate = np.empty(len(priorities), bool)
        min_priorities = np.minimum.reduceat(sorted_priorities, run_offsets[:-1])
        is_duplicate[suffix_array] = (
            min_priorities.repeat(np.diff(run_offsets)) < sorted_priorities
        )
        return is_duplicate

    def flag_repeats(
        block: Block, request: _Request, is_duplicate: np.ndarray
    ) -> Columns:
        priorities = get_priorities(block, request)
        slots = request.slots
        is_repeat = np.zeros(order.level.length(block), bool)
        is_local_duplicate = arrays.min_by_label(slots, priorities)[slots] < priorities
        is_repeat[request.positions] = (is_duplicate[slots] > 0) | is_local_duplicate
        return build_output(block, is_repeat)

    return sorter.sort(
        blocks,
        order,
        flag_duplicate_records,
        flag_repeats,
        metadata_columns,
        schema,
        get_min_priorities,
    )


@dataclass(frozen=True)
class _Level:
    """A recursion level, whose suffixes are ordered by their first ``depth`` symbols."""

    number: int
    depth: int

    @property
    def below(self) -> "_Level":
        return _Level(self.number + 1, (self.depth - 2) // 3)

    def room(self, block: Block) -> np.ndarray:
        """Return the number of symbols from each position to the end of its fragment."""
        lengths = _read_int64_array(block, "lengths")
        ends = (np.cumsum(lengths) - _read_int64_array(block, "gaps")).astype(np.int32)
        remaining = np.repeat(ends, lengths) - np.arange(lengths.sum(), dtype=np.int32)
        for _ in range(self.number):
            remaining = _take_sampled_positions(remaining) // 3
        return remaining

    def length(self, block: Block) -> int:
        length = int(_read_int64_array(block, "lengths").sum())
        for _ in range(self.number):
            length = 2 * length // 3
        return length

    def symbols(self, block: Block, length: int) -> Records:
        """Return the window of ``length`` symbols starting at each position.

        Level 1 uses raw byte triples as symbols, as they are narrower than ranks and sort the same.
        """
        if self.number > 1:
            return self.stored(block, "symbols", length)
        if self.number == 0:
            return Records.of(block["text"], 1, length)
        text = block["text"] + bytes(2)
        size = len(block["text"])
        return Records.of(
            text[1:][: (size + 1) // 3 * 3] + text[2:][: size // 3 * 3], 3, length
        )

    def column(self, name: str) -> str:
        return f"{name}_{self.number}"

    def stored(self, block: Block, name: str, length: int = 1) -> Records:
        data = block[self.column(name)]
        return Records.of(data, len(data) // self.length(block), length)


@dataclass(frozen=True)
class _PrefixOrder:
    """Orders suffixes directly, using their first few symbols as the sort key."""

    level: _Level
    only_sampled: bool = False

    def positions(self, block: Block) -> np.ndarray:
        is_eligible = self.level.room(block) >= self.level.depth
        if self.only_sampled:
            is_eligible[::3] = False
        return np.flatnonzero(is_eligible)

    def records(self, block: Block, positions: np.ndarray) -> Records:
        return self.level.symbols(block, self.level.depth)[positions]

    def locate(self, records: Records, splitters: Records) -> np.ndarray:
        """Return each record's bucket index: the number of splitters that sort before it."""
        return np.searchsorted(np.sort(splitters.keys()), records.keys())

    def rank(self, records: Records) -> np.ndarray:
        """Return each record's dense rank. Suffixes with the same prefix share a rank."""
        return np.unique(records.without_common_prefix().keys(), return_inverse=True)[1]


@dataclass(frozen=True)
class _MergeOrder:
    """Orders all suffixes using the ranks of the sampled suffixes.

    A record holds the position's remainder modulo 3, two symbols, the ranks at the two sampled
    offsets in ``_STEPS``, and the trailing symbols of the prefix, which those ranks may not cover.
    """

    level: _Level
    symbol_bytes: int
    rank_bytes: int

    def positions(self, block: Block) -> np.ndarray:
        return _PrefixOrder(self.level).positions(block)

    def records(self, block: Block, positions: np.ndarray) -> Records:
        level, triples = self.level, positions // 3
        remainders = positions - 3 * triples
        ranks = level.below.stored(block, "ranks")
        # The next level has the positions with remainder 1 in its first half, and 2 in its second.
        midpoint = (level.length(block) + 1) // 3
        ranked_length = 3 * level.below.depth
        fields = [
            Records.of(bytes(range(3)), 1)[remainders],
            level.symbols(block, 2)[positions],
            ranks[triples + np.array([0, 0, midpoint])[remainders]],
            ranks[triples + np.array([midpoint, midpoint, 1])[remainders]],
            level.symbols(block, level.depth - ranked_length)[
                positions + ranked_length
            ],
        ]
        return Records.join(fields)

    def locate(self, records: Records, splitters: Records) -> np.ndarray:
        bucket_ids, (indices, keys) = np.zeros(len(records), np.int64), self._keys(
            records
        )
        _, splitter_keys = self._keys(splitters)
        for (remainder, step), record_keys in keys.items():
            others = [
                other for other in range(3) if _common_step(remainder, other) == step
            ]
            boundaries = np.sort(
                np.concatenate([splitter_keys[other, step] for other in others])
            )
            bucket_ids[indices[remainder]] += np.searchsorted(boundaries, record_keys)
        return bucket_ids

    def rank(self, records: Records) -> np.ndarray:
        """Rank records by merging the remainder classes pairwise and counting smaller records."""
        ranks, (indices, keys) = np.zeros(len(records), np.int64), self._keys(records)
        for left, right in ((0, 1), (1, 2), (2, 0)):
            step = _common_step(left, right)
            pair_keys = np.concatenate([keys[left, step], keys[right, step]])
            order = np.argsort(pair_keys)
            run_offsets = arrays.find_run_offsets(pair_keys[order])
            is_left = order < len(indices[left])
            n_smaller = run_offsets[:-1].repeat(np.diff(run_offsets))
            # Count a record's own class only when it is the left side, to avoid double counting.
            counts = np.empty(len(pair_keys), np.int64)
            counts[order] = np.where(
                is_left, n_smaller, arrays.lengths_to_offsets(is_left)[n_smaller]
            )
            ranks[np.concatenate([indices[left], indices[right]])] += counts
        return ranks

    def _keys(
        self, records: Records
    ) -> tuple[list[np.ndarray], dict[tuple[int, int], np.ndarray]]:
        """Return the row indices per remainder and the sort keys per (remainder, step).

        A key consists of the symbols before the step, the rank at that step, and the trailing
        symbols that the rank doesn't cover.
        """
        remainders = records.words[0] >> 56
        symbol_bytes = self.symbol_bytes
        keys = {}
        indices = [np.flatnonzero(remainders == remainder) for remainder in range(3)]
        for remainder, rows in enumerate(indices):
            subset = records[rows]
            for step_index, step in enumerate(_STEPS[remainder]):
                tail_offset = (
                    1 + 2 * symbol_bytes + 2 * self.rank_bytes + step * symbol_bytes
                )
                fields = [
                    subset.field(1, step * symbol_bytes),
                    subset.field(
                        1 + 2 * symbol_bytes + step_index * self.rank_bytes,
                        self.rank_bytes,
                    ),
                    subset.field(tail_offset, records.width - tail_offset),
                ]
                keys[remainder, step] = Records.join(fields).keys()
        return indices, keys


_Order = _PrefixOrder | _MergeOrder


@dataclass(frozen=True)
class _Request:
    """Maps a block's positions to its distinct records, and those records to buckets.

    Records are sent in bucket order, and responses return in the same order. The request itself is
    serialised and sent with them, at about a byte per record compressed, which avoids shuffling
    positions.
    """

    positions: np.ndarray
    kinds: np.ndarray
    buckets: np.ndarray

    @classmethod
    def make(
        cls, block: Block, order: _Order, splitters: bytes
    ) -> tuple["_Request", Records]:
        positions = order.positions(block)
        records = order.records(block, positions)
        distinct_indices, record_ids = records.distinct()
        distinct_records = records[distinct_indices]
        bucket_ids = order.locate(
            distinct_records, Records.of(splitters, records.width)
        )
        request = cls(positions, record_ids, bucket_ids)
        return request, distinct_records[request.by_bucket]

    @classmethod
    def recall(
        cls, block: Block, order: _Order, serialised_request: bytes
    ) -> "_Request":
        positions = order.positions(block)
        values = np.frombuffer(zstandard.decompress(serialised_request), np.int32)
        return cls(
            positions, np.cumsum(values[: len(positions)]), values[len(positions) :]
        )

    def memo(self) -> bytes:
        values = np.concatenate(
            [np.diff(self.kinds, prepend=0), self.buckets], dtype=np.int32
        )
        return zstandard.compress(values.tobytes(), 1)

    @cached_property
    def by_bucket(self) -> np.ndarray:
        downcast_buckets = self.buckets.astype(
            np.min_scalar_type(self.buckets.max(initial=0))
        )
        return np.argsort(downcast_buckets, kind="stable")

    @cached_property
    def slots(self) -> np.ndarray:
        """The index of each position's record among the distinct records, in bucket order."""
        inverse_order = np.empty(len(self.buckets), np.int64)
        inverse_order[self.by_bucket] = np.arange(len(inverse_order))
        return inverse_order[self.kinds]


class _SuffixSorter:
    def __init__(
        self, spark: SparkSession, workspace: Workspace, n_bytes: int, bucket_size: int
    ):
        self._spark, self._workspace = spark, workspace
        self._n_bytes = n_bytes
        self._per_bucket = bucket_size
        largest_ranked_level = _Level(1, 0)
        n_buckets = self._buckets(largest_ranked_level)
        mean_size = max(
            bucket_size, math.ceil(self._suffixes(largest_ranked_level) / n_buckets)
        )
        self._name_bytes = (
            (_MAX_IMBALANCE * mean_size * n_buckets).bit_length() + 7
        ) // 8
        self._names_per_bucket = 256**self._name_bytes // n_buckets

    def prepare(self, blocks: DataFrame, level: _Level) -> tuple[DataFrame, _Order]:
        """Add the columns needed to sort a level's suffixes, and return the blocks and ordering."""
        if level.depth <= _MAX_DIRECT_DEPTH:
            return blocks, _PrefixOrder(level)
        next_level = level.below
        rank_bytes = self._name_bytes
        if level.number > 0:
            triple_order = _PrefixOrder(_Level(level.number, 3), only_sampled=True)
            blocks = self._name(blocks, triple_order, next_level.column("symbols"))
        blocks, order = self.prepare(blocks, next_level)
        drop_columns = [next_level.column("symbols"), next_level.below.column("ranks")]
        blocks = self._name(blocks, order, next_level.column("ranks"), drop_columns)
        symbol_bytes = 3**level.number if level.number < 2 else rank_bytes
        return blocks, _MergeOrder(level, symbol_bytes, rank_bytes)

    def _name(
        self,
        blocks: DataFrame,
        order: _Order,
        column: str,
        drop_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Store each record's global rank in ``column``, built from its bucket and local rank."""
        retained_fields = [
            (name, dtype) for name, dtype in blocks.dtypes if name not in drop_columns
        ]
        width = self._name_bytes
        capacity = self._names_per_bucket

        def encode_global_ranks(ranks: np.ndarray, bucket_rows: pa.Table) -> np.ndarray:
            if ranks.max() >= capacity:
                raise OverflowError("A bucket has too many suffixes to name")
            global_ranks = bucket_rows["bucket"][0].as_py() * capacity + ranks.astype(
                np.uint64
            )
            return Records([global_ranks << 64 - 8 * width], width).cells()

        def store_ranks(
            block: Block, request: _Request, responses: np.ndarray
        ) -> Columns:
            global_ranks = np.zeros(order.level.length(block), np.uint64)
            [global_ranks[request.positions]] = Records.of(responses, width)[
                request.slots
            ].words
            if column != order.level.column("ranks"):
                global_ranks = _take_sampled_positions(global_ranks)
            packed = Records([global_ranks], width).cells().tobytes()
            return {name: [block[name]] for name, _ in retained_fields} | {
                column: [packed]
            }

        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*retained_fields, (column, "binary")]
        )
        ranked_df = self.sort(
            blocks,
            order,
            encode_global_ranks,
            store_ranks,
            [name for name, _ in retained_fields],
            schema,
        )
        return self._workspace.stage(ranked_df, replacing=blocks)

    def sort(
        self,
        blocks: DataFrame,
        order: _Order,
        build_response: Callable[[np.ndarray, pa.Table], np.ndarray],
        build_output: Callable[[Block, _Request, np.ndarray], Columns],
        columns: list[str],
        schema: str,
        annotate: Callable[[Block, _Request], np.ndarray] | None = None,
    ) -> DataFrame:
        """Rank the records of all blocks, and join the per-record responses back to each block.

        ``annotate`` attaches a value to each record of a request, ``build_response`` maps a
        bucket's ranks to one value per record, and ``build_output`` produces a block's output from
        those values and its ``columns``.
        """
        n_buckets = self._buckets(order.level)
        n_tasks = compute_bucket_count(self._spark, n_buckets, _BUCKETS_PER_TASK)
        splitters = self._splitters(blocks, order, n_buckets)

        def partition_records(chunks) -> Iterator[Columns]:
            for block in _iter_rows(chunks):
                request, records = _Request.make(block, order, splitters.value)
                bucket_ids = request.buckets[request.by_bucket]
                block_id = np.array([block["block"]])
                run_offsets = arrays.find_run_offsets(bucket_ids)
                yield {
                    "bucket": bucket_ids[run_offsets[:-1]],
                    "block": block_id.repeat(len(run_offsets) - 1),
                    "count": np.diff(run_offsets),
                    "records": pack(records.cells(), run_offsets),
                    **(
                        {"notes": pack(annotate(block, request), run_offsets)}
                        if annotate
                        else {}
                    ),
                }
                # A negative bucket passes the request through unchanged and sorts before responses.
                passthrough_bucket = -1 - arrays.hash_bucket(block_id, n_tasks).astype(
                    int
                )
                yield {
                    "bucket": passthrough_bucket,
                    "block": block_id,
                    "records": [request.memo()],
                }

        def rank_bucket(bucket_rows: pa.Table) -> Iterator[Columns]:
            responses = bucket_rows["records"]
            if bucket_rows["bucket"][0].as_py() >= 0:
                offsets = arrays.lengths_to_offsets(bucket_rows["count"].to_numpy())
                records = _unpack_records(bucket_rows["records"], offsets[-1])
                responses = pack(
                    build_response(order.rank(records), bucket_rows), offsets
                )
            yield {
                "block": bucket_rows["block"],
                "bucket": bucket_rows["bucket"],
                "answers": responses,
            }

        def apply_responses(chunks) -> Iterator[Columns]:
            for block in _iter_rows(chunks):
                serialised_request, *responses = block["answers"]
                request = _Request.recall(block, order, serialised_request)
                yield build_output(
                    block, request, np.frombuffer(b"".join(responses), np.uint8)
                )

        request_schema = (
            "bucket int, block long, count int, records binary, notes binary"
        )
        response_schema = "block long, bucket int, answers binary"
        sorted_responses = F.sort_array(F.collect_list(F.struct("bucket", "answers")))[
            "answers"
        ]
        responses_df = (
            map_groups(
                map_chunks(blocks, partition_records, request_schema),
                ["bucket"],
                rank_bucket,
                response_schema,
                n_tasks,
            )
            .repartition(n_tasks, "block")
            .groupBy("block")
            .agg(sorted_responses.alias("answers"))
        )
        partitioned_df = blocks.select(columns).repartition(n_tasks, "block")
        return map_chunks(
            partitioned_df.join(force_shuffle_join(responses_df), "block"),
            apply_responses,
            schema,
        )

    def _suffixes(self, level: _Level) -> float:
        return self._n_bytes * (2 / 3) ** level.number

    def _buckets(self, level: _Level) -> int:
        return min(
            compute_bucket_count(self._spark, self._suffixes(level), self._per_bucket),
            MAX_BUCKETS,
        )

    def _splitters(self, blocks: DataFrame, order: _Order, n_buckets: int):
        fraction = min(
            1.0, _SAMPLES_PER_BUCKET * n_buckets / max(self._suffixes(order.level), 1)
        )

        def sample_records(chunks) -> Iterator[Columns]:
            for block in _iter_rows(chunks):
                positions = order.positions(block)
                rng = np.random.default_rng(block["block"])
                if count := rng.binomial(len(positions), fraction):
                    records = order.records(block, rng.choice(positions, count))
                    yield {"record": pack(records.cells(), np.arange(count + 1))}

        packed_sample = map_chunks(blocks, sample_records, "record binary").toArrow()[
            "record"
        ]
        splitters = b""
        if len(packed_sample):
            sample = _unpack_records(packed_sample, len(packed_sample))
            quantile_indices = np.unique(
                np.arange(1, n_buckets) * len(packed_sample) // n_buckets
            )
            splitters = (
                sample[np.argsort(order.rank(sample))[quantile_indices]]
                .cells()
                .tobytes()
            )
        return self._spark.sparkContext.broadcast(splitters)


def _read_int64_array(block: Block, column: str) -> np.ndarray:
    return np.frombuffer(block[column], np.int64)


def _common_step(left_remainder: int, right_remainder: int) -> int:
    return min(set(_STEPS[left_remainder]) & set(_STEPS[right_remainder]))


def _take_sampled_positions(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _unpack_records(column: pa.ChunkedArray, count: int) -> Records:
    data, _ = unpack(column, np.uint8)
    return Records.of(data, len(data) // int(count))


def _iter_rows(chunks: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for chunk in chunks:
        for row in range(len(chunk)):
            yield from chunk.slice(row, 1).to_pylist()
