"""Sharding with a k-d tree over document metadata, using only DataFrame functions.

Each node covers a range of shards. It is split along its widest dimension at the byte-weighted
median, or at the matching quantile for an odd number of shards, until every leaf covers one shard.
Medians are found by iteratively refining histograms for all nodes of a level at once, so building
the tree shuffles no rows and collects only a few histogram bins per node to the driver.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast.execution import enable_skew_join
from tillcast.llm.documents import ROW_KEY, row_key, text_bytes
from tillcast.llm.ordering import (
    range_bucket_count,
    hash_range_bucket,
    with_exclusive_prefix_sum,
)
from tillcast.llm.workspace import Workspace, keep

ROW_OVERHEAD_BYTES = 16
# A key is a grid coordinate followed by hash bits that break ties between equal coordinates.
_GRID_BITS, _TIE_BITS = 20, 42
_BINS_PER_PASS, _MIN_BINS_PER_NODE = 8192, 16
_MAX_GROUP_SHARE = 0.01


@dataclass(frozen=True)
class Split:
    """A tree node covering ``shards``. Keys >= ``cut`` are assigned to shards >= ``middle``."""

    shards: range
    middle: int
    dimension: int
    cut: int


@dataclass(frozen=True)
class Sharding:
    """The tree and each input row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``."""

    splits: list[Split]
    placement: DataFrame


@dataclass
class _SplitSearch:
    """The key range, ``low`` to ``high``, in which a node's cumulative bytes reach ``goal``."""

    dimension: int
    low: int
    high: int
    bytes_inside: int
    bytes_below: int
    goal: float

    def narrow(self, bins: list[Row]) -> None:
        *lower_bins, target_bin = sorted(bins, key=lambda row: row.low)
        for row in lower_bins:
            if self.bytes_below + row.bytes > self.goal:
                target_bin = row
                break
            self.bytes_below += row.bytes
        self.low, self.high, self.bytes_inside = (
            target_bin.low,
            target_bin.high,
            target_bin.bytes,
        )

    def cut(self) -> tuple[int, int]:
        """Return the split key closest to the goal and the bytes below it, once one key remains."""
        if self.goal - self.bytes_below > self.bytes_inside / 2:
            return self.low + 1, self.bytes_below + self.bytes_inside
        return self.low, self.bytes_below


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int = 256 << 20,
    shards: int | None = None,
) -> Sharding:
    """Partition documents into shards of similar byte size, co-locating similar metadata.

    A document's size is the UTF-8 length of its text (0 if null) plus 16 bytes. The shard count is
    derived from ``target_bytes`` unless ``shards`` is given. Numeric dimensions are min-max scaled
    and others are categorical; null and non-finite values sort first. Rows with identical metadata
    are split by hash, so a dominant source spans as many shards as it needs.

    Duplicate texts are co-located with their first occurrence, unless their total size exceeds both
    the largest document and 1% of a shard. No shard deviates from the mean size by more than the
    greater of those two. Slots number a shard's rows from 0, including duplicate rows, in a
    deterministic pseudo-random order. Small inputs may leave some shards empty.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive size or number of shards"
        )
    with Workspace(docs.sparkSession) as workspace:
        doc_stats = workspace.stage(_measure_documents(docs, dimensions))
        extent = _aggregate_extents(
            doc_stats.groupBy(), "coordinates", len(dimensions)
        ).first()
        total_bytes = extent.bytes or 0
        shards = shards or max(1, math.ceil(total_bytes / target_bytes))
        max_group_bytes = max(
            extent.largest or 0, _MAX_GROUP_SHARE * total_bytes / shards
        )
        points = workspace.stage(
            _to_points(doc_stats, extent, max_group_bytes), replacing=doc_stats
        )

        splits, nodes = [], {range(shards): 0}
        while nodes := {
            shard_range: offset
            for shard_range, offset in nodes.items()
            if len(shard_range) > 1
        }:
            level_splits, nodes = _split_level(
                points, nodes, len(dimensions), total_bytes / shards
            )
            points = workspace.stage(
                _assign_child_shards(points, level_splits), replacing=points
            )
            splits += level_splits

        bucketed = points.withColumn(
            "cell", hash_range_bucket(F.col("draw"), range_bucket_count(points))
        )
        sort_columns = ["draw", *ROW_KEY]
        placement = with_exclusive_prefix_sum(
            bucketed, "slot", F.lit(1), ["shard"], sort_columns
        )
        return Sharding(
            splits,
            keep(placement.select("doc_id", "size", "text_crc32", "shard", "slot")),
        )


def _measure_documents(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    def to_coordinate(dimension: Column | str) -> Column:
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
        return F.when(
            value.isNotNull(), F.xxhash64(value.cast("string")).cast("double")
        )

    return docs.select(
        "doc_id",
        *row_key(),
        (F.length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.array(*map(to_coordinate, dimensions)).alias("coordinates"),
    )


def _aggregate_extents(grouped, column: str, n_dimensions: int) -> DataFrame:
    values = [F.col(column)[index] for index in range(n_dimensions)]
    return grouped.agg(
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.array(*map(F.min, values)).alias("lows"),
        F.array(*map(F.max, values)).alias("highs"),
    )


def _to_points(doc_stats: DataFrame, extent: Row, max_group_bytes: float) -> DataFrame:
    """Add one integer key per dimension. Small groups of duplicate texts share the same keys."""
    duplicate_groups = (
        doc_stats.groupBy("variant")
        .agg(
            F.min(F.struct("doc", "coordinates"))["coordinates"].alias("leader"),
            ((F.count("*") > 1) & (F.sum("size") <= max_group_bytes)).alias("whole"),
        )
        .filter("whole")
    )
    occurrence = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy("coordinates")
    )
    tiebreaker = F.when(F.col("whole"), F.xxhash64("variant")).otherwise(
        F.xxhash64("draw")
    )

    def build_key(index: int, low: float | None, high: float | None) -> Column:
        cell = F.lit(0).cast("long")
        if low != high:
            scaled = (F.coalesce("leader", "coordinates")[index] - low) / (high - low)
            cell = F.coalesce(F.floor(scaled * (2**_GRID_BITS - 2)) + 1, cell)
        return F.shiftleft(cell, _TIE_BITS) + F.shiftrightunsigned(
            tiebreaker, 64 - _TIE_BITS
        )

    keys = [
        build_key(index, *bounds)
        for index, bounds in enumerate(zip(extent.lows, extent.highs))
    ]
    return (
        doc_stats.withColumn("draw", F.xxhash64(*ROW_KEY, occurrence))
        .join(enable_skew_join(duplicate_groups), "variant", "left")
        .withColumns({"keys": F.array(*keys), "shard": F.lit(0)})
        .drop("coordinates", "leader", "whole")
    )


def _split_level(
    points: DataFrame, nodes: Mapping[range, int], n_dimensions: int, shard_bytes: float
) -> tuple[list[Split], dict[range, int]]:
    """Split one level of the tree and return its splits and child nodes.

    ``nodes`` maps each shard range to the total bytes of all lower shards. Until a point reaches a
    leaf, its ``shard`` is the first shard of its node. Target offsets are measured from the start
    of the corpus, so errors don't accumulate from one split to the next.
    """
    shard_ranges = {shard_range.start: shard_range for shard_range in nodes}
    searches = {}
    for row in _aggregate_extents(
        points.groupBy("shard"), "keys", n_dimensions
    ).collect():
        if shard_range := shard_ranges.get(row.shard):
            bounds = zip(row.lows, row.highs)
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds]
            widest = widths.index(max(widths))
            target_offset = shard_range[len(shard_range) // 2] * shard_bytes
            searches[row.shard] = _SplitSearch(
                widest,
                row.lows[widest],
                row.highs[widest],
                row.bytes,
                nodes[shard_range],
                target_offset,
            )
    while pending := {
        node: search for node, search in searches.items() if search.low < search.high
    }:
        for node, bins in _compute_histograms(points, pending).items():
            pending[node].narrow(bins)

    splits, children = [], {}
    for node, search in searches.items():
        shard_range, (split_key, bytes_below) = shard_ranges[node], search.cut()
        half = len(shard_range) // 2
        splits.append(
            Split(shard_range, shard_range[half], search.dimension, split_key)
        )
        children |= {
            shard_range[:half]: nodes[shard_range],
            shard_range[half:]: bytes_below,
        }
    return sorted(splits, key=lambda split: split.middle), children


def _compute_histograms(
    points: DataFrame, searches: Mapping[int, _SplitSearch]
) -> dict[int, list[Row]]:
    n_bins = max(_MIN_BINS_PER_NODE, _BINS_PER_PASS // len(searches))
    ranges = {
        node: [
            search.dimension,
            search.low,
            search.high,
            (search.high - search.low) // n_bins + 1,
        ]
        for node, search in searches.items()
    }
    bins = (
        points.withColumn("range", _lookup_node_values(ranges))
        .withColumn("key", F.expr("keys[cast(range[0] as int)]"))
        .filter("key between range[1] and range[2]")
        .groupBy("shard", F.expr("(key - range[1]) div range[3]"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    histograms = defaultdict(list)
    for row in bins.collect():
        histograms[row.shard].append(row)
    return histograms


def _assign_child_shards(points: DataFrame, splits: Sequence[Split]) -> DataFrame:
    node_split = _lookup_node_values(
        {s.shards.start: [s.dimension, s.cut, s.middle] for s in splits}
    )
    is_upper = F.col("keys")[node_split[0].cast("int")] >= node_split[1]
    return points.withColumn(
        "shard", F.when(is_upper, node_split[2].cast("int")).otherwise(F.col("shard"))
    )


def _lookup_node_values(values_by_node: Mapping[int, list[int]]) -> Column:
    """Look up the values for a point's node, or null. The table is a single literal in the plan."""
    lookup_table = [
        values_by_node.get(node) for node in range(max(values_by_node, default=0) + 1)
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(lookup_table)), "array<array<long>>"),
        F.col("shard"),
    )
