"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

Each source's documents are concatenated in seeded random order into a circular word sequence, and
the mix is built from fixed-size blocks of words. Each block is allocated in turn to the source with
the highest quotient ``target / (2 * allocated blocks + 1)``. Shards are filled in that order, so
each has integer quotas close to the target proportions. Each source is read from a seeded starting
block and wraps around at the end, so no word is repeated until all its words have been sampled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import (
    broadcast_if_small,
    repartition_for_explode,
    force_shuffle_join,
)
from tillcast.llm.documents import ROW_KEY, row_key, unique_column_name, word_count
from tillcast.llm.ordering import (
    range_bucket_count,
    hash_range_bucket,
    with_exclusive_prefix_sum,
)
from tillcast.llm.workspace import Workspace, keep

Weights = Mapping[str | None, float] | Sequence[float]

MAX_BLOCK_WORDS = 2048
_MIN_BLOCKS_PER_SOURCE = 2048
_BIDS_PER_ROW = 4096


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, and ``taken`` (words sampled, including repeats). ``blocks`` has
    one row per output block: its ``source``, ``block`` index within that source, and ``shard``.
    """

    block_words: int
    blocks: DataFrame
    layout: DataFrame

    @property
    def documents(self) -> DataFrame:
        return self.layout.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    @property
    def quotas(self) -> DataFrame:
        """The number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    @property
    def pieces(self) -> DataFrame:
        """The spans in each block: ``n_words`` of ``doc_id`` from the zero-based ``first_word``."""
        pass_indices = F.sequence(
            F.lit(0), F.expr("(start + supplied) div source_size")
        )
        doc_start = F.expr("lap * source_size + offset - start")
        spans = (
            self.layout.filter("taken > 0")
            .withColumn("lap", F.explode(pass_indices))
            .withColumn("origin", doc_start)
            .withColumn("low", F.greatest("origin", F.lit(0)))
            .withColumn("high", F.least(F.expr("origin + size"), "supplied"))
            .filter("low < high")
        )
        block_words = self.block_words
        overlapping_blocks = F.expr(
            f"sequence(low div {block_words}, (high - 1) div {block_words})"
        )
        span_start = F.greatest("low", F.col("block") * block_words)
        span_end = F.least("high", (F.col("block") + 1) * block_words)
        return (
            spans.withColumn("block", F.explode(overlapping_blocks))
            .join(force_shuffle_join(self.blocks.drop("source")), ["rank", "block"])
            .select(
                "shard",
                "source",
                "block",
                "doc_id",
                (span_start - F.col("origin")).alias("first_word"),
                (span_end - span_start).alias("n_words"),
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, each repeated as many times as it was sampled.

        Texts are never split: the documents at either end of a source's sampled range are rounded
        to the nearest whole number of copies. Documents without words are dropped.
        """
        *join_keys, copies_col, row_count_col, repeat_col = (
            unique_column_name() for _ in range(6)
        )
        copy_counts = (
            self.layout.filter("size > 0")
            .groupBy(*ROW_KEY, F.xxhash64("source"))
            .agg(F.sum(F.round(F.expr("taken / size")).cast("long")), F.count("*"))
            .toDF(*join_keys, copies_col, row_count_col)
        )
        # Distribute each key's total copy count evenly across its duplicate rows.
        copies_per_row = F.expr(
            f"cast(({copies_col} + {repeat_col} - 1) div {row_count_col} as int)"
        )
        return (
            docs.withColumns(dict(zip(join_keys, [*row_key(), F.xxhash64(_source())])))
            .join(force_shuffle_join(copy_counts), join_keys)
            .withColumn(
                repeat_col,
                F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys)),
            )
            .withColumn(repeat_col, F.explode(F.array_repeat(F.lit(0), copies_per_row)))
            .drop(*join_keys, copies_col, row_count_col, repeat_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 1,
    shards: int = 64,
    block_words: int | None = None,
    seed: int = 0,
) -> MixResult:
    """Allocate ``budget`` times the corpus word count across sources, and sample those words.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order. Null is treated as its own source and sorts last.
    Targets are capped at ``max_repeats`` times the source size, and any excess is redistributed by
    weight.

    ``block_words`` is the block size: 2,048 words by default, or fewer if the average source would
    otherwise get under 2,048 blocks. Only an exhausted source ends with a partial block. Tied
    quotients go to the earlier source. Null and empty texts have size 0 and are never sampled;
    duplicate rows count as separate documents. Results are deterministic regardless of partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or min(max_repeats, shards) < 1
    ):
        raise ValueError(
            "Weights and budget must not be negative, and counts must be positive"
        )
    with Workspace(docs.sparkSession) as workspace:
        size = word_count().alias("size")
        doc_sizes = workspace.stage(docs.select("doc_id", *row_key(), _source(), size))
        sources = workspace.stage(
            _compute_targets(doc_sizes, weights, budget, max_repeats)
        )
        n_sources, target_words = sources.agg(
            F.count("*"), F.coalesce(F.sum("target"), F.lit(0))
        ).first()
        if block_words is None:
            auto_block_words = int(target_words) // (
                max(n_sources, 1) * _MIN_BLOCKS_PER_SOURCE
            )
            block_words = max(1, min(MAX_BLOCK_WORDS, auto_block_words))
        n_blocks = math.floor(target_words / block_words + 0.5)
        blocks = keep(_apportion_blocks(sources, n_blocks, block_words, shards))
        source_ranges = _compute_source_ranges(sources, blocks, block_words, seed)
        return MixResult(
            block_words,
            blocks,
            keep(_assign_document_offsets(doc_sizes, source_ranges, n_sources, seed)),
        )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _compute_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its water-filling target, ``min(cap, weight * level)``.

    Sources are sorted by ``cap / weight``. Assuming those before a given cutoff are capped gives a
    closed-form level for the rest. A wrong cutoff underestimates the level, so the maximum is used.
    """
    global_window = Window.partitionBy()
    ascending_window = global_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "rank"
    )
    capped_words = F.sum("cap").over(ascending_window) - F.col("cap")
    descending_window = global_window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("rank")
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(budget) - capped_words,
        F.sum("weight").over(descending_window),
    )
    uncapped_target = F.coalesce(
        F.col("weight") * F.max("level").over(global_window), F.lit(0.0)
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "rank",
            F.row_number().over(global_window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumns(
            {
                "weight": _source_weight(weights),
                "cap": F.col("source_size") * max_repeats,
            }
        )
        .withColumn("level", level)
        .select(
            "source",
            "rank",
            "source_size",
            "cap",
            F.least("cap", uncapped_target).alias("target"),
        )
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("rank") % len(weights)
        ]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0))
    )


def _apportion_blocks(
    sources: DataFrame, n_blocks: int, block_words: int, shards: int
) -> DataFrame:
    """Select the ``n_blocks`` blocks with the highest quotients and assign them to shards.

    Each source generates candidate blocks for up to twice its target.
    """
    n_candidates = F.ceil(F.least("cap", 2 * F.col("target")) / block_words)
    batches = (
        sources.filter("target > 0")
        .withColumn("bids", n_candidates)
        .withColumn(
            "first", F.explode(F.expr(f"sequence(0, bids - 1, {_BIDS_PER_ROW})"))
        )
    )
    block_indices = F.expr(f"sequence(first, least(first + {_BIDS_PER_ROW}, bids) - 1)")
    # Bucket by the fraction of the source's target reached, as candidates are uniform over it.
    target_fraction = F.least(block_words / (2 * F.col("quotient")), F.lit(2.0))
    ranked = with_exclusive_prefix_sum(
        force_shuffle_join(
            repartition_for_explode(batches, ["rank", "first"])
            .select("source", "rank", "target", F.explode(block_indices).alias("block"))
            .withColumn("quotient", F.expr("target / (2 * block + 1)"))
            .withColumn("cell", F.floor(target_fraction * range_bucket_count(sources)))
        ),
        "seat",
        F.lit(1),
        groups=[],
        order=[F.desc("quotient"), "rank"],
    )
    shard = F.expr(f"cast(seat * {shards} div {max(n_blocks, 1)} as int)").alias(
        "shard"
    )
    return ranked.filter(F.col("seat") < n_blocks).select(
        "source", "rank", "block", shard
    )


def _compute_source_ranges(
    sources: DataFrame, blocks: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Compute each source's start offset and the number of words to read from there."""
    block_counts = blocks.groupBy("rank").agg(F.count("*").alias("won"))
    n_source_blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    return sources.join(block_counts, "rank", "left").select(
        F.col("source").alias("supplier"),
        "rank",
        "source_size",
        "target",
        (
            F.pmod(F.xxhash64(F.lit(seed), "source"), n_source_blocks) * block_words
        ).alias("start"),
        F.least(F.coalesce("won", F.lit(0)) * block_words, "cap").alias("supplied"),
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, source_ranges: DataFrame, n_sources: int, seed: int
) -> DataFrame:
    """Add each document's word ``offset`` in its source and its sampled word count, ``taken``."""
    bucketed_docs = (
        doc_sizes.join(
            broadcast_if_small(source_ranges, n_sources), F.expr("source <=> supplier")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY))
        .withColumn(
            "cell", hash_range_bucket(F.col("draw"), range_bucket_count(doc_sizes))
        )
    )

    def count_words_before(position: str) -> Column:
        """Count the document's words before ``position``, across all passes over the source."""
        partial_pass_words = (
            f"least(size, greatest(0, {position} % source_size - offset))"
        )
        return F.expr(f"{position} div source_size * size + {partial_pass_words}")

    sampled_words = F.when(
        F.col("size") > 0,
        count_words_before("(start + supplied)") - count_words_before("start"),
    ).otherwise(0)
    return (
        with_exclusive_prefix_sum(
            bucketed_docs, "offset", F.col("size"), ["rank"], ["draw", *ROW_KEY]
        )
        .withColumn("taken", sampled_words)
        .drop("supplier", "draw")
    )
