"""Exact near-duplicate detection for embeddings, using quantised tile products with error bounds.

Each distinct vector is normalised to unit length, quantised to int8, and stored with the norm ``e``
of its quantisation error. By the Cauchy-Schwarz inequality, the cosine similarity of two vectors
exceeds the dot product of their quantised forms by at most ``e1 + e2 + e1 * e2``.

The int8 codes are hash-partitioned into blocks, and each pair of blocks is multiplied as one tile.
A tile emits only the ids of vectors in candidate pairs, whose upper bound reaches the threshold.
Only these vectors are fetched in double precision to verify the pairs. There are no false
negatives, but the number of tiles grows quadratically with the number of distinct vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join, enable_skew_join
from tillcast.llm import arrays
from tillcast.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    label_duplicate_classes,
)
from tillcast.llm.tasks import Columns, add_columns, map_chunks, map_groups
from tillcast.llm.texts import pack, unpack
from tillcast.llm.workspace import Workspace, keep

_INT8_LIMIT = 127
# Safety margin, well above any floating-point rounding error in a bound.
_ERROR_EPSILON = 1e-6
_ROWS_PER_PRODUCT = 1024
_VALUES_PER_RECOMPUTATION = 1 << 20
_MAX_TASKS = 1 << 17
_TILE_KEY = ["dimension", "low", "high"]


def link_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, *, block_bytes: int = 4 << 20
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold`` in double precision.

    Returns, for each row, its ``vec_id``, the number of other rows linked to it (``n_links``), the
    minimum id in its connected component (``component_id``), and whether the ids match (``kept``).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other, but rows that only
    share an id don't. A null id sorts last and is kept only if its component has no non-null id.
    Other columns are ignored. ``block_bytes`` is the target size of the quantised block on each
    side of a tile.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    with Workspace(vectors.sparkSession) as workspace:
        input_columns = {"embedding": F.col("embedding").cast("array<double>")}
        packed_df = workspace.stage(
            add_columns(
                vectors.select("vec_id", "embedding"),
                input_columns,
                _pack_valid_vectors,
                "vector binary",
            )
            .withColumn("digest", F.unhex(F.substring(F.sha2("vector", 256), 1, 32)))
            .drop("embedding")
        )
        distinct_df = workspace.stage(
            packed_df.filter("digest is not null")
            .groupBy("digest", "vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates_df, n_tasks = _screen_tiles(distinct_df, threshold, block_bytes)
        link_counts_df = map_groups(
            candidates_df.join(
                force_shuffle_join(distinct_df.select("node", "copies", "vector")),
                "node",
            ),
            _TILE_KEY,
            lambda tile: [_verify_candidates(tile, threshold)],
            LINK_COUNTS_SCHEMA,
            n_tasks,
        )
        component_id = F.coalesce("leader", "vec_id")
        return keep(
            packed_df.join(
                label_duplicate_classes(distinct_df, link_counts_df, workspace),
                "digest",
                "left",
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _pack_valid_vectors(chunk: pa.RecordBatch) -> Columns:
    """Pack finite, non-zero vectors, scaled by a power of two to avoid overflow when squared."""
    lengths = pc.list_value_length(chunk["embedding"]).fill_null(0).to_numpy()
    values = chunk["embedding"].flatten().to_numpy(zero_copy_only=False)
    offsets = arrays.lengths_to_offsets(lengths)
    max_abs = np.zeros(len(lengths))
    max_abs[lengths > 0] = np.maximum.reduceat(
        np.abs(values), offsets[:-1][lengths > 0]
    )
    scaled = np.ldexp(values, -np.frexp(max_abs)[1].repeat(lengths))
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    return {"vector": pc.if_else(is_valid, pack(scaled, offsets), None)}


def _screen_tiles(
    distinct_df: DataFrame, threshold: float, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the candidate nodes of each tile, and the number of tasks to process them with."""
    min_blocks = math.ceil(
        2 * math.sqrt(distinct_df.sparkSession.sparkContext.defaultParallelism)
    )
    vectors_df = distinct_df.withColumn(
        "dimension", F.expr("cast(length(vector) div 8 as int)")
    )
    code_bytes = F.count("*") * (F.col("dimension") + _quantised_dtype(0).itemsize)
    block_counts_df = vectors_df.groupBy("dimension").agg(
        F.greatest(F.ceil(code_bytes / block_bytes), F.lit(min_blocks)).alias("blocks")
    )
    n_tiles = (
        block_counts_df.agg(F.sum(F.expr("blocks * (blocks + 1) div 2"))).first()[0]
        or 1
    )
    n_tasks = min(n_tiles, _MAX_TASKS)

    def quantise_block(block: pa.Table) -> Iterator[Columns]:
        codes = _quantise(_unpack_matrix(block), block["node"].to_numpy())
        metadata = {name: block[name][:1] for name in ("dimension", "blocks", "block")}
        yield metadata | {"codes": [codes.tobytes()]}

    def replicate_to_tiles(chunks) -> Iterator[Columns]:
        for block in (row for chunk in chunks for row in chunk.to_pylist()):
            for other_id in range(block["blocks"]):
                low, high = sorted([block["block"], other_id])
                side = block | {"low": low, "high": high}
                yield {name: [value] for name, value in side.items()}

    def find_candidate_nodes(tile: pa.Table) -> Iterator[Columns]:
        dimension, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
        codes_by_block = {
            block["block"]: np.frombuffer(block["codes"], _quantised_dtype(dimension))
            for block in tile.to_pylist()
        }
        if codes_by_block.keys() == {low, high}:
            is_candidate = {
                block_id: np.zeros(len(codes), bool)
                for block_id, codes in codes_by_block.items()
            }
            for rows, columns in _find_candidate_pairs(
                codes_by_block[low], codes_by_block[high], threshold
            ):
                is_candidate[low][rows] = is_candidate[high][columns] = True
            for block_id, codes in codes_by_block.items():
                nodes = codes["node"][is_candidate[block_id]]
                metadata = {
                    "dimension": dimension,
                    "low": low,
                    "high": high,
                    "block": block_id,
                }
                yield {"node": nodes} | {
                    name: np.full(len(nodes), metadata[name]) for name in metadata
                }

    bucketed_df = (
        vectors_df.join(enable_skew_join(block_counts_df), "dimension")
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .select("dimension", "blocks", "block", "node", "vector")
    )
    block_schema = "dimension int, block long"
    tile_schema = f"{block_schema}, low long, high long"
    blocks_df = map_groups(
        bucketed_df,
        ["dimension", "block"],
        quantise_block,
        f"codes binary, {block_schema}, blocks long",
    )
    replicated_df = map_chunks(
        blocks_df, replicate_to_tiles, f"codes binary, {tile_schema}"
    )
    return (
        map_groups(
            replicated_df,
            _TILE_KEY,
            find_candidate_nodes,
            f"node long, {tile_schema}",
            n_tasks,
        ),
        n_tasks,
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> Columns:
    vectors = _unpack_matrix(tile)
    nodes = tile["node"].to_numpy()
    codes = _quantise(vectors, nodes)
    norms = np.linalg.norm(vectors, axis=1)
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    indices_by_block = {
        block_id: np.flatnonzero(block_ids == block_id) for block_id in (low, high)
    }
    codes_by_block = {
        block_id: codes[indices] for block_id, indices in indices_by_block.items()
    }
    accumulator = LinkAccumulator(nodes, tile["copies"].to_numpy())
    batch_size = max(1, _VALUES_PER_RECOMPUTATION // vectors.shape[1])
    for rows, columns in _find_candidate_pairs(
        codes_by_block[low], codes_by_block[high], threshold
    ):
        for start in range(0, len(rows), batch_size):
            left = indices_by_block[low][rows[start : start + batch_size]]
            right = indices_by_block[high][columns[start : start + batch_size]]
            products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_linked = products / (norms[left] * norms[right]) >= threshold
            accumulator.add(left[is_linked], right[is_linked])
    return accumulator.rows()


def _unpack_matrix(table: pa.Table) -> np.ndarray:
    return unpack(table["vector"], np.float64)[0].reshape(len(table), -1)


def _quantised_dtype(dimension: int) -> np.dtype:
    return np.dtype(
        [("node", "i8"), ("scale", "f8"), ("error", "f8"), ("code", "i1", (dimension,))]
    )


def _quantise(vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _INT8_LIMIT
    codes = np.zeros(len(unit_vectors), _quantised_dtype(unit_vectors.shape[1]))
    codes["node"], codes["scale"], codes["code"] = (
        nodes,
        scales[:, 0],
        np.rint(unit_vectors / scales),
    )
    codes["error"] = np.linalg.norm(unit_vectors - scales * codes["code"], axis=1)
    return codes


def _find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs whose similarity upper bound reaches the threshold.

    If ``left`` and ``right`` are the same array, each unordered pair is yielded once.
    """
    # BLAS has no integer matrix multiplication, but floats represent these integer sums exactly.
    float_dtype = (
        np.float32 if left["code"].shape[1] * _INT8_LIMIT**2 < 2**24 else np.float64
    )
    for first_column in range(0, len(right), _ROWS_PER_PRODUCT):
        right_batch = right[first_column : first_column + _ROWS_PER_PRODUCT]
        right_matrix = right_batch["code"].astype(float_dtype).T
        max_error = right_batch["error"].max()
        n_rows = first_column + 1 if left is right else len(left)
        for first_row in range(0, n_rows, _ROWS_PER_PRODUCT):
            left_batch = left[first_row : first_row + _ROWS_PER_PRODUCT]
            products = left_batch["code"].astype(float_dtype) @ right_matrix
            products *= right_batch["scale"].astype(float_dtype)
            row_bounds = products.max(axis=1) * left_batch["scale"] + _error_bound(
                left_batch["error"], max_error
            )
            candidate_rows = np.flatnonzero(row_bounds >= threshold)
            bounds = (
                products[candidate_rows] * left_batch["scale"][candidate_rows, None]
            )
            bounds += _error_bound(
                left_batch["error"][candidate_rows, None], right_batch["error"]
            )
            rows, columns = np.nonzero(bounds >= threshold)
            rows = first_row + candidate_rows[rows]
            columns = first_column + columns
            pair_mask = (rows < columns) | (left is not right)
            yield rows[pair_mask], columns[pair_mask]


def _error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _ERROR_EPSILON
