import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    id_order,
    sort_rows,
    brute_force_components,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.embedding_dedup import link_similar_vectors

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_vectors_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def brute_force_cosine_links(rows, threshold):
    def normalise(values):
        is_valid = values and all(
            value is not None and math.isfinite(value) for value in values
        )
        return (
            np.divide(values, math.hypot(*values))
            if is_valid and any(values)
            else np.zeros(0)
        )

    unit_vectors = [normalise(values) for _, values in rows]

    def is_linked(i, j):
        return (
            len(unit_vectors[i]) == len(unit_vectors[j]) > 0
            and unit_vectors[i] @ unit_vectors[j] >= threshold
        )

    for (vec_id, _), (n_links, component) in zip(
        rows, brute_force_components(len(rows), is_linked)
    ):
        component_id = min((rows[member][0] for member in component), key=id_order)
        yield vec_id, n_links, component_id, component_id == vec_id


def make_near_threshold_rows():
    """Return pairs well within int8 quantisation error of the threshold, plus a dense cluster."""
    rng, vectors = np.random.default_rng(0), []
    for margin in [1e-9, -1e-9, 1e-4, -1e-4] * 15:
        base, orthogonal = np.linalg.qr(rng.standard_cauchy((24, 2)))[0].T
        cosine = 0.95 + margin
        vectors += [3 * base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    vectors += list(rng.normal(size=24) + 0.22 * rng.normal(size=(150, 24)))
    return list(
        zip(rng.permutation(len(vectors)).tolist(), map(np.ndarray.tolist, vectors))
    )


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, []),
    (1002, [0.0, 0.0]),
    (1003, [0.0, 0.0]),
    (1004, [1.0, None]),
    (1005, [1.0, math.nan]),
    (1006, [1.0, math.inf]),
    (1007, [1.0, 1.0]),
    (1007, [1.0, 1.0]),
    (1007, [-1.0, 1.0]),
    (1008, [1e300, 1e300]),
    (1009, [1e-310, 1.1e-310]),
    (1010, [1.0, 1.0, 0.0]),
    (None, [2.0, 2.1]),
    (None, [1.0, -9.0]),
]


@pytest.mark.parametrize("threshold, block_bytes", [(0.95, 1 << 20), (0.3, 1_500)])
def test_links_and_components_match_brute_force(spark, threshold, block_bytes):
    rows = make_near_threshold_rows() + EDGE_CASE_ROWS
    result_df = link_similar_vectors(
        create_vectors_df(spark, rows), threshold, block_bytes=block_bytes
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        brute_force_cosine_links(rows, threshold)
    )


def test_tiled_matrix_multiplication_counts_each_link_once(spark):
    vectors = np.random.default_rng(1).normal(size=(9_000, 6))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = link_similar_vectors(
        create_vectors_df(spark, list(enumerate(vectors.tolist()))), 0.99
    )
    link_counts = dict(result_df.select("vec_id", "n_links").collect())
    assert link_counts == {
        index: (unit_vectors @ vector >= 0.99).sum() - 1
        for index, vector in enumerate(unit_vectors)
    }


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(create_vectors_df(spark, [])).collect() == []
