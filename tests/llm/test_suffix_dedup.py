import random
from itertools import groupby

import pytest

from tests.llm.corpus import (
    create_documents_df,
    id_order,
    sort_rows,
    make_edge_case_rows,
    make_rows_with_duplicates,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.suffix_dedup import remove_duplicate_bytes


def brute_force_suffix_dedup(rows, length):
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(encoded, key=lambda row: id_order(row[0])):
        for start in range(len(data) - length + 1):
            min_id_by_substring.setdefault(
                data[start : start + length], id_order(doc_id)
            )
    for doc_id, data in encoded:
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if min_id_by_substring[data[start : start + length]] < id_order(doc_id):
                removal_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


def assert_equals_brute_force(spark, rows, length, **settings):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = remove_duplicate_bytes(docs, length, **settings).selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    expected = sort_rows(brute_force_suffix_dedup(rows, length))
    assert collect_sorted_tuples(result_df, "*") == expected
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in expected)


@pytest.mark.parametrize("settings", [{}, {"block_bytes": 3_000, "hot_count": 1}])
def test_dedup_matches_brute_force_even_when_all_suffixes_are_sorted(spark, settings):
    rows = [
        *make_rows_with_duplicates(),
        *make_edge_case_rows(),
        (1010, "y" + "x" * 70_000),
    ]
    assert_equals_brute_force(spark, rows, 50, **settings)


@pytest.mark.parametrize(
    "length, letters", [(3, "abcdefghijklmné"), (7, "ab\0"), (61, "a" * 14 + "b")]
)
def test_suffix_sort_handles_small_alphabets_at_every_recursion_depth(
    spark, length, letters
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices(letters, k=rng.randint(0, 300))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, rows, length, block_bytes=1_000)


def test_ignores_matches_spanning_document_boundaries_and_repeats_within_a_document(
    spark,
):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "wxyzwxyz")]
    result_df = remove_duplicate_bytes(
        create_documents_df(spark, rows, 1), 4, hot_count=1
    )
    assert collect_sorted_tuples(result_df, "n_removed") == [(0,)] * 4


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_bytes(create_documents_df(spark, [])).collect() == []
