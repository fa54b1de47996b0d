import pytest

from tests.llm.corpus import (
    create_documents_df,
    id_order,
    sort_rows,
    make_edge_case_rows,
    make_rows_with_duplicates,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tillcast.llm.substring_dedup import remove_duplicate_passages


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: id_order(row[0])):
        for ngram in get_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, id_order(doc_id))
    for doc_id, text, *_ in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if min_id_by_ngram[ngram] < id_order(doc_id):
                removed_positions.update(range(start, start + window))
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), kept_words


@pytest.mark.parametrize(
    "window, settings",
    [
        (50, {}),
        (50, {"hot_count": 3, "bucket_bytes": 40_000}),
        (6, {"hot_count": 1}),
        (1, {}),
    ],
)
def test_dedup_matches_brute_force_regardless_of_hot_minimisers(
    spark, window, settings
):
    rows = make_rows_with_duplicates() + make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = remove_duplicate_passages(docs, window, **settings)
    actual = collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    expected = sort_rows(brute_force_substring_dedup(rows, window))
    assert (
        sort_rows((*fields, split_words(kept_text)) for *fields, kept_text in actual)
        == expected
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c a b c"), (2, " Title\n\na  b\tc\nEnd.\n"), (3, "x b c End. y")]
    result_df = remove_duplicate_passages(create_documents_df(spark, rows), window=3)
    assert collect_sorted_tuples(result_df, "doc_id", "kept_text", "removed_spans") == [
        (1, "a b c a b c", []),
        (2, " Title\n\nEnd.\n", [(1, 4)]),
        (3, "x y", [(1, 4)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).collect() == []
