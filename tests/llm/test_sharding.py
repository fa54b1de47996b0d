import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.sharding import shard_documents

DIMENSIONS = ["lang", "source", "n_chars"]


def make_skewed_rows():
    """Return rows where a third are duplicates of one text and ten other texts occur twice."""
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randint(5, 60)) for _ in range(800)]
    texts += [texts[0]] * 400 + 2 * [f"short text {i}" for i in range(10)]
    return [
        (
            doc_id,
            text,
            rng.choice(["en", "de"]),
            rng.choice(["hot", "hot", "a", "b", None]),
        )
        for doc_id, text in enumerate(texts)
    ]


def assert_slots_are_contiguous(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def sharding(spark):
    return shard_documents(
        create_documents_df(spark, make_skewed_rows()), DIMENSIONS, shards=7
    )


def test_shard_sizes_are_within_one_document_of_mean(sharding):
    assignments = sharding.placement.collect()
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in assignments)
    assert sorted(shard_sizes) == list(range(7))
    assert all(
        abs(size - shard_sizes.total() / 7) <= max_doc_size
        for size in shard_sizes.values()
    )
    assert [split.middle for split in sharding.splits] == [3, 1, 5, 2, 4, 6]
    assert_slots_are_contiguous(assignments)


def test_duplicate_texts_are_colocated_except_hot_keys(sharding):
    texts = {row[0]: row[1] for row in make_skewed_rows()}
    shards_by_text = defaultdict(set)
    for row in sharding.placement.collect():
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [texts[0]]


def test_shard_assignment_is_independent_of_partitioning(spark, sharding):
    resharded = shard_documents(
        create_documents_df(spark, make_skewed_rows()[::-1], 5), DIMENSIONS, shards=7
    )
    assert collect_sorted_tuples(resharded.placement, "*") == collect_sorted_tuples(
        sharding.placement, "*"
    )


def test_nodes_split_at_median_of_widest_dimension(spark):
    grid_df = create_documents_df(
        spark, [(doc_id, f"{doc_id:04}") for doc_id in range(64)]
    ).selectExpr("*", "doc_id div 8 as x", "doc_id % 8 * 1000 as y")
    quadrants = shard_documents(grid_df, ["x", "y"], target_bytes=16 * 20)
    assert [split.dimension for split in quadrants.splits] == [0, 1, 1]
    assert dict(collect_sorted_tuples(quadrants.placement, "doc_id", "shard")) == {
        doc_id: 2 * (doc_id // 8 >= 4) + (doc_id % 8 >= 4) for doc_id in range(64)
    }


def test_every_edge_case_row_is_assigned_a_slot(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assignments = shard_documents(docs, DIMENSIONS, shards=20).placement.collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == Counter((doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded)
    assert_slots_are_contiguous(assignments)


def test_empty_input_returns_no_splits_or_assignments(spark):
    result = shard_documents(create_documents_df(spark, []), DIMENSIONS, shards=4)
    assert result.splits == [] and result.placement.isEmpty()
