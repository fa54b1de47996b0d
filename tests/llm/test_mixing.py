import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tillcast.llm.mixing import mix_sources


def make_skewed_rows():
    rng = random.Random(3)
    sources = rng.choices(["hot", "b", "Z", "é", "d", None], [12, 3, 1, 4, 6, 2], k=240)
    rows = [
        (i, generate_text(rng, rng.randint(0, 80)), "en", source)
        for i, source in enumerate(sources)
    ]
    return [*rows, (300, None, "en", "wordless")]


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    targets, remaining_words = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_words
            * weights[source]
            / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        caps = {source: max_repeats * sizes[source] for source in unallocated}
        capped_targets = {
            source: cap for source, cap in caps.items() if shares[source] > cap
        }
        targets |= capped_targets or shares
        remaining_words -= sum(capped_targets.values())
    return targets


def source_order(source):
    return source is None, source


@pytest.fixture(scope="module")
def mix(spark):
    docs = create_documents_df(spark, make_skewed_rows())
    return mix_sources(
        docs, (5, 2, 1), budget=1.5, max_repeats=2, shards=5, block_words=32
    )


def test_targets_are_capped_and_excess_is_redistributed(mix):
    sizes = Counter()
    for _, text, _, source in make_skewed_rows():
        sizes[source] += len(split_words(text))
    weights = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes, key=source_order))
    }
    expected = compute_expected_targets(sizes, weights, 1.5, 2)
    sampled_words = Counter()
    for row in mix.documents.collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert any(expected[source] == 2 * size > 0 for source, size in sizes.items())
    assert all(
        abs(sampled_words[source] - target) <= 32 for source, target in expected.items()
    )


def test_quotas_match_sequential_block_allocation(mix):
    targets = dict(collect_sorted_tuples(mix.documents, "source", "target"))
    sizes = dict(collect_sorted_tuples(mix.documents, "source", "source_size"))
    n_blocks = round(sum(targets.values()) / 32)
    allocated = Counter()
    quotas = Counter()
    for block in range(n_blocks):
        eligible_sources = [
            name
            for name in sorted(targets, key=source_order)
            if allocated[name] * 32 < 2 * sizes[name]
        ]
        selected_source = max(
            eligible_sources, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        allocated[selected_source] += 1
        quotas[block * 5 // n_blocks, selected_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == quotas


def test_pieces_pack_sampled_words_into_fixed_size_blocks(mix):
    words_per_block = defaultdict(Counter)
    words_per_document = Counter()
    documents = {row.doc_id: row for row in mix.documents.collect()}
    for piece in mix.pieces.collect():
        assert 0 <= piece.first_word <= documents[piece.doc_id].size - piece.n_words
        words_per_block[piece.source][piece.block] += piece.n_words
        words_per_document[piece.doc_id] += piece.n_words
    assert words_per_document == +Counter(
        {doc_id: row.taken for doc_id, row in documents.items()}
    )
    for block_sizes in words_per_block.values():
        assert all(block_sizes[block] == 32 for block in range(len(block_sizes) - 1))


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(n_partitions, seed):
        docs = create_documents_df(spark, make_skewed_rows(), n_partitions)
        mixed = mix_sources(docs, {"hot": 1, None: 0.1}, budget=0.2, seed=seed)
        return collect_sorted_tuples(
            mixed.documents.filter("taken > 0"), "doc_id", "source", "taken"
        )

    baseline = collect_sample(1, seed=4)
    assert baseline == collect_sample(7, seed=4) != collect_sample(1, seed=5)
    assert {source for _, source, _ in baseline} == {"hot", None}


def test_edge_case_rows_are_counted_and_upsampled_in_full(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    mixed = mix_sources(docs, (1,), budget=5, max_repeats=2, block_words=1)
    sizes = [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()]
    assert Counter(
        collect_sorted_tuples(mixed.documents, "doc_id", "size", "taken")
    ) == Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    upsampled_df = mixed.apply(docs)
    assert upsampled_df.columns == docs.columns
    non_blank_rows = [row for row in make_edge_case_rows() if split_words(row[1])]
    assert Counter(
        collect_sorted_tuples(upsampled_df, "doc_id", "text", "lang", "source")
    ) == Counter(2 * non_blank_rows)


def test_empty_input_returns_empty_mix(spark):
    mixed = mix_sources(create_documents_df(spark, []), (1,))
    assert mixed.documents.isEmpty() and mixed.pieces.isEmpty()
