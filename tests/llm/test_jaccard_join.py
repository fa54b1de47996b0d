import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    id_order,
    sort_rows,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    make_rows_with_duplicates,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tillcast.llm import jaccard_join
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from tillcast.llm.workspace import Workspace


def get_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_links(rows, width, threshold):
    shingle_sets = [get_shingles(row[1], width) for row in rows]

    def is_linked(i, j):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        return (
            intersection_size and intersection_size >= Fraction(threshold) * union_size
        )

    for row, shingles, (n_links, component) in zip(
        rows, shingle_sets, brute_force_components(len(rows), is_linked)
    ):
        yield row[0], len(shingles), min(
            (rows[member][0] for member in component), key=id_order
        ), n_links


def make_near_duplicate_clusters():
    """Return variants of one text, a chain of successive edits, and two long near-duplicates."""
    rng = random.Random(8)
    base_text = generate_text(rng, 150)
    chain = [generate_text(rng, 120)]
    long_text = generate_text(rng, 6_000)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    cluster = [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(60)]
    short_texts = ["One  TWO", "one\ntwo", "two one", "É", "é"]
    texts = [
        *cluster,
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 40),
        *short_texts,
    ]
    return list(zip(rng.sample(range(2000, 3000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, settings",
    [
        (4, "0.85", {}),
        (5, "0.8", {"group_size": 4, "hot_count": 20}),
        (2, "0.3", {"group_size": 9}),
    ],
)
def test_links_and_components_match_brute_force(spark, width, threshold, settings):
    rows = (
        make_rows_with_duplicates()
        + make_near_duplicate_clusters()
        + make_edge_case_rows()
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = link_similar_documents(docs, width, float(threshold), **settings)
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        brute_force_jaccard_links(rows, width, threshold)
    )


def test_clusters_with_outliers_duplicates_and_shared_passage_match_brute_force(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    base_texts = [f"{generate_text(rng, 160)} {passage}" for _ in range(2)]
    base_texts.append(apply_random_edits(rng, base_texts[0], 3))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5))
        for base_text in base_texts
        for _ in range(90)
    ]
    rows = list(enumerate(texts + texts[::7]))
    result_df = link_similar_documents(
        create_documents_df(spark, rows), 4, 0.85, group_size=16
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        brute_force_jaccard_links(rows, 4, "0.85")
    )


def test_dense_cluster_produces_no_candidate_groups(spark, monkeypatch):
    candidate_counts = []
    original_candidate_groups = jaccard_join._candidate_groups

    def spy_candidate_groups(groups):
        candidate_counts.append(original_candidate_groups(groups).count())
        return original_candidate_groups(groups)

    monkeypatch.setattr(jaccard_join, "_candidate_groups", spy_candidate_groups)
    rng = random.Random(4)
    base_text = generate_text(rng, 200)
    rows = [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(600)]
    result_df = link_similar_documents(create_documents_df(spark, rows), group_size=8)
    assert (
        collect_sorted_tuples(result_df, "component_id", "n_links") == [(0, 599)] * 600
    )
    assert candidate_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    result_df = link_similar_documents(create_documents_df(spark, rows), 1, 0.85)
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(1), 200)
    rows = [
        (3, text),
        (3, text),
        (3, text + " more"),
        (None, text),
        (7, "other"),
        (8, ""),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "alone")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (3,),
        (7,),
        (8,),
        (9,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_similar_documents(create_documents_df(spark, [])).collect() == []


def test_path_and_star_graphs_use_min_node_as_root(spark):
    path = random.Random(2).sample(range(1, 60), 59)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    with Workspace(spark) as workspace:
        roots_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        assert dict(roots_df.collect()) == dict.fromkeys(
            range(2, 60), 1
        ) | dict.fromkeys([*range(101, 300), 500], 100)
