import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_rows_with_duplicates,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tillcast.llm.covariance import chi_square_quantile, fit_robust_covariance
from tillcast.llm.quality import drop_low_quality, evaluate_quality
from tillcast.llm.workspace import Workspace

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Synthetic text corruptions created for these tests.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " 4821937 "),
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_and_base_rules_match_brute_force(spark):
    twelve_words = "a b c d e f g h i j k l "
    filler = " ".join(f"w{i}" for i in range(56))
    texts = [
        "a\n \n \na\na\r\n<é>\n<é>",
        2 * twelve_words + filler,
        2 * twelve_words + filler[:-4],
        twelve_words,
        twelve_words,
    ]
    rows = [
        *make_rows_with_duplicates(count=60),
        *make_edge_case_rows(),
        *enumerate(texts, 2000),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [brute_force_quality_metrics(*row[:2]) for row in rows]
    assert collect_sorted_tuples(
        quality_df, *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert [row[-1] for row in expected[-4:-2]] == [False, True]
    assert quality_df.filter("kept = base_failed or distance is not null").isEmpty()


def test_drops_outliers_relative_to_their_source(spark):
    rng = random.Random(4)
    rows = []
    corrupted_ids = set()
    sources = ["web"] * 250 + ["tables"] * 120 + [None] * 120 + ["rare"] * 12
    for doc_id, source in enumerate(sources):
        text = generate_text(rng, rng.randint(60, 400))
        if source == "tables":
            text = TEXT_CORRUPTIONS[1](text)
        elif doc_id % 3 == 0:
            text = TEXT_CORRUPTIONS[doc_id % len(TEXT_CORRUPTIONS)](text)
            corrupted_ids.add(doc_id)
        rows.append((doc_id, text, "en" if source != "tables" else "de", source))
    corrupted_duplicates = [(doc_id, *rows[0][1:]) for doc_id in range(1000, 1400)]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, *corrupted_duplicates, rows[1], (2000, None)]
        )
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    clean_ids = set(range(len(rows))) - corrupted_ids
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [1, *clean_ids]
    )


def test_robust_covariance_tolerates_40_percent_outliers_in_multi_block_group(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    inliers = rng.multivariate_normal([1, -2], covariance, 6_000)
    points = np.vstack([inliers, rng.normal([-15, 25], 3, (4_000, 2))])
    points_df = spark.createDataFrame(
        pa.table({"group": ["a"] * len(points), "point": points.tolist()})
    )
    with Workspace(spark) as workspace:
        model = fit_robust_covariance(
            points_df, [0.001, 0.001], workspace, block_rows=500
        ).first()
    assert model.centre == pytest.approx([1, -2], abs=0.1)
    whitening = np.array(model.whitening)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.535, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []
