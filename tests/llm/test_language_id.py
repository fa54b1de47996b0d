import random

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.language_id import TrainingConfig, train_language_model


def make_labelled_rows(seed: int, count: int, mislabelled: float = 0.0):
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    for doc_id in range(count):
        lang = rng.choice(languages)
        label = rng.choice(languages) if rng.random() < mislabelled else lang
        yield doc_id, generate_text(rng, rng.randint(4, 40), lang), label


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(
            spark, [*make_labelled_rows(0, 600), *make_edge_case_rows()]
        )
    )


def test_predicts_language_of_held_out_texts(spark, model):
    predictions_df = model.predict(
        create_documents_df(spark, list(make_labelled_rows(1, 600)))
    )
    assert predictions_df.filter("lang_pred = lang").count() >= 594
    assert np.count_nonzero(model.weights) < 3 * np.count_nonzero(model.idf)


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    noisy_df = create_documents_df(
        spark, list(make_labelled_rows(2, 4_000, mislabelled=0.3))
    )
    model = train_language_model(noisy_df, TrainingConfig(max_examples=3_000))
    predictions_df = model.predict(
        create_documents_df(spark, list(make_labelled_rows(3, 2_000, mislabelled=0.3)))
    )
    accuracy, mean_score = predictions_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(score)"
    ).first()
    assert accuracy > 0.76 and mean_score == pytest.approx(accuracy, abs=0.05)


def test_model_is_independent_of_partitioning(spark, model):
    rows = [*make_labelled_rows(0, 600), *make_edge_case_rows()]
    retrained = train_language_model(
        with_conflicting_columns(create_documents_df(spark, rows[::-1], 7))
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 7 = 19!"), (2, "́"), (3, "中")]
    predictions = model.predict(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_out_of_vocabulary_text_breaks_tie_with_first_language(spark, model):
    prediction = model.predict(create_documents_df(spark, [(1, "中")])).first()
    assert (prediction.lang_pred, prediction.score) == ("de", pytest.approx(1 / 3))


def test_trains_on_single_language_or_empty_input(spark):
    single_lang_df = create_documents_df(spark, [(1, "hello")])
    empty_df = create_documents_df(spark, [])
    assert collect_sorted_tuples(
        train_language_model(single_lang_df).predict(single_lang_df),
        "lang_pred",
        "score",
    ) == [("en", 1.0)]
    empty_model = train_language_model(empty_df)
    assert collect_sorted_tuples(
        empty_model.predict(single_lang_df), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert empty_model.predict(empty_df).collect() == []
