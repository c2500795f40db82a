"""Tests for language identification."""

import random

import numpy as np
import pytest

from chartloom.llm import language
from chartloom.llm.queries import language_id, read_table
from tests.compare import values
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    numeric_gradient,
    random_text,
    with_colliding_columns,
)


def generate_language_text(rng: random.Random, lang: str, num_words: int) -> str:
    """Generate text in a synthetic language. "ka" and "ak" differ only in letter order."""
    if lang == "ru":
        return random_text(rng, num_words, "абвгдежз")
    syllables = ["ka", "to", "mi"] if lang == "ka" else ["ak", "ot", "im"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    langs = ["ka"] * 200 + ["ak"] * 30 + ["ru"] * 30
    texts = [generate_language_text(rng, lang, 30) for lang in langs]
    return make_documents(
        spark, [*texts, None, "", "abc"], lang=[*langs, "ka", "xx", None]
    )


@pytest.fixture(scope="module")
def network(labelled):
    return language.train_language_classifier(labelled, max_documents=120, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: v.astype(float) for name, v in language.init_weights(3, rng).items()
    }
    batch = rng.integers(256, size=(6, 12))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        pooled = language.max_pool(
            language.build_byte_pair_tables(weights["filters"]), batch
        )
        return -np.log(
            language.predict_probabilities(weights, pooled)[np.arange(6), labels]
        ).mean()

    for name, gradient in language.compute_gradients(weights, batch, labels).items():
        for index in map(tuple, rng.choice(np.argwhere(gradient), 3)):
            assert gradient[index] == pytest.approx(
                numeric_gradient(compute_loss, weights[name], index), 1e-4
            )


def test_classifies_unseen_documents_using_full_text(spark, network, draw):
    mixed_text = (
        generate_language_text(draw, "ka", 2000)
        + " "
        + generate_language_text(draw, "ru", 200_000)
    )
    texts = [
        generate_language_text(draw, "ka", 8),
        generate_language_text(draw, "ak", 8),
        generate_language_text(draw, "ru", 8).upper(),
        mixed_text,
    ]
    predictions_df = language.identify_language(make_documents(spark, texts), network)
    assert values(predictions_df, "doc_id", "lang_pred") == [
        *enumerate(["ka", "ak", "ru", "ru"])
    ]
    assert all(0.8 < score <= 1 for score in values(predictions_df, "score"))


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, network):
    texts = [None, "", "12 + 3 ½ 😀", "katomi", "katomi"]
    docs_df = with_colliding_columns(
        make_documents(spark, texts, [0, 1, 2, None, None], SCORE=["x"] * 5)
    )
    predictions = language.identify_language(docs_df, network).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3] == predictions[4] and "SCORE" not in predictions[0].asDict()
    assert_colliding_columns_preserved(predictions)
    assert (
        language.filter_by_language_score(docs_df, network).collect()
        == docs_df.collect()[3:]
    )


def test_training_does_not_depend_on_partitioning(labelled, network):
    retrained = language.train_language_classifier(
        labelled.repartition(7), max_documents=120, steps=100
    )
    assert retrained.languages == network.languages == ("ak", "ka", "ru")
    np.testing.assert_array_equal(
        retrained.weights["filters"], network.weights["filters"]
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], lang=[])
    model = language.train_language_classifier(empty_df)
    assert language.identify_language(empty_df, model).isEmpty()
    predictions_df = language.identify_language(make_documents(spark, ["abc"]), model)
    assert values(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_accuracy_on_held_out_sample_documents(spark, sample):
    predictions_df = language_id(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    held_out = values(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        len(held_out) > 200
        and np.mean([lang == pred for lang, pred in held_out]) > 0.98
    )
