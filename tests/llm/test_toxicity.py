"""Tests for toxicity classifier training and generalisation. All texts and words are synthetic."""

import random

import numpy as np
import pytest

from sluice.llm.kneser_ney import fit_models
from sluice.llm.toxicity import RESULT_COLUMNS, score, train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_edge_case_documents,
    documents,
    random_words,
)
from tests.support import make_dataframe, values


def make_labels(spark, rows: list[tuple]):
    return make_dataframe(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in rows],
        "doc_id bigint, toxic int",
    )


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate texts, making every fourth toxic with a rare word stem or a bigram of common words."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = [*random_words(rng, 60, 400), "go home", "far away"]
        # Add a suffix that follows only one stem but precedes several words in every text.
        words += [f"chapters {letter}" for letter in "abc"]
        if i % 4 == 0:
            words += ["go away"] if i % 8 else [f"Zorbl{rng.randrange(10**6)}!"]
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (10**6, 1), *labels[:9]]
    return train(
        documents(spark, generate_texts(1, 600)),
        make_labels(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_texts_by_word_stems_and_bigrams(spark, classifier):
    scores = values(
        score(documents(spark, generate_texts(2, 200)), classifier), "doc_id", "score"
    )
    assert [doc_id for doc_id, doc_score in scores if doc_score >= 0.3] == [
        *range(0, 200, 4)
    ]


def test_both_models_give_valid_distributions_for_every_context(classifier):
    token_indices = np.arange(len(classifier.models.tokens) + 1)
    for context in token_indices:
        probabilities = classifier.models.probabilities(
            np.full(len(token_indices), context), token_indices
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_large_models_keep_all_frequent_tokens_and_bigrams(spark):
    counts = spark.range(260_000).selectExpr(
        "id AS context", "id + 1 AS token", "3L AS n0", "2L AS n1"
    )
    models = fit_models(
        counts.union(counts.where("context = 0").selectExpr("1", "0", "3", "2"))
    )
    assert (len(models.tokens), len(models.bigrams)) == (260_001, 260_001)


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    docs = make_edge_case_documents(
        spark,
        [" ".join(random_words(random.Random(0), 100_000)), *EDGE_CASE_TEXTS * 2],
        *RESULT_COLUMNS,
    )
    scores_by_text = {}
    for row in assert_passed_through(score(docs, classifier), docs, *RESULT_COLUMNS):
        assert 0 <= row["score"] < 0.3
        assert (
            scores_by_text.setdefault(row["text"] or "", row["score"]) == row["score"]
        )


@pytest.mark.parametrize("known", [[], [(0, 1)], [(doc_id, 0) for doc_id in range(12)]])
def test_single_class_or_empty_labels_give_constant_score(spark, known):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = values(score(docs, train(docs, make_labels(spark, known))), "score")
    assert 0 < scores[0] == pytest.approx(scores[-1])


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert score(docs, train(docs, make_labels(spark, [(1, 1)]))).isEmpty()
