"""Tests that repeated substrings are removed regardless of sketch size. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from sluice.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_edge_case_documents,
    documents,
    random_words,
    split_words,
)
from tests.support import values

WINDOW = 6


def windows(text: str | None) -> list[tuple]:
    words = split_words(text)
    return [*zip(*(words[shift:] for shift in range(WINDOW)))]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"block_bytes": 2000},
        {"block_bytes": 5000, "counters_per_byte": 0.001, "depth": 1},
    ],
)
def test_removal_matches_brute_force(spark, sizes):
    rng = random.Random(6)
    passages = [random_words(rng, size) for size in (5, 6, 7, 30)]
    texts = [
        " \n".join(
            random_words(rng, size) + rng.choice(passages) + random_words(rng, size % 3)
        )
        for size in range(80)
    ]
    boundary_texts = ["p q r", "s t u", "p q r s t u"]
    long_text = " ".join(random_words(rng, 80_000, 12))
    docs = make_edge_case_documents(
        spark,
        [*EDGE_CASE_TEXTS, *boundary_texts, "x " * 7, "y " * 6, long_text, *texts],
        "n_words",
    )
    docs = docs.withColumn("original", col("text"))

    result = remove_repeated_substrings(docs, WINDOW, **sizes)
    rows = assert_passed_through(result, docs, "n_words", "n_removed")
    counts = Counter(ngram for row in rows for ngram in windows(row["original"]))
    for row in rows:
        words, indexed_ngrams = split_words(row["original"]), enumerate(
            windows(row["original"])
        )
        removed_positions = {
            i + n
            for i, ngram in indexed_ngrams
            if counts[ngram] > 1
            for n in range(WINDOW)
        }
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row["text"] == row["original"]


def test_preserves_formatting_around_removed_span(spark):
    result = remove_repeated_substrings(
        documents(spark, [" é\n\na b\tend\n", "a  b", "A b"]), window=2
    )
    assert values(result, "doc_id", "text") == [(0, " é\n\nend\n"), (1, ""), (2, "A b")]


@pytest.mark.parametrize("texts", [[], [None], ["no window here"], ["a b c d e f g"]])
def test_input_without_repeats_is_unchanged(spark, texts):
    assert (
        values(remove_repeated_substrings(documents(spark, texts), WINDOW), "text")
        == texts
    )
