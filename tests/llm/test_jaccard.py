"""Tests that the similarity join has no false negatives or positives. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import batched, combinations, pairwise
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm.arrays import Ragged, group_indices_by_key
from sluice.llm.components import find_component_roots
from sluice.llm.jaccard import (
    drop_near_duplicates,
    similarity_components,
    similarity_join,
)
from sluice.llm.shingles import PartitionFilter
from sluice.llm.signature_tree import SignatureTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, values


def brute_force_edges(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    edges = []
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            edges.append((a, b))
    return edges


def brute_force_components(sets: list[set], threshold: Fraction) -> list[int]:
    """Label each set with the smallest index in its connected component."""
    labels = [*range(len(sets))]
    for a, b in brute_force_edges(sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def to_ragged(sets: list[set]) -> Ragged:
    return Ragged.of_rows(
        [np.array(sorted(tokens), np.uint64) for tokens in sets], np.uint64
    )


def build_signature_tree(sets: list[set]) -> SignatureTree:
    return SignatureTree(to_ragged(sets))


def signature_tree_edges(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    batches = build_signature_tree(sets).links(np.arange(len(sets)), threshold)
    return sorted((min(pair), max(pair)) for a, b in batches for pair in zip(a, b))


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate edit chains near the threshold, growing prefixes and variants of one template."""
    texts = []
    for size in (8, 20, 45, 100):
        words = random_words(rng, size)
        for _ in range(12):
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(size)] = random_words(rng, 1)[0]
            texts.append(words[:])
    base_words = random_words(rng, 200)
    template = random_words(rng, 60)
    texts += [base_words[: int(10 * 1.11**step)] for step in range(29)]
    texts += [template + random_words(rng, rng.randint(2, 14), 3) for _ in range(70)]
    return [rng.choice([str.upper, str])(" ".join(words)) for words in texts]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_signature_tree_matches_brute_force(sets, threshold):
    actual = build_signature_tree(sets).connect(np.arange(len(sets)), threshold)
    assert actual.tolist() == brute_force_components(sets, threshold)
    assert signature_tree_edges(sets, threshold) == brute_force_edges(sets, threshold)


@pytest.mark.parametrize("threshold", [*map(Fraction, ["0.5", "0.8", "0.9", "1"])])
def test_sets_at_threshold_share_a_key(threshold):
    rng, sets = random.Random(12), []
    for overlap in [*range(1, 200)] * 10:
        tokens = [rng.getrandbits(64) for _ in range(int(overlap / threshold))]
        split = rng.choice([overlap, len(tokens), rng.randint(overlap, len(tokens))])
        sets += [{*tokens[:split]}, {*tokens[:overlap], *tokens[split:]}]
    # Worst-case ordering: tokens in each pair's symmetric difference sort first.
    frequency = np.ones(1 << 21, np.uint8)
    frequency[[token >> 43 for a, b in batched(sets, 2) for token in a ^ b]] = 0
    keys, set_ids = PartitionFilter(1, threshold, frequency).keys(to_ragged(sets))
    for (_, left), (_, right) in batched(group_indices_by_key(set_ids), 2):
        assert {*keys[left]} & {*keys[right]}


@pytest.mark.parametrize("threshold", [*map(Fraction, ["0.5", "0.7", "0.8", "0.9"])])
def test_similar_sets_across_size_class_boundary_share_a_key(threshold):
    rng, sets = random.Random(14), []
    # Tokens with the top bit set are rare, and only tokens unique to the larger set have it.
    partition_filter = PartitionFilter(
        1, threshold, np.repeat(np.uint8([1, 0]), 1 << 20)
    )
    for bound in [
        size for size in partition_filter._class_bounds().tolist() if size < 80
    ]:
        for larger in range(bound, int((bound - 1) / threshold) + 1):
            for smaller in range(ceil(larger * threshold), bound):
                overlap = ceil((larger + smaller) * threshold / (1 + threshold))
                for _ in range(int(1 / (1 - threshold) ** 3)):
                    tokens = [rng.getrandbits(63) for _ in range(smaller)]
                    rare_tokens = [
                        rng.getrandbits(63) | 1 << 63 for _ in range(larger - overlap)
                    ]
                    sets += [{*tokens}, {*tokens[:overlap], *rare_tokens}]
    keys, set_ids = partition_filter.keys(to_ragged(sets))
    missed_pairs = Counter(
        (len(sets[a]), len(sets[b]))
        for (a, left), (b, right) in batched(group_indices_by_key(set_ids), 2)
        if {*keys[left]}.isdisjoint(keys[right])
    )
    assert len(sets) > 4000
    assert (
        not missed_pairs
    ), f"{missed_pairs.total()} of {len(sets) // 2} pairs share no key"


def test_signature_tree_is_exact_with_bit_collisions():
    rng, threshold = random.Random(7), Fraction(1, 2)
    sets = [
        set(rng.sample(range(6 * (n // 3), 6 * (n // 3) + 6), 4)) for n in range(900)
    ]
    assert build_signature_tree(sets).connect(
        np.arange(900), threshold
    ).tolist() == brute_force_components(sets, threshold)
    assert signature_tree_edges(sets, threshold) == brute_force_edges(sets, threshold)


@pytest.mark.parametrize("own_tokens, components", [(2, 1), (20, 1500)])
def test_overlapping_sets_avoid_all_pairs_comparison(own_tokens, components):
    sets = [
        {*range(100), *range(100 * n, 100 * n + own_tokens)} for n in range(1, 1501)
    ]
    tree = build_signature_tree(sets)
    assert len(set(tree.connect(np.arange(1500), Fraction(9, 10)))) == components
    assert tree.comparisons < 1500


@pytest.mark.parametrize(
    "width, threshold, sizes",
    [
        (3, "0.9", {}),
        (3, "0.9", {"tile_shingles": 700, "block_bytes": 3000}),
        (5, "0.8", {"tile_shingles": 300}),
        (1, "1", {"block_bytes": 3000}),
    ],
)
def test_components_match_brute_force(spark, width, threshold, sizes):
    rng = random.Random(8)
    long_text = " ".join(random_words(rng, 20_000))
    docs = make_edge_case_documents(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            "É",
            "é",
            long_text,
            f"{long_text} more",
            *generate_near_duplicates(rng),
        ],
    )
    ids, texts = zip(*values(docs, "doc_id", "text"))
    sets = [shingles(text, width) for text in texts]
    labels = brute_force_components(sets, Fraction(threshold))
    expected = Counter()
    for doc_id, shingle_set, label in zip(ids, sets, labels):
        members = [
            other_id
            for other_id, other_label in zip(ids, labels)
            if other_label == label
        ]
        expected[
            doc_id,
            len(shingle_set),
            min({*members} - {None}, default=None),
            len(members),
        ] += 1
    result = similarity_components(docs, width, float(threshold), **sizes)
    assert Counter(values(result, *result.columns)) == expected


@pytest.mark.parametrize("sizes", [{}, {"tile_shingles": 200, "block_bytes": 3000}])
def test_link_counts_match_brute_force(spark, sizes):
    rng = random.Random(13)
    long_text = " ".join(random_words(rng, 5000))
    near_duplicates = generate_near_duplicates(rng)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text} more",
        *near_duplicates,
        *near_duplicates[::5],
    ]
    docs = make_edge_case_documents(spark, texts, "n_links")
    ids, texts = zip(*values(docs, "doc_id", "text"))
    sets = [shingles(text, 5) for text in texts]
    degrees = Counter(
        node for edge in brute_force_edges(sets, Fraction(4, 5)) for node in edge
    )
    expected = Counter(
        (ids[i], len(shingle_set), degrees[i]) for i, shingle_set in enumerate(sets)
    )
    result = similarity_join(docs, **sizes)
    assert Counter(values(result, "doc_id", "n_shingles", "n_links")) == expected


def test_deduplication_keeps_one_row_per_component(spark, join_plan):
    text = " ".join(random_words(random.Random(9), 50))
    texts = [text, f"{text} x", f"{text} x", text.upper(), "other", None, None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, 2, 2, 3, 2, 5, 5, None]), "place"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, ""), (2, "other"), (2, f"{text} x"), (5, None), (5, None)]
    assert values(deduplicated, "doc_id", "text") == expected


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    result = similarity_components(documents(spark, texts))
    assert values(result, *result.columns) == [(n, 0, n, 1) for n in range(len(texts))]
    joined = similarity_join(documents(spark, texts))
    assert values(joined, *joined.columns) == [
        (n, 0, n, 1, 0) for n in range(len(texts))
    ]


def test_finds_component_roots_of_path_and_star_graphs(spark):
    path = random.Random(10).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((2000, n) for n in range(1000, 1100)),
        (5000, 5000),
        (1000, 2000),
    ]
    edges_df = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1100), 2000]
    ]
    assert values(find_component_roots(edges_df), "node", "root") == expected
