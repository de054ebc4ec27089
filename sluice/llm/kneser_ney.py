"""A pair of interpolated Kneser-Ney bigram models, one for each of two classes of text.

Independently trained models differ by chance on every rare n-gram, and over a whole text that noise
outweighs the few discriminative n-grams. Counts are therefore pooled across the classes unless an
n-gram's rates differ significantly, and n-grams unseen in a class back off to the pooled
continuation counts.

Words are split into a stem and a suffix, so that an unseen form of a known word still contributes.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluice.llm.arrays import Ragged, run_offsets, rebatch_by_text_size
from sluice.llm.words import WHITE_SPACE, Words
from sluice.plans.scratch import materialize

BATCH_BYTES = 4 << 20

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_STEM_LETTERS = 5
_TEXT_END = 0


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and pruning parameters for the bigram models.

    An n-gram uses per-class counts if its rates differ by a factor of at least ``min_ratio``, with
    a G statistic of at least ``min_evidence``. Bigrams found in fewer than ``min_count`` texts back
    off entirely. All others are kept, so model size grows with the training sample.
    """

    discount: float = 0.75
    min_ratio: float = 4.0
    min_evidence: float = 20.0
    min_count: int = 5


@dataclass(frozen=True)
class BigramModelPair:
    """Probability tables with one column per class and a final row for out-of-vocabulary tokens."""

    tokens: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    discounted: np.ndarray

    def probabilities(
        self, context_ids: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return P(token | context) for each class. Both arguments are vocabulary row indices."""
        bigram_probs = self.discounted.take(
            _lookup_indices(context_ids << 32 | token_ids, self.bigrams), axis=0
        )
        return bigram_probs + self.backoff.take(
            context_ids, axis=0
        ) * self.continuation.take(token_ids, axis=0)

    def log_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods under class 0 and class 1, and its token count."""
        tokens = _tokenise(texts)
        token_ids = _lookup_indices(tokens.values, self.tokens)
        log_probs = np.log(self.probabilities(np.roll(token_ids, 1), token_ids))
        return *np.add.reduceat(log_probs, tokens.offsets[:-1]).T, tokens.lengths


def count_bigrams(samples: DataFrame, groups: int) -> DataFrame:
    """Count the texts containing each ``context``, ``token`` pair per group, as ``n0``, ``n1``, ...

    ``samples`` has a ``text`` and a zero-based ``group``. Tasks pre-aggregate before the shuffle.
    """
    count_columns = [f"n{group}" for group in range(groups)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_text_size(batches, BATCH_BYTES):
            tokens = _tokenise(table["text"])
            columns = np.stack(
                [np.roll(tokens.values, 1), tokens.values, tokens.owners()]
            )
            columns = columns[:, np.lexsort(columns[:2])]
            *bigram_columns, text_indices = columns[:, run_offsets(*columns)[:-1]]
            offsets, text_groups = (
                run_offsets(*bigram_columns),
                table["group"].to_numpy()[text_indices],
            )
            counts = [
                Ragged(text_groups == group, offsets).sums() for group in range(groups)
            ]
            keys = [column[offsets[:-1]] for column in bigram_columns]
            yield pa.record_batch(
                [*keys, *counts], ["context", "token", *count_columns]
            )

    schema = ", ".join(
        f"{name} bigint" for name in ["context", "token", *count_columns]
    )
    partial_counts = samples.select("text", "group").mapInArrow(count_partition, schema)
    return partial_counts.groupBy("context", "token").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def fit_models(
    counts: DataFrame, smoothing: Smoothing = Smoothing()
) -> BigramModelPair:
    """Fit both models from a materialized table of ``context``, ``token``, ``n0`` and ``n1``."""
    tokens, token_stats = _build_token_table(counts)
    token_counts, context_counts, class_continuations, pooled_continuations = np.split(
        token_stats, [2, 4, 6], axis=1
    )
    is_discriminative = _rates_differ_significantly(
        token_counts, token_counts.sum(0), smoothing
    )
    is_discriminative[-1] = False
    class_continuations = (
        class_continuations
        * pooled_continuations.sum()
        / np.maximum(class_continuations.sum(0), 1)
    )
    weights = np.where(is_discriminative, class_continuations, pooled_continuations)
    discounted = np.maximum(weights - smoothing.discount, 0)
    pooled_probs = (pooled_continuations + 1) / (pooled_continuations + 1).sum()
    continuation = (discounted + ((weights - discounted).sum(0) + 1) * pooled_probs) / (
        weights.sum(0) + 1
    )

    bigrams = _collect_frequent(counts, smoothing.min_count)
    context_ids = _lookup_indices(bigrams[:, 0], tokens)
    token_ids = _lookup_indices(bigrams[:, 1], tokens)
    in_vocab = np.maximum(context_ids, token_ids) < len(tokens)
    context_ids = context_ids[in_vocab]
    token_ids = token_ids[in_vocab]
    bigram_counts = bigrams[in_vocab, 2:]
    pooled_counts = bigram_counts.sum(1, keepdims=True)
    context_totals = context_counts.sum(1, keepdims=True)
    use_class_counts = is_discriminative[token_ids] | _rates_differ_significantly(
        bigram_counts, context_counts[context_ids], smoothing
    )
    scaled_counts = (
        bigram_counts
        * context_totals[context_ids]
        / np.maximum(context_counts[context_ids], 1)
    )
    weights = np.where(use_class_counts, scaled_counts, pooled_counts)
    discounted = np.maximum(weights - smoothing.discount, 0)
    # A context's backoff mass includes its discounts and the full counts of its pruned bigrams.
    total_mass = np.ones(token_counts.shape) + context_totals
    backoff_mass = np.ones(token_counts.shape) + context_totals
    np.add.at(total_mass, context_ids, weights - pooled_counts)
    np.add.at(backoff_mass, context_ids, weights - pooled_counts - discounted)
    bigram_probs = np.vstack([discounted / total_mass[context_ids], [0, 0]])
    return BigramModelPair(
        tokens,
        continuation,
        backoff_mass / total_mass,
        context_ids << 32 | token_ids,
        bigram_probs,
    )


def _tokenise(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Hash each text's stems and suffixes, then append an end token that also starts the next."""
    pieces = Words.of(Ragged.of_bytes(texts), _SEPARATORS).pieces
    words = pc.utf8_lower(pieces.distinct.cast(pa.large_string()))
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS)
    suffixes = pc.utf8_slice_codeunits(words, _STEM_LETTERS)
    hashes = np.stack(
        [_hash_strings(stems, seed=1), _hash_strings(suffixes, seed=2)], axis=1
    )
    is_nonempty = np.stack(
        [pc.binary_length(part).to_numpy() > 0 for part in (stems, suffixes)], axis=1
    )
    tokens = Ragged.of_lengths(hashes[is_nonempty], is_nonempty.sum(axis=1)).spell(
        pieces.picks
    )
    terminated = np.insert(tokens.values, tokens.offsets[1:], _TEXT_END)
    return Ragged.of_lengths(terminated, tokens.lengths + 1)


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    digests = b"".join([xxhash.xxh3_64_digest(value, seed) for value in distinct])
    return np.frombuffer(digests, "<i8")[encoded.indices.to_numpy()]


def _lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or ``len(table)`` if it is missing."""
    return (
        pc.index_in(values, pa.array(table))
        .fill_null(len(table))
        .to_numpy()
        .astype(np.int64)
    )


def _build_token_table(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent tokens and their counts, with a final row totalling all other tokens.

    Each row holds the per-class token counts, context counts and continuation counts (distinct
    preceding contexts), followed by the continuation count across both classes.
    """
    continuation_exprs = (
        "int(n0 > 0) AS contexts0",
        "int(n1 > 0) AS contexts1",
        "1 AS contexts",
    )
    token_counts = counts.selectExpr(
        "token", "n0", "n1", "0 AS m0", "0 AS m1", *continuation_exprs
    )
    combined = token_counts.union(
        counts.selectExpr("context", "0", "0", "n0", "n1", "0", "0", "0")
    )
    sums = [F.sum(name).alias(name) for name in combined.columns[1:]]
    by_token = materialize(combined.groupBy("token").agg(*sums))
    totals = [total or 0 for total in by_token.agg(*sums).first()]
    frequent = _collect_frequent(by_token, 2)
    return frequent[:, 0].copy(), np.vstack(
        [frequent[:, 1:], totals - frequent[:, 1:].sum(0)]
    )


def _collect_frequent(counts: DataFrame, min_count: int) -> np.ndarray:
    total_count = col("n0") + col("n1")
    frequent = counts.where(total_count >= min_count).orderBy(
        total_count.desc(), *counts.columns
    )
    return np.stack(
        [column.to_numpy() for column in frequent.toArrow().columns], axis=1
    )


def _rates_differ_significantly(
    counts: np.ndarray, trials: np.ndarray, smoothing: Smoothing
) -> np.ndarray:
    """Check whether the class rates (``counts / trials``) meet the ratio and G-test thresholds."""
    trials = np.maximum(trials, 1)
    expected = counts.sum(-1, keepdims=True) * trials / trials.sum(-1, keepdims=True)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-12))
    ).sum(-1)
    rates = counts / trials
    meets_min_ratio = rates.max(-1) >= smoothing.min_ratio * rates.min(-1)
    return (meets_min_ratio & (g_statistic >= smoothing.min_evidence))[:, None]
