"""A signature tree for running a similarity self-join on the sets within one task.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. These give
an upper bound on the overlap between sets under two nodes, so a node pair whose bound is too low
is pruned along with all its descendant pairs. Pairs whose sets are already connected are also
pruned, which avoids all-pairs comparisons within large clusters of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from sluice.llm.arrays import Ragged

FANOUT = 4

# Maximum bitmap width, as a multiple of the mean set size.
_BITS_PER_TOKEN = 32

# Batch size limits for evaluating node pairs: the number of pairs and of 64-bit bitmap words.
_STEP_PAIRS = 2048
_STEP_WORDS = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Nodes:
    """One level of the tree.

    Only tokens that occur in at least two sets are assigned a bit. ``shared`` is the maximum
    number of such tokens in one set, and ``hidden`` is the maximum number in one set that collide
    with a bit already set by another of its tokens.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Nodes":
        starts = np.arange(0, len(self), FANOUT)
        return Nodes(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            *(
                np.maximum.reduceat(values, starts)
                for values in (self.largest, self.shared, self.hidden)
            ),
        )

    def common_bits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            1, dtype=np.int64
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return whether each node pair's size and overlap bounds can meet the threshold."""
        max_overlap = np.minimum(
            self.common_bits(a, b) + np.minimum(self.hidden[a], self.hidden[b]),
            np.minimum(self.shared[a], self.shared[b]),
        )
        smaller_size = np.minimum(self.largest[a], self.largest[b])
        larger_size = np.maximum(self.smallest[a], self.smallest[b])
        min_union = self.smallest[a] + self.smallest[b] - max_overlap
        return _meets_threshold(
            smaller_size, larger_size, threshold
        ) & _meets_threshold(max_overlap, min_union, threshold)


class SignatureTree:
    """A signature tree over sorted, non-empty sets."""

    def __init__(self, sets: Ragged):
        _, tokens, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = counts[tokens] > 1
        shared_tokens = Ragged(tokens, sets.offsets).where(is_shared)
        bitmaps = _build_bitmaps(
            shared_tokens, counts, _BITS_PER_TOKEN * len(tokens) // len(sets)
        )
        collisions = shared_tokens.lengths - np.bitwise_count(bitmaps).sum(
            1, dtype=np.int64
        )
        self._has_bit_per_token = np.count_nonzero(counts > 1) <= 64 * bitmaps.shape[1]

        # Similar sets usually have the same minimum shared token, so sorting by it groups them.
        min_tokens = np.minimum.reduceat(
            np.where(is_shared, tokens, len(counts)), sets.offsets[:-1]
        )
        self._sets = sets
        self._order = np.lexsort((sets.lengths, min_tokens))
        leaves = (
            bitmaps,
            sets.lengths,
            sets.lengths,
            shared_tokens.lengths,
            collisions,
        )
        self._levels = [Nodes(*(values[self._order] for values in leaves))]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())
        self.comparisons = 0

    def connect(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Merge the labels of all sets whose Jaccard similarity meets the threshold.

        Sets with equal labels are treated as connected. Each component takes its minimum label.
        """
        labels = labels[self._order]
        for a, b in self._open_leaves(labels, threshold):
            self._compare(labels, a, b, threshold)
        return labels[np.argsort(self._order)]

    def links(self, labels: np.ndarray, threshold: Fraction) -> Iterator[Pairs]:
        """Yield batches of unique set pairs that have different labels and meet the threshold."""
        leaves = self._levels[0]
        for a, b in self._open_leaves(labels[self._order], threshold):
            if self._has_bit_per_token:
                overlap = leaves.common_bits(a, b)
            else:
                overlap = np.fromiter(map(self._overlap, a, b), np.int64)
            is_match = _meets_threshold(
                overlap, leaves.largest[a] + leaves.largest[b] - overlap, threshold
            )
            yield self._order[a[is_match]], self._order[b[is_match]]

    def _open_leaves(self, labels: np.ndarray, threshold: Fraction) -> Iterator[Pairs]:
        """Yield leaf pairs that pass all bounds. Labels merged mid-iteration prune later pairs."""
        root = np.zeros(1, np.int64)
        batch_size = min(
            _STEP_PAIRS, _STEP_WORDS // self._levels[0].bitmaps.shape[1] + 1
        )
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, a, b = stack.pop()
            if len(a) > batch_size:
                stack.append((height, a[batch_size:], b[batch_size:]))
            a, b = _filter_unconnected_pairs(
                labels, FANOUT**height, a[:batch_size], b[:batch_size]
            )
            is_candidate = self._levels[height].may_link(a, b, threshold)
            if height == 0:
                yield a[is_candidate], b[is_candidate]
            elif is_candidate.any():
                n_child_nodes = len(self._levels[height - 1])
                stack.append(
                    (
                        height - 1,
                        *_child_pairs(a[is_candidate], b[is_candidate], n_child_nodes),
                    )
                )
        return labels[np.argsort(self._order)]

    def _compare(
        self, labels: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> None:
        sizes = self._levels[0].largest
        for leaf_a, leaf_b in zip(a.tolist(), b.tolist()):
            if labels[leaf_a] != labels[leaf_b]:
                overlap = self._overlap(leaf_a, leaf_b)
                if _meets_threshold(
                    overlap, sizes[leaf_a] + sizes[leaf_b] - overlap, threshold
                ):
                    min_label, max_label = sorted((labels[leaf_a], labels[leaf_b]))
                    labels[labels == max_label] = min_label

    def _overlap(self, leaf_a: int, leaf_b: int) -> int:
        self.comparisons += 1
        left = self._sets[self._order[leaf_a]]
        right = self._sets[self._order[leaf_b]]
        return len(np.intersect1d(left, right, assume_unique=True))


def _meets_threshold(
    count: np.ndarray | int, total: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return count * threshold.denominator >= total * threshold.numerator


def _build_bitmaps(
    shared_tokens: Ragged, counts: np.ndarray, max_bits: int
) -> np.ndarray:
    """Build one row of 64-bit words per set, assigning the most frequent tokens distinct bits."""
    n_words = min(np.count_nonzero(counts > 1), max_bits) // 64 + 1
    token_to_bit = np.empty(len(counts), np.int64)
    token_to_bit[np.argsort(-counts)] = np.arange(len(counts)) % (64 * n_words)
    bits = token_to_bit[shared_tokens.values]
    bitmaps = np.zeros(len(shared_tokens) * n_words, np.int64)
    np.bitwise_or.at(
        bitmaps, shared_tokens.owners() * n_words + (bits >> 6), 1 << (bits & 63)
    )
    return bitmaps.view(np.uint64).reshape(-1, n_words)


def _filter_unconnected_pairs(
    labels: np.ndarray, leaves_per_node: int, a: np.ndarray, b: np.ndarray
) -> Pairs:
    """Return the node pairs whose leaves have more than one distinct label."""
    starts = np.arange(0, len(labels), leaves_per_node)
    min_labels = np.minimum.reduceat(labels, starts)
    max_labels = np.maximum.reduceat(labels, starts)
    is_unconnected = np.minimum(min_labels[a], min_labels[b]) != np.maximum(
        max_labels[a], max_labels[b]
    )
    return a[is_unconnected], b[is_unconnected]


def _child_pairs(a: np.ndarray, b: np.ndarray, n_child_nodes: int) -> Pairs:
    offsets_a, offsets_b = np.divmod(np.arange(FANOUT**2), FANOUT)
    a = a[:, None] * FANOUT + offsets_a
    b = b[:, None] * FANOUT + offsets_b
    is_valid = (a <= b) & (b < n_child_nodes)
    return a[is_valid], b[is_valid]
