"""Word splitting and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import xxhash

from sluice.llm.arrays import Pieces, Ragged, concat_ranges

WHITE_SPACE = string.whitespace.encode()

# Odd multipliers with well-distributed bits, taken from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The separator-delimited words in a batch, with their byte offsets and lengths."""

    pieces: Pieces
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, separators: bytes = WHITE_SPACE) -> "Words":
        data = texts.values.tobytes()
        table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.translate(table), bool)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        lengths = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts
        word_bytes = np.frombuffer(data.translate(None, separators), np.uint8)
        words = Ragged.of_lengths(word_bytes, lengths)
        return cls(
            Pieces.of(words, starts.searchsorted(texts.offsets)), starts, lengths
        )

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self.pieces.picks.offsets

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes for each word."""
        distinct = self.pieces.distinct.to_numpy(zero_copy_only=False)
        halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, distinct)), "<u8")
        return (
            self.pieces.look_up(halves[0::2]).values,
            self.pieces.look_up(halves[1::2]).values,
        )


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def window_starts(offsets: np.ndarray, width: int) -> Ragged:
    """Return the start index of every sliding window of ``width`` words in each text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return Ragged.of_lengths(concat_ranges(offsets[:-1], counts), counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit values into an order-dependent hash."""
    mixed = first * _GOLDEN_RATIO
    mixed += second
    for multiplier in _MIXERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed
