"""Split texts into pre-tokens, the units within which BPE merges are applied.

The standard split patterns depend only on whether a character is a letter, a number, whitespace or
something else. All boundaries in a batch can therefore be found at once by comparing adjacent
character classes, which is many times faster than regex matching and gives the same pre-tokens.
"""

import os
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, count, pairwise

import numpy as np
import tiktoken
from tokenizers import Regex, normalizers

from sluice.llm.arrays import Pieces, Ragged

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that the split patterns keep attached to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Byte length of a UTF-8 character, indexed by the high nibble of its lead byte.
_UTF8_WIDTHS = np.array([1] * 12 + [2, 2, 3, 4], np.uint8)

NO_MERGE = np.iinfo(np.int32).max


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bytes_to_unicode() -> list[str]:
    """Map each byte to a vocabulary character: itself if visible, else the next free code point."""
    free_code_points = count(256)
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else chr(next(free_code_points))
        for char in chars
    ]


@dataclass(frozen=True)
class PairRanks:
    """A lookup table of BPE merge ranks, keyed by token id pair."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[tuple[int, int], int]) -> "PairRanks":
        entries = sorted(
            (left << 32 | right, rank) for (left, right), rank in ranks.items()
        )
        keys, values = zip(*entries, (np.iinfo(np.int64).max, NO_MERGE))
        return cls(np.array(keys, np.int64), np.array(values, np.int32))

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if it cannot be merged."""
        keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self.keys.searchsorted(keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], NO_MERGE)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits UTF-8 texts into pre-tokens by the character class of each code point."""

    classes: np.ndarray

    def byte_level(self, texts: Ragged, special_tokens: Sequence[str] = ()) -> Pieces:
        r"""Split into contractions and `` ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`` matches.

        Each special token is its own pre-token, and the text on either side is split separately.
        """
        data = texts.values
        classes = self._classify(texts.values)
        special_spans = _find_occurrences(texts, special_tokens)
        hard_boundaries = _marks(len(data), texts.offsets, *special_spans)
        is_start = _find_class_boundaries(classes, hard_boundaries)
        is_space = classes == SPACE
        # Split off the last whitespace character before a word; a plain space joins that word.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
        is_prefix_space = is_last_space & (data[:-1] == ord(" "))
        is_start[1:-1] &= ~is_prefix_space
        is_start[:-2] |= is_prefix_space
        whitespace_offsets = np.flatnonzero(is_last_space ^ is_prefix_space)
        for _ in range(2):
            whitespace_offsets -= _is_continuation_byte(data[whitespace_offsets])
        is_start[whitespace_offsets] = True
        _split_after_contractions(data, is_start, hard_boundaries)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        offsets = np.flatnonzero(is_start)
        return Pieces.of(Ragged(data, offsets), offsets.searchsorted(texts.offsets))

    def word_level(self, texts: Ragged) -> Pieces:
        r"""Split into contractions and ``\p{L}+|\p{N}|[^\s\p{L}\p{N}]+`` matches."""
        data = texts.values
        classes = self._classify(texts.values)
        hard_boundaries = _marks(len(data), texts.offsets)
        is_start = _find_class_boundaries(classes, hard_boundaries)
        is_start[:-1] |= (classes == NUMBER) & ~_is_continuation_byte(data)
        _split_after_contractions(data, is_start, hard_boundaries)
        offsets = np.flatnonzero(is_start)
        is_word = classes[offsets[:-1]] != SPACE
        words = Ragged.of_lengths(data[classes != SPACE], np.diff(offsets)[is_word])
        return Pieces.of(words, offsets[:-1][is_word].searchsorted(texts.offsets))

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        padded = np.append(data, np.zeros(3, np.uint8))
        classes = np.frombuffer(
            bytearray(padded).translate(self.classes[:256]), np.uint8
        )
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = _UTF8_WIDTHS.take(data.take(lead_offsets) >> 4)
        for width in (2, 3, 4):
            positions = lead_offsets[widths == width]
            code_points = (data.take(positions) & (0x7F >> width)).astype(np.int32)
            for offset in range(1, width):
                code_points = code_points << 6 | padded[offset:].take(positions) & 0x3F
            char_classes = self.classes.take(code_points, mode="clip")
            for offset in range(width):
                classes[offset:][positions] = char_classes
        return classes[: len(data)]


@cache
def tiktoken_splitter() -> PreTokenizer:
    """Return a pre-tokenizer that matches the tiktoken library's Unicode version."""
    ranks = {bytes([byte]): byte for byte in range(256)}

    def match_characters(pattern: str, characters: str) -> str:
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.decode(encoding.encode_ordinary(characters))

    return _build_pretokenizer(match_characters)


@cache
def tokenizers_splitter() -> PreTokenizer:
    """Return a pre-tokenizer that matches the tokenizers library's Unicode version."""

    def match_characters(pattern: str, characters: str) -> str:
        return normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )

    return _build_pretokenizer(match_characters)


def _build_pretokenizer(match_characters: Callable[[str, str], str]) -> PreTokenizer:
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        classes[[*map(ord, match_characters(pattern, characters))]] = char_class
    return PreTokenizer(classes)


def _find_occurrences(texts: Ragged, strings: Sequence[str]) -> list[list[int]]:
    """Return the byte span of each occurrence of the strings, preferring the longest match."""
    if not strings:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))).encode()
    )
    return [
        [*match.span()]
        for start, end in pairwise(texts.offsets.tolist())
        for match in pattern.finditer(texts.values.data, start, end)
    ]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _marks(size: int, *positions: Sequence[int]) -> np.ndarray:
    mask = np.zeros(size + 1, bool)
    mask[np.concatenate(positions)] = True
    return mask


def _find_class_boundaries(
    classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    is_start = hard_boundaries.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    return is_start


def _split_after_contractions(
    data: np.ndarray, is_start: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    """Update ``is_start`` to split after each contraction whose apostrophe starts a pre-token."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~hard_boundaries[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
