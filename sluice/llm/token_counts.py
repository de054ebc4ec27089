"""Count BPE tokens with vectorized merges.

Each task stores a batch's distinct pre-tokens in one ragged array. Every iteration merges the
lowest-ranked pair of each pre-token simultaneously. A pre-token with no mergeable pair is removed
from the array, and its remaining symbols give its token count. No token ids are output and no
shuffle is needed.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from tokenizers import normalizers

from sluice.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    split_text_batch,
    select_non_overlapping,
)
from sluice.llm.frames import restore, set_aside, text_or_empty, valid_text
from sluice.llm.pretokens import (
    NO_MERGE,
    PairRanks,
    PreTokenizer,
    bytes_to_unicode,
    tokenizers_splitter,
)
from sluice.llm.words import Words

BATCH_BYTES = 8 << 20

# The supported normalizer and pre-tokenizer configs, exactly as they appear in tokenizer files.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class WordBpe:
    """A BPE tokenizer that lowercases text, drops whitespace and uses an end-of-word suffix."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: PairRanks
    merged_ids: np.ndarray
    specials: list[str]

    @classmethod
    def load(cls, path: str) -> "WordBpe":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for unsupported tokenizers."""
        config = json.loads(Path(path).read_bytes())
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        model = config["model"]
        alphabet = bytes_to_unicode()
        vocab, merges = model["vocab"], model["merges"]
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            np.array(
                [vocab[char + model["end_of_word_suffix"]] for char in alphabet],
                np.int32,
            ),
            PairRanks.of(
                {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
            ),
            np.array([vocab[a + b] for a, b in merges], np.int32),
            sorted(
                (token["content"] for token in config["added_tokens"]),
                key=len,
                reverse=True,
            ),
        )

    def count(self, texts: pa.Array, splitter: PreTokenizer) -> np.ndarray:
        """Return the number of tokens in each text."""
        # No tokenization step crosses whitespace, so process each distinct segment only once.
        segments = Words.of(Ragged.of_bytes(texts)).pieces
        plain, n_specials = segments.distinct, 0
        if self.specials:
            pattern = "|".join(map(re.escape, self.specials))
            n_specials = pc.count_substring_regex(plain, pattern).to_numpy()
            plain = (
                pc.replace_substring_regex(plain, pattern, " ")
                if n_specials.any()
                else plain
            )
        words = splitter.word_level(_normalise(plain))
        token_counts = self._surviving_symbols(Ragged.of_bytes(words.distinct))
        return segments.look_up(words.look_up(token_counts).sums() + n_specials).sums()

    def _surviving_symbols(self, words: Ragged) -> np.ndarray:
        lengths = words.lengths
        ends = words.offsets[1:] - 1
        symbols = self.inner_ids[words.values]
        symbols[ends] = self.final_ids[words.values[ends]]
        # An end-of-word symbol never starts a pair, so merges cannot cross word boundaries.
        ranks = self.pairs.get(symbols, np.roll(symbols, -1))
        token_counts = lengths.copy()
        active = np.arange(len(words))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            positions = select_non_overlapping(positions, positions + 1)
            symbols[positions] = self.merged_ids[ranks[positions]]
            keep_mask[positions + 1], ranks[positions] = False, -1
            lengths = (lengths - np.diff(positions.searchsorted(offsets)))[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            token_counts[active] = lengths

            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = self.pairs.get(
                symbols[merged], symbols.take(merged + 1, mode="wrap")
            )
            ranks[merged - 1] = self.pairs.get(symbols[merged - 1], symbols[merged])
        return token_counts


def count_tokens(docs: DataFrame, tokenizer: WordBpe, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for the full ``text``.

    Counts match the ``tokenizers`` library without added special tokens; a special token that
    appears in the text counts as one. Null or empty text has 0 tokens. Rows are counted
    independently, including duplicates. Other columns are preserved unless they share a name with
    an output column.
    """
    splitter = tokenizers_splitter()

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in split_text_batch(batch, BATCH_BYTES):
                yield pa.array(tokenizer.count(texts, splitter))

    counts_df = (
        set_aside(docs, "text")
        .withColumn("n_bytes", octet_length(text_or_empty()).cast("bigint"))
        .withColumn("n_tokens", count_tokens_udf(valid_text()))
        .withColumn("over_limit", col("n_tokens") > limit)
    )
    return restore(counts_df, docs, "n_bytes", "n_tokens", "over_limit")


def _normalise(strings: pa.Array) -> Ragged:
    """Apply NFC and lowercasing using the ``tokenizers`` library's Unicode tables.

    The strings must not contain newlines.
    """
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    strings = strings.cast(pa.large_string())
    is_non_ascii = pc.invert(pc.string_is_ascii(strings))
    non_ascii = strings.filter(is_non_ascii).to_numpy(zero_copy_only=False)
    lowered = []
    for start in range(0, len(non_ascii), 1000):
        lowered += normalizer.normalize_str(
            "\n".join(non_ascii[start : start + 1000])
        ).split("\n")
    replacements = pa.array(lowered, strings.type)
    return Ragged.of_bytes(
        pc.replace_with_mask(pc.ascii_lower(strings), is_non_ascii, replacements)
    )


def _is_supported(config: dict) -> bool:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or not model.get("end_of_word_suffix")
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        return False
    # Merging all occurrences of a pair at once is only correct if no merge enables an earlier one.
    ranks = {left + right: rank for rank, (left, right) in enumerate(model["merges"])}
    return all(
        ranks.get(part, -1) < rank
        for rank, pair in enumerate(model["merges"])
        for part in pair
    )
