"""Byte-level BPE encoding by replaying merges over batches of text.

Instead of encoding texts one by one, a task collects the distinct pre-tokens of thousands of
documents and applies the vocabulary's merges to all of them at once, in rank order, as in training.
An inverted index from token pairs to positions locates each merge directly, and only the
neighbouring positions are reindexed. No shuffle is needed.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from sluice.llm.arrays import (
    Ragged,
    group_indices_by_key,
    lengths_to_offsets,
    run_offsets,
    split_text_batch,
    select_non_overlapping,
)
from sluice.llm.frames import restore, set_aside
from sluice.llm.memory import release_memory
from sluice.llm.pretokens import NO_MERGE, PairRanks, PreTokenizer, tiktoken_splitter

# Bytes of text per merge replay. Larger values mean fewer replays but more memory per task.
REPLAY_BYTES = 8 << 20

# Splitting, gathering ids and indexing use many times their input's memory, so they run in chunks.
_STEP_BYTES = 512 << 10
_STEP_POSITIONS = 1 << 18

_DELETED = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id. A token's id is also the rank of the merges that produce it."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: PairRanks

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank mapping, which must cover all 256 bytes."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        pairs = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(
                map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            PairRanks.of(pairs),
        )

    def decode(self, ids: Ragged) -> pa.Array:
        tokens = self.tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        token_bytes = Ragged.of_bytes(tokens)
        return (
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
            .to_binary()
            .cast(pa.binary())
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, matching tiktoken's ``encode_ordinary``.

    ``round_trip`` also adds ``decoded``, the bytes that those ids decode to, in the same pass.
    Null or empty text yields no ids. Rows are encoded independently, including duplicates. Other
    columns pass through unless an output column of the same name replaces them.
    """
    pre_tokenizer = tiktoken_splitter()
    output_columns = ["ids", "decoded"] if round_trip else ["ids"]

    def to_struct_array(ids: Ragged) -> pa.Array:
        decoded = (
            vocabulary.decode(ids) if round_trip else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids.to_lists(), decoded], ["ids", "decoded"])

    @arrow_udf("ids array<int>, decoded binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in split_text_batch(batch, REPLAY_BYTES):
                yield from map(
                    to_struct_array, _encode_batch(texts, vocabulary, pre_tokenizer)
                )
                release_memory()

    encoded_df = set_aside(docs, "text").withColumn("encoded", encode_texts("text"))
    return restore(encoded_df.select("*", "encoded.*"), docs, *output_columns)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``ids`` (empty if null). Unknown ids raise."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.of_lists(ids))

    return df.withColumn("decoded", decode_ids("ids"))


def _encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, pre_tokenizer: PreTokenizer
) -> Iterator[Ragged]:
    """Encode texts with one replay over their distinct pre-tokens, returning the ids in chunks."""
    chunks = [
        pre_tokenizer.byte_level(Ragged.of_bytes(batch))
        for batch in split_text_batch(texts, _STEP_BYTES)
    ]
    words = pa.concat_arrays([chunk.distinct for chunk in chunks]).dictionary_encode()
    offsets = lengths_to_offsets([len(chunk.distinct) for chunk in chunks])
    word_indices = [
        chunk.look_up(words.indices.to_numpy()[offset:])
        for chunk, offset in zip(chunks, offsets)
    ]
    del chunks
    release_memory()
    ids = MergeReplay(words.dictionary, vocabulary).run()
    return map(ids.spell, word_indices)


class MergeReplay:
    """BPE merge state: words as linked lists of symbols, plus an index of mergeable pairs."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        word_bytes = Ragged.of_bytes(words)
        self._offsets = word_bytes.offsets
        self._pairs = vocabulary.pairs
        # An extra, empty position acts as the sentinel for "no neighbour".
        sentinel = len(word_bytes.values)
        self._symbols = np.append(
            vocabulary.byte_ids[word_bytes.values], np.int32(_DELETED)
        )
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._offsets] = self._after[self._offsets - 1] = sentinel

        # A word in the vocabulary maps directly to its token, even if merges would not produce it.
        word_token_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_DELETED).to_numpy()
        )
        is_token = word_token_ids != _DELETED
        self._symbols[:-1][np.repeat(is_token, word_bytes.lengths)] = _DELETED
        self._symbols[self._offsets[:-1][is_token]] = word_token_ids[is_token]

        self._places: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        for start in range(0, sentinel, _STEP_POSITIONS):
            self._index(positions[start : start + _STEP_POSITIONS])

    def run(self) -> Ragged:
        """Apply all merges and return the token ids of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._places.pop(rank))
            # Drop stale entries: a merge may have consumed a symbol since its pair was indexed.
            positions = np.sort(positions[self._ranks_at(positions) == rank])
            if len(positions):
                self._merge(rank, positions[run_offsets(positions)[:-1]])
        symbols = self._symbols[:-1]
        return Ragged(symbols, self._offsets).where(symbols != _DELETED)

    def _ranks_at(self, positions: np.ndarray) -> np.ndarray:
        return self._pairs.get(
            self._symbols[positions], self._symbols[self._after[positions]]
        )

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._ranks_at(positions)
        can_merge = ranks != NO_MERGE
        positions = positions[can_merge]
        for rank, indices in group_indices_by_key(ranks[can_merge]):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._pending, rank)
            self._places[rank].append(positions[indices])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left_pos = select_non_overlapping(positions, self._after[positions])
        is_deferred = self._must_wait(rank, left_pos)
        if is_deferred.any():
            left_pos = left_pos[~is_deferred]
            self._index(positions)
        right_pos = self._after[left_pos]
        next_pos = self._after[right_pos]
        self._symbols[left_pos], self._symbols[right_pos] = rank, _DELETED
        self._after[left_pos], self._before[next_pos] = next_pos, left_pos
        self._index(np.concatenate([self._before[left_pos], left_pos]))

    def _must_wait(self, rank: int, left_pos: np.ndarray) -> np.ndarray:
        """Flag merges to defer because an earlier one in the word enables a lower-rank merge."""
        next_pos = self._after[self._after[left_pos]]
        prev_symbols = self._symbols[self._before[left_pos]]
        prev_symbols[1:][next_pos[:-1] == left_pos[1:]] = rank
        enables_lower_rank = self._pairs.get(prev_symbols, rank) < rank
        enables_lower_rank |= self._pairs.get(rank, self._symbols[next_pos]) < rank
        if not enables_lower_rank.any():
            return enables_lower_rank
        word_ids = self._offsets.searchsorted(left_pos, side="right")
        return (
            np.append(0, np.maximum.accumulate(word_ids * enables_lower_rank)[:-1])
            == word_ids
        )
