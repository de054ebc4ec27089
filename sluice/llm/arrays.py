"""NumPy and Arrow helpers for vectorised processing of text batches within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Assumed per-row overhead on top of the text, so that batches of empty texts are bounded too.
_ROW_BYTES = 64


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in one flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: list[np.ndarray], dtype: type) -> "Ragged":
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *rows]), [*map(len, rows)]
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build one row of bytes per string. Nulls become empty rows."""
        strings = combine_chunks(strings.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build one row per numeric list. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(lists.flatten().to_numpy(), lengths.to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], Ragged(mask, self.offsets).sums())

    def spell(self, indices: "Ragged") -> "Ragged":
        """For each row of ``indices``, gather and concatenate the rows it refers to."""
        lists = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices.values
        )
        return Ragged(
            lists.values.to_numpy(), lists.offsets.to_numpy()[indices.offsets]
        )

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces: ``picks`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    picks: Ragged

    @classmethod
    def of(cls, pieces: Ragged, text_offsets: np.ndarray) -> "Pieces":
        encoded = pieces.to_binary().dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), text_offsets))

    def look_up(self, piece_values: np.ndarray) -> Ragged:
        """Map each text's pieces to their entries in ``piece_values``."""
        return Ragged(piece_values.take(self.picks.values), self.picks.offsets)


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all columns, plus the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    return zip(keys[order[offsets[:-1]]].tolist(), Ragged(order, offsets))


def select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping pairs from sorted position pairs and return their starts."""
    overlaps = starts[1:] == ends[:-1]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    chain_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return starts[(indices - chain_start) & 1 == 0]


def split_text_batch(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``target_bytes``, keeping each text intact."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    boundaries = run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
    return (texts[start:end] for start, end in pairwise(boundaries.tolist()))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows with a ``text`` column, in order, into tables of about ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        row_overhead = (batch.nbytes - batch["text"].nbytes) // max(len(batch), 1)
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + max(row_overhead, _ROW_BYTES))
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)
