"""Exact substring deduplication, with a count-min sketch as a prefilter.

1. Each block of the corpus counts its windows in a local sketch. The sketches are merged per strip
   (a contiguous range of counters), and each block receives a bitmap of which of its counters have
   saturated at two.
2. A window whose counters are all saturated is a duplicate candidate. The sketch never
   underestimates, so there are no false negatives. Only candidates are grouped, by 128-bit
   fingerprint, and those that occur once are discarded as false positives.
3. Each block removes the words covered by its remaining candidates.

Sketch width scales with corpus size, so the false positive rate stays constant, and the full sketch
is never materialized in one place. A block emits each counter or fingerprint once, regardless of
how often it occurs, so very common passages do not cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sluice.llm.arrays import Ragged, group_indices_by_key, run_offsets
from sluice.llm.blocks import BLOCK_BYTES, Blocks, apply_per_shard
from sluice.llm.frames import restore, set_aside
from sluice.llm.words import Words, combine, window_hashes, window_starts

# Bytes of input text per sketch strip or fingerprint shard.
_SHARD_BYTES = 12 << 20


@dataclass(frozen=True)
class CountMinSketch:
    """Dimensions of a sketch whose counters saturate at two and are indexed in row-major order."""

    depth: int
    width: int
    strips: int

    @property
    def strip_size(self) -> int:
        return -(-self.depth * self.width // self.strips)

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's counter index in each row of the sketch."""
        rows = [
            combine(hashes, row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.stack(rows).view(np.int64)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that is repeated in the corpus.

    Words are split on ASCII whitespace. All occurrences are removed, including repeats within one
    document, and each word is removed with its trailing whitespace. Adds ``n_words`` (counted
    before removal) and ``n_removed``. The sketch has ``depth`` rows, each with
    ``counters_per_byte`` counters per corpus byte. Its size affects how many windows are grouped,
    but never the result.

    All rows are returned. Texts that are null, empty or shorter than a window are unchanged.
    Duplicate rows are treated like any other repeat, and IDs are ignored. Other columns pass
    through unless they share a name with an added column.
    """
    if min(window, depth) < 1 or not 0 < depth * counters_per_byte <= 32:
        raise ValueError(
            "window and depth must be positive, with at most 32 counters a byte"
        )
    blocks = Blocks.store(set_aside(docs, "text"), block_bytes)
    width = int(blocks.text_bytes * counters_per_byte) + 1
    sketch = CountMinSketch(depth, width, blocks.shards(_SHARD_BYTES))

    sketches = blocks.map(
        partial(_sketch_block, sketch, window),
        "shard bigint, block bigint, counters binary",
    )
    estimates = apply_per_shard(
        sketches,
        partial(_merge_strip, sketch),
        "block bigint, strip bigint, n int, full binary",
    )
    candidates = blocks.meet(
        estimates,
        partial(_find_candidate_windows, sketch, window),
        "shard bigint, block bigint, fingerprints binary, places binary, suspects binary",
    )
    verdicts = apply_per_shard(
        candidates, _find_unique_windows, "block bigint, suspects binary, lone binary"
    )
    counts_schema = StructType.fromDDL("n_words bigint, n_removed bigint")
    deduplicated = blocks.meet(
        verdicts,
        partial(_remove_repeated_windows, window),
        StructType([*blocks.schema, *counts_schema]),
    )
    return restore(deduplicated, docs, *counts_schema.names)


def _sketch_block(
    sketch: CountMinSketch, window: int, block: int, docs: pa.Table
) -> Iterator[dict]:
    """Build a block's local sketch and yield the non-zero counters of each strip."""
    words = Words.of(Ragged.of_bytes(docs["text"]))
    hashes = window_hashes(words.hashes()[0], window)[
        window_starts(words.offsets, window).values
    ]
    counter_indices, counts = np.unique(sketch.counters(hashes), return_counts=True)
    strips, positions = np.divmod(counter_indices, sketch.strip_size)
    entries = 2 * positions + (counts > 1)
    for start, end in pairwise(run_offsets(strips)):
        yield {
            "shard": strips[start],
            "block": block,
            "counters": _delta_compress(entries[start:end]),
        }


def _merge_strip(sketch: CountMinSketch, parts: pa.Table) -> Iterator[dict]:
    """Merge one strip across all sketches and yield a bitmap of each block's saturated counters."""
    merged = np.zeros(sketch.strip_size, np.uint8)
    entries_by_block = [
        _delta_decompress(part) for part in parts["counters"].to_pylist()
    ]
    for entries in entries_by_block:
        merged[entries >> 1] = np.minimum(merged[entries >> 1] + (entries & 1) + 1, 2)
    strip = parts["shard"][0].as_py()
    for block, entries in zip(parts["block"].to_pylist(), entries_by_block):
        saturated_bitmap = np.packbits(merged[entries >> 1] == 2).tobytes()
        yield {
            "block": block,
            "strip": strip,
            "n": len(entries),
            "full": saturated_bitmap,
        }


def _find_candidate_windows(
    sketch: CountMinSketch, window: int, block: int, docs: pa.Table, estimates: pa.Table
) -> Iterator[dict]:
    """Yield the distinct fingerprints of candidate duplicate windows, partitioned by shard.

    ``places`` holds the 1-based index of each window's first word, or 0 if the fingerprint repeats
    within the block. The block's full candidate list is attached to its first output row only.
    """
    if not estimates.num_rows:
        return
    is_saturated = np.concatenate(
        [
            np.unpackbits(np.frombuffer(row["full"], np.uint8), count=row["n"])
            for row in estimates.sort_by("strip").to_pylist()
        ]
    )
    words = Words.of(Ragged.of_bytes(docs["text"]))
    high, low = (window_hashes(half, window) for half in words.hashes())
    starts = window_starts(words.offsets, window).values
    _, inverse_indices = np.unique(sketch.counters(high[starts]), return_inverse=True)
    starts = starts[
        is_saturated[inverse_indices].reshape(sketch.depth, -1).min(axis=0) > 0
    ]

    fingerprints = np.stack([high[starts], low[starts]], axis=1)
    first_indices, is_unique = _group_fingerprints(fingerprints)
    fingerprints = fingerprints[first_indices]
    positions = np.where(is_unique, starts[first_indices] + 1, 0)
    candidate_starts = _delta_compress(starts)
    for shard, indices in group_indices_by_key(fingerprints[:, 1] % sketch.strips):
        indices = indices[np.argsort(positions[indices])]
        row = {
            "fingerprints": fingerprints[indices].tobytes(),
            "places": _delta_compress(positions[indices]),
        }
        yield {"shard": shard, "block": block, "suspects": candidate_starts, **row}
        candidate_starts = None


def _find_unique_windows(parts: pa.Table) -> Iterator[dict]:
    """Group a shard's fingerprints and yield, per block, the positions of those that occur once."""
    fingerprints = Ragged.of_bytes(parts["fingerprints"]).values.view(np.uint64)
    first_indices, is_unique = _group_fingerprints(fingerprints.reshape(-1, 2))
    positions = Ragged.of_rows(
        [_delta_decompress(part) for part in parts["places"].to_pylist()], np.uint32
    )
    in_single_block = np.zeros(len(positions.values), bool)
    in_single_block[first_indices[is_unique]] = True
    false_positives = positions.where(in_single_block & (positions.values > 0))
    for row, unique_positions in zip(
        parts.select(["block", "suspects"]).to_pylist(), false_positives
    ):
        if len(unique_positions) or row["suspects"]:
            yield {**row, "lone": _delta_compress(unique_positions - 1)}


def _remove_repeated_windows(
    window: int, block: int, docs: pa.Table, verdicts: pa.Table
) -> pa.Table:
    texts = Ragged.of_bytes(docs["text"])
    words = Words.of(texts)
    is_repeat_start = np.zeros(len(words.starts), bool)
    for column, is_repeat in (("suspects", True), ("lone", False)):
        for positions in verdicts[column].drop_null().to_pylist():
            is_repeat_start[_delta_decompress(positions)] = is_repeat
    word_indices = np.arange(len(is_repeat_start))
    is_removed = (
        np.maximum.accumulate(np.where(is_repeat_start, word_indices + window, 0))
        > word_indices
    )

    # A word's span extends to the next word or document. Leading whitespace is always preserved.
    bounds = np.insert(words.starts, words.offsets, texts.offsets)
    keep_mask = np.insert(~is_removed, words.offsets[:-1], True)
    retained_lengths = Ragged(
        np.diff(bounds) * keep_mask, words.offsets + np.arange(len(texts) + 1)
    )
    retained_texts = Ragged.of_lengths(
        texts.values[np.repeat(keep_mask, np.diff(bounds))], retained_lengths.sums()
    )
    text = pc.if_else(
        docs["text"].is_valid(),
        retained_texts.to_binary().view(pa.large_string()),
        None,
    )
    return (
        docs.set_column(docs.column_names.index("text"), "text", text)
        .append_column("n_words", pa.array(np.diff(words.offsets)))
        .append_column("n_removed", pa.array(Ragged(is_removed, words.offsets).sums()))
    )


def _group_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct fingerprint's first row index and whether it occurs exactly once."""
    order = np.lexsort(fingerprints.T)
    offsets = run_offsets(*fingerprints[order].T)
    return order[offsets[:-1]], np.diff(offsets) == 1


def _delta_compress(sorted_values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending 32-bit integers, byte-shuffled for a better ratio."""
    deltas = np.diff(sorted_values, prepend=0).astype("<u4")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _delta_decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.uint32)
