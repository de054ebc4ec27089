"""Shingle sets and candidate generation for an exact set-similarity join.

Each set is hash-partitioned into more parts than two similar sets can differ in, so similar sets
always have identical parts. Given a global ordering of parts, they also share one of their first
few (prefix filtering). Any ordering gives exact results. This one prefers large parts that contain
a rare shingle, which unrelated texts seldom share even when they have a lot of common boilerplate.

The set with the smallest hash among those sharing such a part is their leader, and sets with the
same leader form a neighbourhood. A set that shares no such part has no neighbourhood and is never
shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sluice.llm.arrays import (
    Ragged,
    group_indices_by_key,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from sluice.llm.blocks import Blocks, apply_per_shard
from sluice.llm.frames import materialize_and_free_shuffles
from sluice.llm.words import Words, combine, lower_ascii, window_hashes, window_starts

# Counters for estimating shingle frequency: 2 MB per task, regardless of corpus size.
_COUNTER_BITS = 21
_COUNTER_STRIPS = 256

# More parts give fewer boilerplate-only keys; fewer parts make each key more selective.
_PARTS_PER_DIFFERENCE = 2

# Bytes of input text per key-grouping task at a similarity threshold of zero.
_SHARD_BYTES = 6 << 20

_SET_SCHEMA = """block bigint, place int, n_shingles bigint, set_id binary, shingles binary,
    leaders array<bigint>"""


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = Words.of(lower_ascii(Ragged.of_bytes(texts)))
    # Zero-pad non-empty texts shorter than the shingle width so they produce one shingle.
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(words.hashes()[0], np.repeat(words.offsets[1:], padding), 0)
    starts = window_starts(lengths_to_offsets(word_counts + padding), width)
    shingles = Ragged(window_hashes(hashes, width)[starts.values], starts.offsets)
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


@dataclass(frozen=True)
class PartitionFilter:
    """Generates candidate keys such that any two similar sets share at least one."""

    width: int
    threshold: Fraction
    frequency: np.ndarray

    def keys(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate keys and the index of the set that each belongs to.

        Sets in a size class are partitioned the same way, and a pair is matched in the class of
        the smaller set. A shingle present in only one set changes its part's key, whichever set
        contains it. In the class below its own, a set therefore allows for the maximum number of
        differences of the largest set in that class.
        """
        sizes, bounds = sets.lengths, self._class_bounds()
        min_match_sizes = _ceil_multiply(sizes, self.threshold)
        class_bound, lower_class_bound = (
            bounds[bounds.searchsorted(n, "right")] for n in (sizes, min_match_sizes)
        )
        size_classes = (
            (sizes > 0, class_bound, self._most_differences(sizes)),
            (
                lower_class_bound != class_bound,
                lower_class_bound,
                self._most_differences(lower_class_bound - 1),
            ),
        )
        keys, set_indices = [], []
        for mask, bound, max_differences in size_classes:
            selected_sets = Ragged.of_lengths(
                sets.values[np.repeat(mask, sizes)], sizes[mask]
            )
            parts = self._ordered_parts(selected_sets, bound[mask])
            keys.append(
                parts.values[
                    concat_ranges(parts.offsets[:-1], max_differences[mask] + 1)
                ]
            )
            set_indices.append(
                np.repeat(np.flatnonzero(mask), max_differences[mask] + 1)
            )
        return np.concatenate(keys), np.concatenate(set_indices)

    def _ordered_parts(self, sets: Ragged, bounds: np.ndarray) -> Ragged:
        """Return one key per part of each set, sorted by the rank stored in the top byte."""
        part_counts = _PARTS_PER_DIFFERENCE * self._most_differences(bounds) + 1
        offsets = lengths_to_offsets(part_counts)
        part_ids = (sets.values >> 33).view(np.int64) * np.repeat(
            part_counts, sets.lengths
        ) >> 31
        part_ids += np.repeat(offsets[:-1], sets.lengths)
        runs = run_offsets(part_ids)
        nonempty_parts = part_ids[runs[:-1]]
        run_starts = runs[:-1]

        keys = concat_ranges(bounds << 32, part_counts).view(np.uint64)
        keys[nonempty_parts] += np.add.reduceat(sets.values, run_starts)
        ranks = np.full(len(keys), 0xFF, np.uint64)
        min_frequency = np.minimum.reduceat(
            self.frequency[_counter_indices(sets)], run_starts
        )
        ranks[nonempty_parts] = 8 * min_frequency + (8 - np.minimum(np.diff(runs), 8))
        parts = Ragged(ranks << 56 | combine(keys, 0) >> 8, offsets)
        for set_keys in parts:
            set_keys.sort()
        return parts

    def _most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum symmetric difference with a similar set."""
        return sizes * self.threshold.denominator // self.threshold.numerator - sizes

    def _class_bounds(self) -> np.ndarray:
        """Return size class bounds that keep a set's smaller matches at most one class below it."""
        growth = min(max(self.threshold**-3, Fraction(5, 4)), 2)
        bounds = [1]
        while bounds[-1] < 1 << 30:
            bounds.append(min(int(bounds[-1] * growth) + 1, 1 << 30))
        return np.array(bounds)


def assign_neighbourhoods(blocks: Blocks, width: int, threshold: Fraction) -> DataFrame:
    """Materialize one row per document: its position, ``doc_id``, ``n_shingles`` and ``set_id``.

    If a set belongs to any neighbourhood, its first row in each block also includes the
    neighbourhood ``leaders`` and the set's ``shingles``.
    """
    parts = PartitionFilter(width, threshold, _frequency_levels(blocks, width))
    shards = blocks.shards(int(_SHARD_BYTES / max(1 - threshold, Fraction(1, 10))))
    candidate_keys = blocks.map(
        partial(_emit_candidate_keys, parts, shards),
        "shard bigint, block bigint, keys binary, leaders binary, shared binary",
    )
    key_leaders = apply_per_shard(
        candidate_keys, _elect_leaders, "block bigint, keys binary, leaders binary"
    )
    schema = StructType([blocks.schema["doc_id"], *StructType.fromDDL(_SET_SCHEMA)])
    return materialize_and_free_shuffles(
        blocks.meet(key_leaders, partial(_join_neighbourhoods, parts), schema)
    )


def _frequency_levels(blocks: Blocks, width: int) -> np.ndarray:
    """Return how far each counter exceeds the median shingle count, on a normalised log2 scale."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            np.add.at(counts, _counter_indices(shingle_sets(batch["text"], width)), 1)
        strips = np.split(counts.clip(max=0xFFFF).astype(np.uint16), _COUNTER_STRIPS)
        compressed = [pa.compress(strip, "zstd", asbytes=True) for strip in strips]
        yield pa.record_batch({"strip": range(_COUNTER_STRIPS), "counts": compressed})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << _COUNTER_BITS) // _COUNTER_STRIPS, np.int64)
        for batch in batches:
            for compressed in batch["counts"].to_pylist():
                total += np.frombuffer(
                    pa.decompress(compressed, 2 * len(total), "zstd"), np.uint16
                )
        yield pa.record_batch(
            {"strip": batch["strip"][:1], "counts": [total.tobytes()]}
        )

    schema = "strip bigint, counts binary"
    strips = (
        blocks.map_partitions(count_shingles, schema)
        .groupBy("strip")
        .applyInArrow(sum_counts, schema)
    )
    counts = np.frombuffer(
        b"".join(row.counts for row in sorted(strips.collect())), np.int64
    )
    median, p90 = np.quantile(counts, [0.5, 0.9])
    excess = np.maximum(counts - median, 0) / (2 * (p90 - median) + 4)
    return np.minimum(np.log2(1 + excess), 30).astype(np.uint8)


def _summarise_keys(
    keys: np.ndarray, leaders: np.ndarray, is_shared: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each distinct key's indices, minimum leader, and whether different sets share it."""
    order = np.argsort(keys)
    groups = Ragged(order, run_offsets(keys[order]))
    starts = groups.offsets[:-1]
    leaders = leaders[order]
    min_leaders = np.minimum.reduceat(leaders, starts)
    max_leaders = np.maximum.reduceat(leaders, starts)
    return (
        groups,
        min_leaders,
        np.logical_or.reduceat(is_shared[order], starts) | (min_leaders != max_leaders),
    )


def _emit_candidate_keys(
    parts: PartitionFilter, shards: int, block: int, docs: pa.Table
) -> Iterator[dict]:
    sets = shingle_sets(docs["text"], parts.width)
    keys, set_indices = parts.keys(sets)
    set_hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)[
        ::2
    ]
    groups, leaders, is_shared = _summarise_keys(
        keys, set_hashes[set_indices], np.zeros(len(keys), bool)
    )
    keys = keys[groups.values[groups.offsets[:-1]]]
    columns = {"keys": keys, "leaders": leaders, "shared": is_shared}
    for shard, indices in group_indices_by_key(keys % shards):
        # Sort by leader to improve shuffle compression.
        indices = indices[np.argsort(leaders[indices])]
        packed = {name: values[indices].tobytes() for name, values in columns.items()}
        yield {"shard": shard, "block": block, **packed}


def _elect_leaders(offers: pa.Table) -> Iterator[dict]:
    keys = _numbers(offers["keys"])
    shared_flags = Ragged.of_bytes(offers["shared"])
    groups, min_leaders, is_shared = _summarise_keys(
        keys, _numbers(offers["leaders"]), shared_flags.values
    )
    group_ids = np.empty(len(keys), np.int64)
    group_ids[groups.values] = groups.owners()
    shared_indices = Ragged(np.arange(len(keys)), shared_flags.offsets).where(
        is_shared[group_ids]
    )
    for block, indices in zip(offers["block"].to_pylist(), shared_indices):
        if len(indices):
            leaders = min_leaders[group_ids[indices]]
            yield {
                "block": block,
                "keys": keys[indices].tobytes(),
                "leaders": leaders.tobytes(),
            }


def _join_neighbourhoods(
    parts: PartitionFilter, block: int, docs: pa.Table, elected: pa.Table
) -> Iterator[dict]:
    sets = shingle_sets(docs["text"], parts.width)
    keys, set_indices = parts.keys(sets)
    match_indices = pc.index_in(
        keys.view(np.int64), pa.array(_numbers(elected["keys"]))
    )
    leaders = _numbers(elected["leaders"])[match_indices.drop_null().to_numpy()]
    matched_rows = set_indices[match_indices.is_valid().to_numpy(zero_copy_only=False)]
    leaders_by_row = {
        row_index: sorted({*leaders[indices].tolist()})
        for row_index, indices in group_indices_by_key(matched_rows)
    }

    seen = set()
    for row_index, (doc_id, shingles) in enumerate(
        zip(docs["doc_id"].to_pylist(), sets)
    ):
        set_id = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        row = {
            "doc_id": doc_id,
            "block": block,
            "place": row_index,
            "n_shingles": len(shingles),
        }
        if row_index in leaders_by_row and set_id not in seen:
            row |= {
                "shingles": shingles.tobytes(),
                "leaders": leaders_by_row[row_index],
            }
        seen.add(set_id)
        yield row | {"set_id": set_id}


def _counter_indices(sets: Ragged) -> np.ndarray:
    return (sets.values >> (64 - _COUNTER_BITS)).view(np.int64)


def _numbers(packed: pa.ChunkedArray) -> np.ndarray:
    return Ragged.of_bytes(packed).values.view(np.int64)


def _ceil_multiply(values: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-values * ratio.numerator // ratio.denominator)
