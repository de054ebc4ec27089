"""Re-Pair grammar compression of one shard's ids, with random-access decompression.

Each pass counts adjacent symbol pairs and replaces the frequent ones with new symbols. The original
algorithm replaces one pair per pass (Larsson and Moffat, "Off-line dictionary-based compression",
2000). This version replaces many, resolving overlaps in favour of the more frequent pair, so only
a few vectorised passes are needed.
"""

from dataclasses import dataclass

import numpy as np

from sluice.llm.arrays import lengths_to_offsets, run_offsets, select_non_overlapping

# A rule stores two symbols and a length, so less frequent pairs are not worth replacing.
MIN_PAIR_COUNT = 6

# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02

_SLOT_BITS = 19
_NO_PAIR = 0xFFFF


@dataclass(frozen=True)
class Grammar:
    """A grammar whose lowest symbols map to ``terminals`` and the rest to rows of ``rules``.

    ``lengths`` holds the number of ids that each symbol expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Decompress the ids in the range ``[start, end)`` from ``symbols``.

        Symbol lengths give the output offsets, so only rules that overlap the range are expanded.
        """
        ids = np.empty(end - start, "<u4")
        lengths = self.lengths.astype(np.int64)
        offsets = lengths_to_offsets(lengths.take(symbols))
        positions = offsets[:-1] - start
        is_full_range = (start, end) == (0, offsets[-1])
        rule_lefts, rule_rights = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            if not is_full_range:
                overlaps_range = (positions < len(ids)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[overlaps_range]
                positions = positions[overlaps_range]
            is_rule = symbols >= len(self.terminals)
            terminal_idx = np.flatnonzero(~is_rule)
            rule_idx = np.flatnonzero(is_rule)
            ids[positions.take(terminal_idx)] = self.terminals.take(
                symbols.take(terminal_idx)
            )
            rules = symbols.take(rule_idx) - len(self.terminals)
            positions = positions.take(rule_idx)
            left_symbols = rule_lefts.take(rules)
            symbols = np.concatenate([left_symbols, rule_rights.take(rules)])
            positions = np.concatenate(
                [positions, positions + lengths.take(left_symbols)]
            )
        return ids


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ids into a grammar and a symbol sequence, using 16-bit symbols when they fit."""
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used).astype(np.uint32)
    symbol_dtype = np.uint16 if len(terminals) < 60_000 else np.uint32
    symbols = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), np.uint32)
    while len(symbols) > 1:
        # Reserve half of the unused symbols for longer phrases in later passes.
        max_rules = min((np.iinfo(symbol_dtype).max - len(lengths)) // 2, _NO_PAIR)
        previous_length = len(symbols)
        symbols, new_rules = _replace_pairs(symbols, len(lengths), max_rules)
        rules = np.concatenate([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32))
        if len(symbols) > (1 - MIN_GAIN) * previous_length:
            break
    return Grammar(terminals, rules, lengths), symbols


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules."""
    bits = 8 * symbols.itemsize
    pairs = symbols[:-1].astype(f"u{2 * symbols.itemsize}") << bits | symbols[1:]
    frequent_pairs = _most_frequent_pairs(pairs, max_rules)
    ranks = _lookup_pair_ranks(pairs, frequent_pairs)

    is_candidate = ranks != _NO_PAIR
    is_candidate[1:] &= ranks[1:] <= ranks[:-1]
    is_candidate[:-1] &= ranks[:-1] <= ranks[1:]
    positions = np.flatnonzero(is_candidate)
    positions = select_non_overlapping(positions, positions + 1)
    meets_min_count = (
        np.bincount(ranks.take(positions), minlength=len(frequent_pairs))
        >= MIN_PAIR_COUNT
    )
    positions = positions[meets_min_count.take(ranks.take(positions))]
    selected_pairs = frequent_pairs[meets_min_count]

    symbols[positions] = (next_symbol - 1 + np.cumsum(meets_min_count)).take(
        ranks.take(positions)
    )
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    rules = np.stack([selected_pairs >> bits, selected_pairs], axis=1).astype(
        symbols.dtype
    )
    return symbols.compress(keep_mask), rules


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    frequent_pairs = sorted_pairs[offsets[frequent_idx]]
    # Break ties by hash. By value, only the first pair in an ascending run of ids would be replaced.
    return frequent_pairs[
        np.lexsort((_hash_slots(frequent_pairs), -counts[frequent_idx]))[:limit]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent_pairs``. A hash collision defers the rarer pair."""
    hash_table = np.full(1 << _SLOT_BITS, _NO_PAIR, np.uint16)
    np.minimum.at(
        hash_table,
        _hash_slots(frequent_pairs),
        np.arange(len(frequent_pairs), dtype=np.uint16),
    )
    ranks = hash_table.take(_hash_slots(pairs))
    is_mismatch = np.append(frequent_pairs, pairs[:1]).take(ranks, mode="clip") != pairs
    return ranks | is_mismatch * np.uint16(_NO_PAIR)


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
        bits - _SLOT_BITS
    )
