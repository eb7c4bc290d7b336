"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 1999)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from flowscope.llm.arrays import lengths_to_offsets, value_counts

# A rule stores two symbols and a length, so replacing a less frequent pair would save no space.
_MIN_PAIR_COUNT = 5
# Compression stops after a pass that shortens the sequence by no more than this fraction.
_MIN_GAIN = 0.02
_HASH_TABLE_BITS = 18
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols, where symbols below ``first_rule`` are token ids.

    Symbol ``first_rule + n`` represents the symbol pair ``rules[n]``, which expands to
    ``lengths[n]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only symbols that overlap it."""
        first = self._offsets.searchsorted(start, side="right") - 1
        last = self._offsets.searchsorted(stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        ids = np.empty(stop - start, "<u4")
        # Only the symbols at either end of the range can extend beyond it.
        needs_trimming = self._offsets[first] < start or self._offsets[last] > stop
        while len(symbols):
            if needs_trimming:
                in_range = (positions < len(ids)) & (
                    positions + self._symbol_lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= self.first_rule
            token_idx = np.flatnonzero(~is_rule)
            rule_idx = np.flatnonzero(is_rule)
            ids[positions.take(token_idx)] = symbols.take(token_idx)
            left, right = self.rules.take(
                symbols.take(rule_idx) - self.first_rule, axis=0
            ).T
            positions = positions.take(rule_idx)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(left)]
            )
        return ids

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.uint32), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))


def compress(ids: np.ndarray, first_rule: int, max_rules: int) -> Grammar:
    """Compress ``ids``, which must be below ``first_rule``, using at most ``max_rules`` rules.

    Each pass counts adjacent pairs and replaces the most frequent ones in a batch. It uses at most
    half of the remaining rule budget, so that later passes can pair up the new symbols. Symbols
    are 16-bit if they all fit, and 32-bit otherwise.
    """
    dtype = np.dtype("<u2" if first_rule + max_rules < 2**16 else "<u4")
    sequence = ids.astype(dtype)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(first_rule, "<u4")
    while len(rules) < max_rules:
        pairs, positions, ranks = _find_frequent_pairs(
            sequence, (max_rules - len(rules) + 1) // 2
        )
        is_used = np.bincount(ranks, minlength=len(pairs)) > 0
        pairs = pairs[is_used]
        sequence[positions] = (
            (len(lengths) - 1 + np.cumsum(is_used)).astype(dtype).take(ranks)
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.take(np.flatnonzero(keep_mask))
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype="<u4")])
        if len(positions) <= _MIN_GAIN * len(keep_mask):
            break
    return Grammar(first_rule, rules, lengths[first_rule:], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``limit`` frequent pairs to replace.

    Return the pairs by descending frequency, the positions to replace, and the pair rank at each.
    """
    bits = 8 * sequence.itemsize
    widened = sequence.astype(f"<u{2 * sequence.itemsize}")
    keys = widened[1:] << bits | widened[:-1]
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[_MIN_PAIR_COUNT - 1 :]
    frequent_keys, counts = value_counts(
        shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
    )
    top_keys = frequent_keys[np.argsort(-counts, kind="stable")[:limit]]
    ranks = _lookup_ranks(keys, top_keys)

    # When pairs overlap, select the more frequent. In a run of one symbol, select every other pair.
    is_selected = ranks < len(top_keys)
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    overlapping = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    is_run_start = np.diff(overlapping, prepend=-1) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, overlapping, 0))
    is_selected[overlapping[(overlapping - run_start) % 2 == 0]] = False
    positions = np.flatnonzero(is_selected)
    return (
        top_keys.view(sequence.dtype).reshape(-1, 2),
        positions,
        ranks.take(positions),
    )


def _lookup_ranks(keys: np.ndarray, top_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``top_keys``, or ``len(top_keys)`` if it is not found.

    The hash table holds one key per slot. A key dropped by a collision is deferred to the next pass.
    """
    bits = 8 * keys.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * keys.dtype.type(_HASH_MULTIPLIER >> (64 - bits)) >> (
            bits - _HASH_TABLE_BITS
        )

    table = np.full(
        2**_HASH_TABLE_BITS, len(top_keys), np.min_scalar_type(len(top_keys))
    )
    np.minimum.at(
        table, hash_to_slots(top_keys), np.arange(len(top_keys), dtype=table.dtype)
    )
    ranks = table.take(hash_to_slots(keys))
    is_mismatch = np.append(top_keys, keys[:1]).take(ranks) != keys
    return np.maximum(ranks, is_mismatch * table.dtype.type(len(top_keys)))
