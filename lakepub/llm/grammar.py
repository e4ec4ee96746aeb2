"""Re-Pair compression of one shard of token ids, with random-access decoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lakepub.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_length_encode,
    stable_argsort,
)

# Storing a rule costs four symbols, so a pair must occur more than four times to save space.
MIN_PAIR_COUNT = 5
MAX_PASSES = 8
_PAIRS_PER_STEP = 1024
_TABLE_BITS = 18


class Grammar(NamedTuple):
    """A Re-Pair grammar.

    A symbol ``s`` below ``len(terminals)`` stands for the token id ``terminals[s]``. Higher symbols
    are rules that expand to two lower-numbered symbols.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of token ids each symbol expands to."""
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Decode ``symbols`` to token ids. Each distinct symbol is expanded once, then copied."""
        lengths = self.lengths()
        is_used = np.bincount(symbols, minlength=len(lengths)) > 0
        table_offsets = lengths_to_offsets(lengths * is_used)
        table = self.extract(np.flatnonzero(is_used), 0, table_offsets[-1])
        return table[concat_ranges(table_offsets[symbols], lengths[symbols])]

    def extract(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Decode tokens ``[start, end)`` of ``symbols``, expanding only rules that overlap them."""
        lengths = self.lengths()
        first_rule = len(self.terminals)
        offsets = lengths_to_offsets(lengths[symbols]) - start
        token_ids = np.empty(max(0, min(end - start, offsets[-1])), "<u4")
        positions = offsets[:-1]
        while len(symbols):
            in_range = (positions < len(token_ids)) & (positions + lengths[symbols] > 0)
            is_terminal = in_range & (symbols < first_rule)
            is_rule = in_range & (symbols >= first_rule)
            token_ids[positions[is_terminal]] = self.terminals[symbols[is_terminal]]
            left, right = self.rules[symbols[is_rule] - first_rule].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[is_rule], positions[is_rule] + lengths[left]]
            )
        return token_ids


def symbol_dtype(terminal_count: int) -> np.dtype:
    """Return uint16 if it can hold the terminals plus 4,096 rules, otherwise uint32."""
    return np.dtype("<u2" if terminal_count < 2**16 - 2**12 else "<u4")


def compress(
    token_ids: np.ndarray, offsets: np.ndarray, max_passes: int = MAX_PASSES
) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress documents into a grammar, a symbol array and document offsets into that array.

    Each pass counts adjacent pairs and replaces the most frequent with new symbols. Many pairs are
    replaced per pass, selected so that no two can overlap. No rule crosses a document boundary.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    dtype = symbol_dtype(len(terminals))
    separator = np.iinfo(dtype).max
    symbols = np.insert(
        (np.cumsum(is_present) - 1).astype(dtype)[token_ids], offsets[1:], separator
    )
    rules = [np.zeros((0, 2), dtype)]
    lengths = np.ones(len(terminals), "<u4")
    for passes_left in range(max_passes, 0, -1):
        max_pairs = min((separator - len(lengths)) // passes_left, len(symbols))
        keys = _pair_keys(symbols)
        pairs = _frequent_pairs(keys, dtype, max_pairs)
        if not len(pairs):
            break
        symbols = _replace(symbols, keys, pairs, len(lengths))
        rules.append(pairs.view(dtype).reshape(-1, 2))
        lengths = np.append(
            lengths, lengths[rules[-1]].sum(axis=1, dtype=lengths.dtype)
        )
    separator_idx = np.flatnonzero(symbols == separator)
    grammar = Grammar(terminals, np.concatenate(rules), lengths[len(terminals) :])
    return (
        grammar,
        np.delete(symbols, separator_idx),
        np.append(0, separator_idx - np.arange(len(separator_idx))),
    )


def _pair_keys(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer key of twice the width."""
    width = symbols.itemsize
    return np.ndarray(len(symbols) - 1, f"<u{2 * width}", symbols, strides=width).copy()


def _frequent_pairs(keys: np.ndarray, dtype: np.dtype, max_pairs: int) -> np.ndarray:
    """Greedily select up to ``max_pairs`` pair keys by descending frequency.

    No symbol ends one selected pair and starts another. The result is sorted by key.
    """
    distinct_keys, counts = run_length_encode(np.sort(keys))
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    ranked_keys = distinct_keys[
        frequent_idx[stable_argsort(len(keys) - counts[frequent_idx])]
    ]
    pairs, separator = ranked_keys.view(dtype).reshape(-1, 2), np.iinfo(dtype).max
    pairs = pairs[(pairs[:, 0] != separator) & (pairs[:, 1] != separator)]
    used_as_left, used_as_right = (
        bytearray(int(pairs.max(initial=0)) + 1) for _ in range(2)
    )
    selected = []
    for batch_start in range(0, len(pairs), _PAIRS_PER_STEP):
        lefts, rights = pairs[batch_start : batch_start + _PAIRS_PER_STEP].T
        is_eligible = ~(
            np.frombuffer(used_as_right, bool)[lefts]
            | np.frombuffer(used_as_left, bool)[rights]
        )
        for left, right in zip(
            lefts[is_eligible].tolist(), rights[is_eligible].tolist()
        ):
            if not (used_as_right[left] or used_as_left[right]):
                selected += left, right
                used_as_left[left] = used_as_right[right] = True
        if len(selected) >= 2 * max_pairs:
            break
    return np.sort(np.array(selected[: 2 * max_pairs], dtype).view(keys.dtype))


def _replace(
    symbols: np.ndarray, keys: np.ndarray, pairs: np.ndarray, next_symbol: int
) -> np.ndarray:
    """Replace occurrences of the sorted ``pairs`` with symbols numbered from ``next_symbol``."""
    # A hash lookup resolves nearly every position; collisions fall back to binary search.
    hash_table = np.zeros(1 << _TABLE_BITS, symbols.dtype)
    hash_table[_hash_to_slots(pairs)] = np.arange(len(pairs)) + 1
    candidates = hash_table.take(_hash_to_slots(keys))
    positions = np.flatnonzero(candidates > 0)
    rule_idx = candidates[positions].astype(np.int64) - 1
    collisions = np.flatnonzero(pairs[rule_idx] != keys[positions])
    rule_idx[collisions] = find_sorted(pairs, keys[positions[collisions]])
    positions = positions[rule_idx >= 0]
    rule_idx = rule_idx[rule_idx >= 0]
    # Matches overlap only within a run of one repeated symbol; replace every other match there.
    match_idx = np.arange(len(positions))
    is_selected = (
        match_idx
        - np.maximum.accumulate(match_idx * run_start_mask(positions - match_idx))
    ) & 1 == 0
    symbols[positions[is_selected]] = next_symbol + rule_idx[is_selected]
    return np.delete(symbols, positions[is_selected] + 1)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    bits = 8 * keys.itemsize
    return (keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))) >> (
        bits - _TABLE_BITS
    )
