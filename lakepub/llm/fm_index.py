"""An FM-index over one shard of integer symbols. Lookups are vectorized over arrays of queries."""

from __future__ import annotations

import numpy as np

from lakepub.llm.arrays import lengths_to_offsets, run_start_mask, stable_argsort

SAMPLE_STEP = 8


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64)) & 1 == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - 1
        return self._ones_before[at >> 6] + np.bitwise_count(
            self._words[at >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet matrix (one bit vector per level) for rank and access queries on a sequence."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_set = symbols & (1 << shift) != 0
            left_symbols = symbols.compress(~is_set)
            self._levels.append((shift, BitVector(is_set), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_set)])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, bits, num_zeros in self._levels:
            ones_before = bits.rank(at)
            at = np.where(
                (symbols >> shift) & 1, num_zeros + ones_before, at - ones_before
            )
        return at - self._leaf_start[symbols]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(at), np.int64)
        for _, bits, num_zeros in self._levels:
            bit, ones_before = bits[at], bits.rank(at)
            symbols = 2 * symbols + bit
            at = np.where(bit, num_zeros + ones_before, at - ones_before)
        return symbols, at - self._leaf_start[symbols]


class FMIndex:
    """A Burrows-Wheeler transform with a sampled suffix array. Symbols must be positive."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1], len(self._smaller) - 1)
        is_sampled = suffixes % sample_step == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Run backward search for the phrases in ``symbols`` given by ``starts`` and ``lengths``.

        Every symbol of a phrase must occur in the indexed text. Returns the half-open range of
        suffix array rows whose suffixes begin with each phrase.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._smaller[-1]
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - num_matched]
            bounds[:, active] = self._smaller[symbol] + self._preceding.rank(
                symbol, bounds[:, active]
            )
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique 0 sentinel.

    Each pass re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    rank = lengths_to_offsets(np.bincount(text))[text]
    suffixes = np.arange(size, dtype=np.int32)
    tied_rows, prefix_len = np.arange(size), 1
    while len(tied_rows):
        tied_suffixes = suffixes[tied_rows]
        keys = rank[tied_suffixes] * size + rank.take(
            tied_suffixes + prefix_len, mode="clip"
        )
        order = stable_argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied_rows] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = 2 * prefix_len
    return suffixes
