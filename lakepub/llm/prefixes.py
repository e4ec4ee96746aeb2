"""Shingle sets and prefix-filter signatures; any two similar sets share a signature.

Tokens (shingle hashes) are sorted and grouped into classes by document frequency. A class 1 token
is a signature by itself. In class ``k`` a signature is a combination of ``k`` tokens, which is far
more selective than any single one of them.

If up to ``d`` tokens of a set may be missing from a match, its prefix is extended until sharing no
signature implies ``d + 1`` missing tokens: a set that shares no ``k``-combination of ``m`` tokens
is missing at least ``m - k + 1`` of them. To limit the number of combinations, the tokens of a
class are hashed into buckets (lanes) and combined only within a lane. The lane count depends on the
size of the smaller set in a pair, so signatures are generated once for each size level that a
smaller matching set can have.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from lakepub.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    run_length_encode,
    stable_argsort,
)
from lakepub.llm.words import WHITE_SPACE, Words

# Maximum document frequency for classes 1 and 2; more frequent tokens are in class 3.
CLASS_LIMITS = (16, 1024)
TOKENS_PER_LANE = 6

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (token, text index) pairs as two arrays, in ascending order.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = Words(texts, WHITE_SPACE)
    starts = lengths_to_offsets(words.counts + width)
    hashes = np.zeros(starts[-1] + width, np.uint64)
    hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[shift : shift + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    tokens = splitmix64(window_hashes[concat_ranges(starts[:-1], counts)])
    order = stable_argsort(tokens)
    tokens = tokens[order]
    text_idx = lengths_to_row_indices(counts)[order]
    is_distinct = run_start_mask(tokens) | run_start_mask(text_idx)
    return tokens[is_distinct], text_idx[is_distinct]


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of each size shares with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures of the given sets and their per-set offsets.

    ``tokens`` holds each set's tokens sorted by (frequency, token), excluding tokens unique to that
    set. Unique tokens still count towards ``sizes`` and are treated as missing from every match.
    """
    overlap = min_overlap(sizes, threshold)
    min_level, max_level = (
        np.frexp(np.maximum(size, 1))[1] - 1 for size in (overlap, sizes)
    )
    set_idx = lengths_to_row_indices(max_level - min_level + 1)
    min_size = 1 << concat_ranges(min_level, max_level - min_level + 1)
    # Each lane wastes k - 1 tokens in class k. Cap the lane count so that the full set can still
    # cover the allowed number of missing tokens.
    num_classes = len(class_limits) + 1
    max_lanes = (min_overlap(min_size, threshold) - 1) // max(
        1, sum(range(num_classes))
    )
    num_lanes = np.minimum(min_size // TOKENS_PER_LANE, max_lanes)

    counts = np.diff(offsets)[set_idx]
    prefix_idx = lengths_to_row_indices(counts)
    token_idx = concat_ranges(offsets[set_idx], counts)
    tokens = tokens[token_idx]
    num_lanes = num_lanes[prefix_idx]
    k = np.where(
        num_lanes > 0, np.searchsorted(class_limits, frequencies[token_idx]) + 1, 1
    )
    lane = (tokens >> 1).view(np.int64) % np.maximum(num_lanes, 1)
    group_key = (prefix_idx * num_classes + k - 1) * (lane.max(initial=0) + 1) + lane
    order = stable_argsort(group_key)
    rank_in_group = np.empty_like(order)
    rank_in_group[order] = concat_ranges(0, run_length_encode(group_key[order])[1])

    ends_signature = rank_in_group >= k - 1
    covered = lengths_to_offsets(ends_signature)
    covered = covered[:-1] - np.repeat(covered[lengths_to_offsets(counts)[:-1]], counts)
    last_idx = np.flatnonzero(
        (ends_signature & (covered <= (counts - overlap[set_idx])[prefix_idx]))[order]
    )

    # Combine each prefix token that ends a signature with every choice of k - 1 earlier tokens in
    # its (prefix, class, lane) group.
    tokens = tokens[order]
    rank_in_group = rank_in_group[order]
    k = k[order]
    token_set_idx = set_idx[prefix_idx[order]]
    partial_hashes = tokens[last_idx]
    signatures, signature_set_idx = [], []
    for num_combined in range(1, num_classes + 1):
        is_complete = k[last_idx] == num_combined
        signatures.append(partial_hashes[is_complete])
        signature_set_idx.append(token_set_idx[last_idx[is_complete]])
        last_idx = last_idx[~is_complete]
        partial_hashes = partial_hashes[~is_complete]
        num_choices = rank_in_group[last_idx]
        last_idx = concat_ranges(last_idx - num_choices, num_choices)
        partial_hashes = (
            splitmix64(np.repeat(partial_hashes, num_choices)) + tokens[last_idx]
        )
    signature_set_idx = np.concatenate(signature_set_idx)
    signature_counts = np.bincount(signature_set_idx, minlength=len(sizes))
    return np.concatenate(signatures)[
        stable_argsort(signature_set_idx)
    ], lengths_to_offsets(signature_counts)
