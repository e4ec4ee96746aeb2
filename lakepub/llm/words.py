"""Vectorized word splitting for text columns, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lakepub.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary_array,
)

# Word separator bytes. None of them can occur within a non-ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a column of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


class Words:
    """The words of each text: maximal runs of bytes not in ``separators``, with A-Z lowercased.

    ``counts`` and ``offsets`` give each text's word count and first word index. ``starts`` and
    ``ends`` are the words' byte offsets in ``data``, where ``text_offsets`` marks text boundaries.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        self.data, self.text_offsets = get_utf8_buffers(texts)
        raw = self.data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self._letters = raw.translate(bytes(range(256)).lower(), separators) + bytes(8)
        self._lengths = self.ends - self.starts
        self._letter_offsets = lengths_to_offsets(self._lengths)

    def strings(self) -> pa.BinaryArray:
        """Return all words as a binary array."""
        return to_binary_array(
            np.frombuffer(self._letters, np.uint8), self._letter_offsets
        )

    def beginnings(self, size: int) -> np.ndarray:
        """Return each word's prefix of ``size`` bytes (at most eight), packed into an integer."""
        return _read_uint64(
            self._letters, self._letter_offsets[:-1], np.minimum(self._lengths, size)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        return _hashes(self._letters, self._letter_offsets[:-1], self._lengths)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text. Texts must be non-null."""
    data, offsets = get_utf8_buffers(texts)
    return _hashes(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))


def _hashes(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = splitmix64(_read_uint64(padded, starts, np.minimum(lengths, 8)))
    hashes += lengths.view(np.uint64) * _GOLDEN_RATIO
    long_rows = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, block_counts)
    offsets = 8 * concat_ranges(1, block_counts)
    blocks = _read_uint64(
        padded, starts[rows] + offsets, np.minimum(lengths[rows] - offsets, 8)
    )
    hashes[long_rows] += row_sums(
        splitmix64(splitmix64(blocks) + offsets.view(np.uint64)),
        lengths_to_offsets(block_counts),
    )
    return splitmix64(hashes)


def _read_uint64(padded: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read up to 8 bytes at each offset as an integer. The buffer must end in 8 padding bytes."""
    return (
        np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[offsets]
        & _LOW_BYTE_MASKS[sizes]
    )
