"""Encode documents with a ``tokenizers`` file, tokenizing each distinct word only once.

Common pre-tokenizers never let a token extend from a word into the whitespace or punctuation after
it. Texts are split into pieces at those boundaries, the library encodes the pieces missing from
the worker's cache, and NumPy reassembles the documents. The resulting ids and offsets match those
from encoding each full text directly.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakepub.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    to_binary_array,
)
from lakepub.llm.words import hash_texts, get_utf8_buffers

# A worker clears its piece cache once it exceeds this size.
CACHE_BYTES = 72 << 20
PIECES_PER_CALL = 256

# Latin-1 letters. Words made of these take a fast path: a translation table reproduces the
# normalizer and pre-tokenizer, and the model is called directly, in less than half the time.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# Each optimization is enabled only if it reproduces the tokenizer's output for this text.
_PROBE_TEXT = (
    f"It's  a test,\n\n of 12 345 cafés   and\tTABS \n. The {_LETTERS} e-mail_to.\nX"
)


class EncodedBatch(NamedTuple):
    """Flattened token ids for a column of texts; ``offsets`` marks the text boundaries.

    ``spans`` holds each token's start and end character offsets in the concatenated texts.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, end_id: int) -> EncodedBatch:
        """Return a batch with ``end_id`` appended to each text's ids."""
        ids = np.insert(self.ids.astype("<u4"), self.offsets[1:], end_id)
        return EncodedBatch(ids, self.offsets + np.arange(len(self.offsets)))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer broadcast to the executors. Only the driver needs access to its file."""

    def __init__(self, spark: SparkSession, path: str, with_spans: bool = False):
        self._with_spans = with_spans
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts without adding special tokens."""
        # Workers reuse broadcast values across tasks, so the encoder's cache persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["definition"], self._with_spans)
        return state["encoder"].encode(texts)


class PieceEncoder:
    """Encodes texts using a size-bounded cache of tokenized pieces."""

    def __init__(
        self, definition: str, with_spans: bool, cache_bytes: int = CACHE_BYTES
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        self._cache_bytes = cache_bytes
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference(*self._added)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        self._ends_space = _build_whitespace_suffix_table()
        for split_words, translation_table in (
            (True, self._spelled()),
            (True, {}),
            (False, {}),
        ):
            self._cuts_words = split_words
            self._spelling = translation_table
            self._forget()
            if self._agrees_on(" a ".join([_PROBE_TEXT, *self._added, ""])):
                break

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts without adding special tokens."""
        cached = (
            self._known,
            self._hashes,
            self._by_hash,
            self._offsets,
            self._ids,
            self._spans,
        )
        if sum(array.nbytes for array in cached) > self._cache_bytes:
            self._forget()
        data, text_offsets = get_utf8_buffers(texts)
        boundaries = self._cuts(data, text_offsets)
        pieces = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        dict_indices = pieces.indices.to_numpy()
        entries = self._entries_of(pieces.dictionary)
        token_starts = self._offsets[entries]
        counts = (self._offsets[entries + 1] - token_starts)[dict_indices]
        token_indices = concat_ranges(token_starts[dict_indices], counts)
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        if not self._with_spans:
            return EncodedBatch(self._ids[token_indices], offsets)
        piece_starts = lengths_to_offsets(
            pc.utf8_length(pieces.dictionary).to_numpy()[dict_indices]
        )[:-1]
        spans = self._spans.take(token_indices, axis=0)
        spans += np.repeat(piece_starts.astype(np.int32), counts)[:, None]
        return EncodedBatch(self._ids[token_indices], offsets, spans)

    def _spelled(self) -> dict[int, str]:
        """Map each letter and a leading space to its model input; return ``{}`` if unsupported."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            self._with_spans
            or not pre_tokenizer
            or any(t.strip().isalpha() for t in self._added)
        ):
            return {}

        def get_last_word(text: str) -> str:
            words = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return words[-1][0] if words else ""

        space_prefix = get_last_word("a a").removesuffix(get_last_word("a"))
        return {ord(" "): space_prefix} | {
            ord(letter): get_last_word(letter) for letter in _LETTERS
        }

    def _agrees_on(self, text: str) -> bool:
        expected = self._tokenizer.encode(text, add_special_tokens=False)
        ids, _, spans = self.encode(pa.array([text]))
        return ids.tolist() == expected.ids and (
            spans is None or np.array_equal(spans, expected.offsets)
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._hashes, self._by_hash = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int32)
        self._ids = np.zeros(0, self._id_type)
        self._spans = np.zeros((0, 2), np.int32)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
            prev_bytes = data.take(spaces - 2, mode="clip"), data.take(
                spaces - 1, mode="clip"
            )
            spaces = spaces[~self._ends_space[prev_bytes]]
            line_starts = spaces[data[spaces] == ord("\n")] + 1
            punctuation = np.flatnonzero(
                np.frombuffer(data.tobytes().translate(self._is_mark), bool)
            )
            is_boundary[spaces] = True
            is_boundary[line_starts[_is_ascii_letter(data, line_starts)]] = True
            is_boundary[punctuation[_is_ascii_letter(data, punctuation - 1)]] = True
        return np.flatnonzero(is_boundary)

    def _entries_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``pieces``, encoding and caching any misses."""
        hashes = hash_texts(pieces)
        order = stable_argsort(hashes)
        positions = find_sorted(self._hashes, hashes[order])
        candidates = order[positions >= 0]
        candidate_entries = self._by_hash[positions[positions >= 0]]
        is_hit = pc.equal(
            pieces.take(candidates), self._known.take(candidate_entries)
        ).to_numpy(zero_copy_only=False)
        entries = np.full(len(pieces), -1)
        entries[candidates[is_hit]] = candidate_entries[is_hit]

        misses = order[entries[order] < 0]
        is_word = pc.match_substring_regex(pieces.take(misses), f"^ ?[{_LETTERS}]+$")
        is_word = is_word.to_numpy(zero_copy_only=False) & bool(self._spelling)
        for indices, encode in (
            (misses[is_word], self._words),
            (misses[~is_word], self._pieces),
        ):
            entries[indices] = len(self._known) + np.arange(len(indices))
            self._learn(pieces.take(indices), encode)
        positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._by_hash = np.insert(self._by_hash, positions, entries[misses])
        return entries

    def _words(
        self, words: list[str]
    ) -> tuple[Sequence[int], Iterable[int], Iterable[int]]:
        """Encode words on the fast path, returning per-word token counts, ids and empty spans."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        tokens = [tokenize(word.translate(translation_table)) for word in words]
        return (
            list(map(len, tokens)),
            map(attrgetter("id"), chain.from_iterable(tokens)),
            (),
        )

    def _pieces(
        self, pieces: list[str]
    ) -> tuple[Sequence[int], Iterable[int], Iterable[int]]:
        """Encode pieces, returning per-piece token counts, ids and, if enabled, flattened spans."""
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return (
            counts,
            encoding.ids,
            chain.from_iterable(encoding.offsets if self._with_spans else ()),
        )

    def _learn(self, pieces: pa.Array, encode: Callable) -> None:
        offsets = [self._offsets]
        ids = [self._ids]
        spans = [self._spans]
        for start in range(0, len(pieces), PIECES_PER_CALL):
            batch = (
                pieces.slice(start, PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            counts, new_ids, new_spans = encode(batch)
            offsets.append(offsets[-1][-1] + np.cumsum(counts, dtype=np.int32))
            ids.append(np.fromiter(new_ids, self._id_type))
            spans.append(np.fromiter(new_spans, np.int32).reshape(-1, 2))
        self._known = pa.concat_arrays([self._known, pieces])
        self._offsets, self._ids, self._spans = map(
            np.concatenate, (offsets, ids, spans)
        )


def _is_ascii_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(data.take(positions, mode="clip").view("S1"))


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
