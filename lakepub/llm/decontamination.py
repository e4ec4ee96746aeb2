"""Detect and remove benchmark contamination in training documents using a per-shard FM-index.

The corpus is never shuffled: each task indexes the shards it reads and searches them for every
benchmark phrase.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
    to_struct_array,
)
from lakepub.llm.fm_index import FMIndex
from lakepub.llm.shards import SHARD_BYTES, annotate, column, shard_count, text_or_empty
from lakepub.llm.words import NON_ALPHANUMERIC, Words, byte_to_char_offsets
from lakepub.scratch import materialize

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, items array<string>,"
    " spans array<struct<first_word long, end_word long, start long, end long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark matches.

    Returns the ``keep`` columns (all by default) plus ``n_words``, ``n_hit``, ``items`` and
    ``spans``. ``n_hit`` counts the words covered by a phrase match, ``items`` holds the matched
    item ids as sorted strings, and ``spans`` holds the merged matches as word and character ranges.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    phrase is ``window`` consecutive words of a ``benchmark`` (item_id, text) item, or the whole
    item if it is shorter.

    The benchmark's size is measured and it is broadcast in blocks of about ``block_bytes``; each
    additional block costs another pass over the documents.

    Null and empty texts have no words, in either input. A null item id is treated as "", and items
    that share an id count once. Every document row gets its own result. An empty benchmark matches
    nothing. Result columns replace any ``keep`` columns of the same name.
    """
    if window < 1:
        raise InvalidJobError("a phrase must have at least one word")
    result_cols = ["n_words", "n_hit", "items", "spans"]
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in result_cols
    ]
    aliases = [f"column_{position}" for position in range(len(passthrough_cols))]
    null_result = F.lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
    result_df = docs.select(
        *map(column, passthrough_cols),
        text_or_empty(text_column),
        null_result["items"],
        null_result["spans"],
    ).toDF(*aliases, "text", "items", "spans")

    items_df = benchmark.select(
        *(text_or_empty(name).alias(name) for name in ("item_id", "text"))
    )
    num_blocks = shard_count(items_df, block_bytes)
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        phrases = _build_benchmark_phrases(block_df.distinct().toArrow(), window)
        search_shard = _make_shard_searcher(
            docs.sparkSession.sparkContext.broadcast(phrases)
        )
        inputs = {name: F.col(name) for name in ("text", "items")}
        inputs |= {name: F.col("spans")[name] for name in ("first_word", "end_word")}
        if block_id + 1 < num_blocks:
            result_df = materialize(
                annotate(
                    result_df,
                    [*aliases, "text"],
                    inputs,
                    search_shard,
                    _CONTAMINATION_SCHEMA,
                    shard_bytes,
                )
            )
        else:
            result_df = annotate(
                result_df,
                aliases,
                inputs,
                search_shard,
                _CONTAMINATION_SCHEMA,
                shard_bytes,
            )
    return result_df.withColumn("items", F.sort_array(F.array_distinct("items"))).toDF(
        *passthrough_cols, *result_cols
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    cut: bool = False,
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop contaminated documents or, if ``cut`` is set, remove only the matched spans of text.

    Uncontaminated rows (including null texts) and all other columns are preserved, whatever their
    names. See :func:`find_contamination` for ``options`` and other edge cases.
    """
    aliases = [f"column_{position}" for position in range(len(docs.columns))]
    text_alias = aliases[docs.columns.index(text_column)]
    result_df = find_contamination(
        docs.toDF(*aliases), benchmark, text_column=text_alias, **options
    )
    is_clean = F.col("n_hit") == 0
    if cut:
        cleaned_text = _remove_spans(F.col(text_alias), F.col("spans"))
        result_df = result_df.withColumn(
            text_alias, F.when(is_clean, F.col(text_alias)).otherwise(cleaned_text)
        )
    return (
        (result_df if cut else result_df.filter(is_clean))
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(parts, "")


def _build_benchmark_phrases(items: pa.Table, window: int) -> dict:
    """Dictionary-encode the items' words and compute each phrase's start, length and item."""
    words = Words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    lengths = np.minimum(words.counts, window)
    phrases_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "starts": concat_ranges(words.offsets[:-1], phrases_per_item).astype(np.int32),
        "lengths": np.repeat(lengths, phrases_per_item).astype(np.int32),
        "items": lengths_to_row_indices(phrases_per_item).astype(np.int32),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _make_shard_searcher(broadcast_phrases: Broadcast):
    """Return a function that merges a benchmark block's matches into a shard's previous results."""

    def search_shard(shard: pa.RecordBatch) -> dict:
        phrases = broadcast_phrases.value
        words = Words(shard["text"], NON_ALPHANUMERIC)
        starts, ends, doc_idx, item_idx = _find_occurrences(words, phrases)

        prev_starts, prev_offsets = from_list_array(shard["first_word"])
        doc_starts = np.repeat(words.offsets[:-1], np.diff(prev_offsets))
        starts = np.append(starts, doc_starts + prev_starts)
        ends = np.append(ends, doc_starts + from_list_array(shard["end_word"])[0])
        doc_idx = np.append(doc_idx, pc.list_parent_indices(shard["items"]).to_numpy())
        item_ids = pa.concat_arrays(
            [phrases["item_ids"].take(item_idx), shard["items"].flatten()]
        )
        item_offsets = lengths_to_offsets(
            np.bincount(doc_idx, minlength=shard.num_rows)
        )
        items = to_list_array(item_ids.take(np.argsort(doc_idx)), item_offsets)
        return {
            "n_words": words.counts,
            "items": items,
            **_merge_spans(words, starts, ends),
        }

    return search_shard


def _find_occurrences(words: Words, phrases: dict) -> tuple[np.ndarray, ...]:
    """Return each match's start and end word offsets, and the distinct (document, item) pairs."""
    encoded = words.strings().dictionary_encode()
    symbols = encoded.indices.to_numpy() + _FIRST_WORD
    index = FMIndex(np.insert(symbols, words.offsets[1:], _END_OF_DOCUMENT))

    shard_word_ids = pc.index_in(phrases["vocabulary"], value_set=encoded.dictionary)
    query_word_ids = shard_word_ids.fill_null(-1).to_numpy()[phrases["words"]]
    missing_cumsum = lengths_to_offsets(query_word_ids < 0)
    is_candidate = (
        missing_cumsum[phrases["starts"]]
        == missing_cumsum[phrases["starts"] + phrases["lengths"]]
    )
    starts, lengths, items = (
        phrases[name][is_candidate] for name in ("starts", "lengths", "items")
    )
    low, high = index.search(query_word_ids + _FIRST_WORD, starts, lengths)

    # Deduplicate phrases shared by several items so that each is located only once.
    matches = np.unique(
        np.stack([low, high - low, lengths, items], axis=1)[high > low], axis=0
    )
    distinct_phrases, items_per_phrase = np.unique(
        matches[:, :3], axis=0, return_counts=True
    )
    low, counts, lengths = distinct_phrases.T
    phrase_idx = lengths_to_row_indices(counts)
    positions = index.locate(concat_ranges(low, counts))
    num_docs = len(words.counts)
    doc_idx = (
        np.searchsorted(words.offsets + np.arange(num_docs + 1), positions, "right") - 1
    )
    match_starts = positions - doc_idx
    match_ends = match_starts + lengths[phrase_idx]

    phrase_idx, doc_idx = np.divmod(
        np.unique(phrase_idx * num_docs + doc_idx), num_docs
    )
    item_counts = items_per_phrase[phrase_idx]
    item_idx = matches[
        concat_ranges(lengths_to_offsets(items_per_phrase)[phrase_idx], item_counts), 3
    ]
    item_idx, doc_idx = np.divmod(
        np.unique(item_idx * num_docs + np.repeat(doc_idx, item_counts)), num_docs
    )
    return match_starts, match_ends, doc_idx, item_idx


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Merge overlapping or adjacent word ranges within each document."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    doc_idx = doc_idx[is_new_span]

    byte_offsets = np.stack(
        [words.text_offsets[doc_idx], words.starts[starts], words.ends[ends - 1]]
    )
    doc_char_starts, char_starts, char_ends = byte_to_char_offsets(
        words.data, byte_offsets
    )
    spans = to_struct_array(
        first_word=starts - words.offsets[doc_idx],
        end_word=ends - words.offsets[doc_idx],
        start=char_starts - doc_char_starts,
        end=char_ends - doc_char_starts,
    )
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(words.counts)))
    return {
        "n_hit": row_sums(ends - starts, offsets),
        "spans": to_list_array(spans, offsets),
    }
