"""Count tokens per field or section, based on tokenizing the whole document.

Encoding sections separately produces different tokens at the boundaries, and a total that doesn't
match what training sees. Instead, each document is encoded once and the token character spans are
joined to the section spans. Both are in the same row, so the interval join needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from lakepub.llm.shards import annotate, column, text_or_empty
from lakepub.llm.tokenizing import SharedTokenizer

# A token that crosses a boundary is assigned to the section containing its first character, its
# last character, or most of its characters (ties go to the earliest section).
ATTRIBUTION_RULES = ("first", "last", "majority")

_SECTION_SCHEMA = (
    "section_index long, section string, start long, n_chars long, n_tokens long,"
    " n_crossing long, weighted_tokens double, doc_tokens long"
)


def line_sections(text_column: str = "text") -> tuple[Column, Column]:
    """Return the text and one section per line (``title``, then ``body``), including newlines."""
    text = text_or_empty(text_column)

    def build_section(line: Column, index: Column) -> Column:
        return _section_struct(
            F.when(index == 0, "title").otherwise("body"), F.length(line) + 1
        )

    return text, F.transform(F.split(text, "\n"), build_section)


def field_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and one section per field, including its trailing separator."""
    values = [text_or_empty(name) for name in fields]
    lengths = [F.length(value) + len(separator) for value in values]
    return F.concat_ws(separator, *values), F.array(
        *map(_section_struct, map(F.lit, fields), lengths)
    )


def count_section_tokens(
    docs: DataFrame,
    text: Column,
    sections: Column,
    tokenizer_file: str,
    rule: str = "majority",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per section with the ``keep`` columns, its position and its token counts.

    ``sections`` is an array of (name, length in characters), contiguous from the start of ``text``.
    ``n_tokens`` assigns a boundary-crossing token to one section according to ``rule``;
    ``weighted_tokens`` prorates it by character overlap. Both sum to ``doc_tokens``. ``n_crossing``
    counts the boundary-crossing tokens that overlap the section.

    Sections are truncated at the end of the text. Trailing text, or a document with no sections,
    gets a section with a null name. Null text and sections with a null or negative length are
    treated as empty. Each input row is counted independently, even if ids are duplicated. A result
    column replaces a ``keep`` column of the same name.
    """
    if rule not in ATTRIBUTION_RULES:
        raise InvalidJobError(
            f"the rule for crossing tokens must be one of {ATTRIBUTION_RULES}, not {rule!r}"
        )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, with_spans=True)

    def count_tokens(shard: pa.RecordBatch) -> dict:
        doc_lengths = pc.utf8_length(shard["text"]).to_numpy()
        doc_idx, names, starts, ends = _compute_section_bounds(
            shard["sections"], doc_lengths
        )
        tokens = tokenizer.encode(shard["text"])
        sections_per_doc = np.bincount(doc_idx, minlength=shard.num_rows)
        section_stats = to_struct_array(
            section_index=concat_ranges(0, sections_per_doc),
            section=names,
            start=starts,
            n_chars=ends - starts,
            **_assign_tokens_to_sections(
                tokens.spans, lengths_to_offsets(ends - starts), rule
            ),
            doc_tokens=np.diff(tokens.offsets)[doc_idx],
        )
        return {
            "section": to_list_array(
                section_stats, lengths_to_offsets(sections_per_doc)
            )
        }

    result_columns = [field.split()[0] for field in _SECTION_SCHEMA.split(",")]
    passthrough_columns = [name for name in keep if name.lower() not in result_columns]
    inputs = {"text": F.coalesce(text, F.lit("")), "sections": sections}
    counts_df = annotate(
        docs,
        passthrough_columns,
        inputs,
        count_tokens,
        f"section array<struct<{_SECTION_SCHEMA}>>",
    )
    return counts_df.select(*map(column, passthrough_columns), F.inline("section"))


def _section_struct(name: Column, length: Column) -> Column:
    return F.struct(name.alias("name"), length.cast("long").alias("length"))


def _compute_section_bounds(sections: pa.Array, doc_lengths: np.ndarray):
    """Return the document index, name, start and end of sections covering each text exactly."""
    section_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    names, lengths = pc.list_flatten(sections).flatten()
    lengths = (
        lengths.cast(pa.int64())
        .fill_null(0)
        .to_numpy()
        .clip(0, doc_lengths[lengths_to_row_indices(section_counts)])
    )
    trailing_idx = lengths_to_offsets(section_counts)[1:]
    source_idx = np.insert(np.arange(len(lengths)), trailing_idx, -1)
    bounds = lengths_to_offsets(np.insert(lengths, trailing_idx, doc_lengths))
    doc_idx = lengths_to_row_indices(section_counts + 1)
    doc_starts = bounds[lengths_to_offsets(section_counts + 1)[doc_idx]]
    starts, ends = (
        np.minimum(offsets - doc_starts, doc_lengths[doc_idx])
        for offsets in (bounds[:-1], bounds[1:])
    )
    keep_mask = (source_idx >= 0) | (ends > starts) | (section_counts[doc_idx] == 0)
    names = names.take(pa.array(source_idx[keep_mask], mask=source_idx[keep_mask] < 0))
    return doc_idx[keep_mask], names, starts[keep_mask], ends[keep_mask]


def _assign_tokens_to_sections(
    spans: np.ndarray, bounds: np.ndarray, rule: str
) -> dict[str, np.ndarray]:
    """Merge-join ascending token spans with the sections between consecutive ``bounds``."""
    num_sections = len(bounds) - 1
    # A tokenizer that trims whitespace can emit an empty span; map it to the preceding whitespace.
    ends = np.maximum(spans[:, 1], 1)
    starts = np.minimum(spans[:, 0], ends - 1)
    start_counts = np.diff(np.searchsorted(starts, bounds.astype(starts.dtype)))
    first_section = lengths_to_row_indices(start_counts)
    crossing_idx = np.flatnonzero(ends > bounds[1:][first_section])
    contained_counts = start_counts - np.bincount(
        first_section[crossing_idx], minlength=num_sections
    )

    num_spanned = (
        np.searchsorted(bounds, ends[crossing_idx]) - first_section[crossing_idx]
    )
    token_idx = np.repeat(crossing_idx, num_spanned)
    section_idx = concat_ranges(first_section[crossing_idx], num_spanned)
    section_starts = bounds[section_idx]
    section_ends = bounds[section_idx + 1]
    overlap = np.minimum(ends[token_idx], section_ends) - np.maximum(
        starts[token_idx], section_starts
    )
    token_idx = token_idx[overlap > 0]
    section_idx = section_idx[overlap > 0]
    overlap = overlap[overlap > 0]
    sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[rule]
    assigned_sections = section_idx[np.lexsort((section_idx, sort_key, token_idx))][
        run_start_mask(token_idx)
    ]
    weights = overlap / (ends[token_idx] - starts[token_idx])
    return {
        "n_tokens": contained_counts
        + np.bincount(assigned_sections, minlength=num_sections),
        "n_crossing": np.bincount(section_idx, minlength=num_sections),
        "weighted_tokens": contained_counts.astype(float)
        + np.bincount(section_idx, weights, num_sections),
    }
