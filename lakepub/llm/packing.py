"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are hash-partitioned into random groups of bounded size in one shuffle. Each group is
tokenized and packed independently: a random group has the corpus's length distribution, so it
packs almost as efficiently as the whole corpus would.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from lakepub.llm.shards import SHARD_BYTES, select_id_and_text, salt_texts
from lakepub.llm.tokenizing import SharedTokenizer

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int,
    end_id: int,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` are little-endian 32-bit integers, padded with ``pad_id``. Each document's tokens are
    followed by ``end_id``. A document is split only if it is longer than a sequence, into full
    sequences and a remainder. Each piece records its ``start`` in the document and its ``offset``
    in the sequence. Sequence ids are unique but not consecutive, and don't depend on input order
    if document ids are distinct. If ``pad_powers_of_two`` is false, sequences whose token count is
    a power of two are left unpadded.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are packed like any
    others. Empty input gives empty output, and other columns are ignored.
    """
    if sequence_length < 1:
        raise InvalidJobError("a sequence must have room for at least one token")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)
    texts, num_groups = salt_texts(
        select_id_and_text(docs, id_column, text_column), group_bytes
    )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        token_ids, doc_offsets, _ = tokenizer.encode(
            group["text"].combine_chunks()
        ).ended_by(end_id)
        doc_lengths = np.diff(doc_offsets)
        pieces_per_doc = -(-doc_lengths // sequence_length)
        doc_idx = lengths_to_row_indices(pieces_per_doc)
        start = sequence_length * concat_ranges(0, pieces_per_doc)
        length = np.minimum(doc_lengths[doc_idx] - start, sequence_length)
        sequence_idx, offset = first_fit_decreasing(length, sequence_length)

        pieces_per_sequence = np.bincount(sequence_idx)
        sequence_numbers = np.arange(len(pieces_per_sequence) + 1)
        padded_ids = np.full(len(pieces_per_sequence) * sequence_length, pad_id, "<u4")
        padded_ids[concat_ranges(sequence_idx * sequence_length + offset, length)] = (
            token_ids
        )
        pieces = to_struct_array(
            doc_id=group["doc_id"].combine_chunks().take(doc_idx),
            start=start,
            length=length,
            doc_tokens=doc_lengths[doc_idx],
            offset=offset,
        ).take(np.lexsort((offset, sequence_idx)))
        return pa.table(
            {
                "sequence_id": sequence_numbers[:-1] * num_groups + key[0].as_py(),
                "n_tokens": np.bincount(sequence_idx, length).astype(np.int64),
                "ids": to_binary_array(padded_ids, sequence_numbers * sequence_length),
                "pieces": to_list_array(
                    pieces, lengths_to_offsets(pieces_per_sequence)
                ),
            }
        )

    group_id = F.pmod(F.xxhash64(F.lit(seed), "draw"), F.lit(num_groups))
    sequences = (
        texts.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )
    skip_padding = (F.bit_count("n_tokens") == 1) & F.lit(not pad_powers_of_two)
    unpadded_ids = F.substring("ids", 1, ID_BYTES * F.col("n_tokens").cast("int"))
    return sequences.withColumn(
        "ids", F.when(skip_padding, unpadded_ids).otherwise(F.col("ids"))
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        ID_BYTES * F.col(name).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing the longest first and breaking ties by input order.

    A tournament tree stores each bin's remaining capacity in a leaf and the maximum of its children
    in each internal node, so the first bin that fits is found in one traversal from the root.
    """
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while (
            node > 1
            and (max_remaining := max(remaining[node], remaining[node ^ 1]))
            < remaining[node // 2]
        ):
            node //= 2
            remaining[node] = max_remaining
    return bins, offsets
