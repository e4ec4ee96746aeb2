"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across all documents, pre-aggregating by shard. Most occur once and can't
   contribute to an overlap, so documents with too many unique shingles are pruned here.
2. Deduplicate identical sets, keeping one representative of each.
3. Treat representatives that share a prefix signature (see ``prefixes``) as candidates. Verify
   each against one pivot first, which connects a family of near-duplicates in linear time.
4. Verify the remaining unconnected candidates, one pair of blocks at a time. A pair is skipped
   only if it is known to be connected, so the components match those of the full join.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.llm import arrays
from lakepub.llm.components import connected_components, star_edges
from lakepub.llm.prefixes import (
    CLASS_LIMITS,
    min_overlap,
    prefix_signatures,
    shingle_sets,
)
from lakepub.llm.shards import SHARD_BYTES, select_id_and_text, estimate_shards_and_skew
from lakepub.llm.tiles import compare_tiles, join_aggregate, get_side_indices
from lakepub.llm.words import get_utf8_buffers
from lakepub.runtime import session_settings
from lakepub.scratch import materialize

BLOCK_DOCS = 512
BLOCK_TOKENS = 1 << 18

# Overlaps are computed as products of binary matrices, in chunks of this many cells.
_MATRIX_CELLS = 1 << 22

_COUNTS_SCHEMA = "origin long, range long, keys binary, counts binary"
_SETS_SCHEMA = "id long, size long, fingerprint binary, shared long, tokens binary, signatures array<long>"

# Each step is materialized, so Spark need not keep its shuffle files for recovery.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_docs: int = BLOCK_DOCS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    counts as a single shingle. Documents are connected if their sets have a Jaccard similarity of
    at least ``threshold``, and ``component_id`` is the smallest id in the connected component.
    Shingles are compared by 64-bit hash. The last three parameters only affect how the work is
    partitioned.

    A null or wordless text has an empty set and matches nothing. Rows with the same id are
    deduplicated, keeping the lexicographically greatest text. Rows with a null id are dropped
    because an edge can't reference them. Empty input gives empty output, and other columns are
    ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise InvalidJobError(
            "the threshold must lie in (0, 1] and a shingle must have a word"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs, id_column, text_column).filter(
        F.isnotnull("doc_id")
    )
    num_shards, is_skewed = estimate_shards_and_skew(texts, shard_bytes)
    if is_skewed:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sets = materialize(
            _compute_set_signatures(
                texts, num_shards, threshold_ratio, shingle_words, class_limits
            )
        )
        fingerprinted = sets.filter(F.isnotnull("fingerprint"))
        min_ids = fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("first"))
        members = materialize(
            join_aggregate(fingerprinted, min_ids, "fingerprint").select("id", "first")
        )
        token_sets = sets.filter(F.col("shared") > 0)
        representatives = members.filter(F.col("id") == F.col("first"))
        signatures = materialize(
            token_sets.drop("tokens", "fingerprint").join(representatives, "id", "semi")
        )
        roots = connected_components(
            _find_similarity_edges(signatures, token_sets, threshold_ratio, block_docs)
        )

    components = members.join(roots.withColumnRenamed("node", "first"), "first", "left")
    return sets.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component: the smallest id, with its greatest text.

    All rows with a null id are kept. Input columns are preserved, regardless of their names. See
    :func:`jaccard_components` for ``options`` and other edge cases.
    """
    components = jaccard_components(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    columns_by_name = dict(zip(docs.columns, map(F.col, aliases)))
    aliased = docs.toDF(*aliases).withColumn(
        "doc_id", columns_by_name[id_column].cast("long")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        columns_by_name[text_column].desc()
    )
    representatives = aliased.filter(F.isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "anti"
    )
    deduplicated = representatives.withColumn(
        "place", F.row_number().over(dedup_window)
    ).filter(F.col("place") == 1)
    null_id_rows = aliased.filter(F.isnull("doc_id"))
    return (
        deduplicated.select(*aliases)
        .union(null_id_rows.select(*aliases))
        .toDF(*docs.columns)
    )


def _compute_set_signatures(
    texts: DataFrame,
    num_shards: int,
    threshold: Fraction,
    shingle_words: int,
    class_limits: tuple[int, ...],
) -> DataFrame:
    """Compute each document's set ``size``, and a ``fingerprint`` if the set could have a match.

    The first document with a given fingerprint in each shard also carries the ``tokens`` it shares
    with other documents, their count as ``shared``, and its ``signatures``.
    """
    # Tokens are counted by hash prefix: the range bits plus 32 more. A prefix collision only
    # overestimates frequency, so the token ordering remains valid.
    range_bits = (num_shards - 1).bit_length()

    def shingle_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "descending")])
        shard = shard.filter(arrays.run_start_mask(shard["doc_id"].to_numpy()))
        return shard["doc_id"].to_numpy(), *shingle_sets(
            shard["text"].combine_chunks(), shingle_words
        )

    def count_shard_tokens(key: tuple, shard: pa.Table) -> pa.Table:
        keys, counts = arrays.run_length_encode(
            shingle_shard(shard)[1] >> (32 - range_bits)
        )
        ranges, lengths = arrays.run_length_encode((keys >> 32).astype(np.int64))
        return _pack_counts(
            np.full(len(ranges), key[0].as_py()), ranges, keys, counts, lengths
        )

    def sum_range_counts(table: pa.Table) -> pa.Table:
        keys, counts, offsets = _unpack_counts(table)
        order = arrays.stable_argsort(keys)
        shards_per_key = arrays.run_length_encode(keys[order])[1]
        totals = np.empty(len(keys), np.int64)
        sums = arrays.row_sums(
            counts[order], arrays.lengths_to_offsets(shards_per_key), np.int64
        )
        totals[order] = np.repeat(sums, shards_per_key)
        is_shared = totals > 1
        lengths = arrays.row_sums(is_shared, offsets, np.int64)
        global_counts = _pack_counts(
            table["origin"], table["range"], keys[is_shared], totals[is_shared], lengths
        )
        return global_counts.filter(lengths > 0)

    def compute_shard_signatures(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        ids, tokens, doc_idx = shingle_shard(shard)
        keys, totals, _ = _unpack_counts(global_counts.sort_by("range"))
        frequency = np.append(totals, 1)[
            arrays.find_sorted(keys, tokens >> (32 - range_bits))
        ]
        sizes = np.bincount(doc_idx, minlength=len(ids))
        shared_counts = np.bincount(doc_idx[frequency > 1], minlength=len(ids))
        can_match = (shared_counts > 0) & (
            shared_counts >= min_overlap(sizes, threshold)
        )
        tokens, frequency, doc_idx = (
            values[can_match[doc_idx]] for values in (tokens, frequency, doc_idx)
        )

        fingerprints, is_first = _compute_fingerprints(tokens, doc_idx, len(ids))
        shared_idx = np.flatnonzero(is_first[doc_idx] & (frequency > 1))
        sort_key = (
            doc_idx[shared_idx] * (frequency.max(initial=0) + 1) + frequency[shared_idx]
        )
        shared_idx = shared_idx[arrays.stable_argsort(sort_key)]
        offsets = arrays.lengths_to_offsets(
            np.bincount(doc_idx[shared_idx], minlength=len(ids))
        )
        signatures, signature_offsets = prefix_signatures(
            tokens[shared_idx],
            frequency[shared_idx],
            offsets,
            sizes,
            threshold,
            class_limits,
        )
        return pa.table(
            {
                "id": ids,
                "size": sizes,
                "fingerprint": pc.if_else(can_match, fingerprints, None),
                "shared": np.diff(offsets),
                "tokens": arrays.to_binary_array(tokens[shared_idx], offsets),
                "signatures": arrays.to_list_array(
                    signatures.view(np.int64), signature_offsets
                ),
            }
        )

    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
    sharded = texts.withColumn("shard", shard_id).groupBy("shard")
    partial_counts = sharded.applyInArrow(count_shard_tokens, _COUNTS_SCHEMA)
    global_counts = partial_counts.groupBy("range").applyInArrow(
        sum_range_counts, _COUNTS_SCHEMA
    )
    return sharded.cogroup(global_counts.groupBy("origin")).applyInArrow(
        compute_shard_signatures, _SETS_SCHEMA
    )


def _compute_fingerprints(
    tokens: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a 128-bit hash of each document's set, and a mask of each set's first occurrence."""
    sums = np.zeros((num_docs, 2), np.uint64)
    np.add.at(sums[:, 0], doc_idx, tokens)
    np.add.at(sums[:, 1], doc_idx, arrays.splitmix64(tokens))
    is_first = np.zeros(num_docs, bool)
    is_first[np.unique(sums, axis=0, return_index=True)[1]] = True
    return arrays.to_binary_array(sums.ravel(), 2 * np.arange(num_docs + 1)), is_first


def _pack_counts(
    origins, ranges, keys: np.ndarray, counts: np.ndarray, lengths
) -> pa.Table:
    """Pack keys and their counts into one row per source shard and key range."""
    offsets = arrays.lengths_to_offsets(lengths)
    keys = arrays.to_binary_array(keys.astype(np.uint32), offsets)
    counts = arrays.to_binary_array(
        np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
    )
    return pa.table(
        {"origin": origins, "range": ranges, "keys": keys, "counts": counts}
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the output of :func:`_pack_counts` into keys, counts and row offsets."""
    low_bits, offsets = _unpack_binary(table["keys"].combine_chunks(), np.uint32)
    keys = (
        np.repeat(table["range"].to_numpy().astype(np.uint64) << 32, np.diff(offsets))
        | low_bits
    )
    return keys, _unpack_binary(table["counts"].combine_chunks(), np.uint32)[0], offsets


def _unpack_binary(packed: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_utf8_buffers(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _find_similarity_edges(
    signatures: DataFrame, token_sets: DataFrame, threshold: Fraction, block_docs: int
) -> DataFrame:
    """Return edges with the same connected components as all similar pairs in ``signatures``."""
    items = token_sets.select("id", "size", "tokens")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return compare_tiles(
            tiles,
            items,
            lambda tile: _verify_candidates(tile, threshold),
            "other long, id long",
        )

    assignments = materialize(_assign_pivots(signatures, threshold, block_docs))
    non_pivots = assignments.filter(F.col("id") != F.col("pivot")).groupBy(
        "pivot", "block"
    )
    pivot_tiles = non_pivots.agg(
        F.array("pivot").alias("left"), F.collect_list("id").alias("right")
    )
    pivot_edges = materialize(verify_tiles(pivot_tiles))

    matches_pivot = F.isnotnull("other") | (F.col("id") == F.col("pivot"))
    families = assignments.join(pivot_edges, "id", "left").select(
        "id",
        "block",
        "can_be_smaller",
        F.struct("pivot", matches_pivot.alias("joined")).alias("family"),
    )
    postings = signatures.join(families, "id").select(
        *families.columns, F.explode("signatures").alias("signature")
    )
    return pivot_edges.union(verify_tiles(_build_candidate_tiles(postings)))


def _assign_pivots(
    signatures: DataFrame, threshold: Fraction, block_docs: int
) -> DataFrame:
    """Assign each candidate a ``pivot`` from among the sets it shares a signature with.

    The set with the lowest fraction of unique tokens is chosen as the most typical. Each pivot's
    candidates are hash-partitioned into blocks of bounded size.
    """
    size, shared = F.col("size"), F.col("shared")
    # The smaller set of a similar pair has at least 2t / (1 + t) of its tokens in the other.
    can_be_smaller = (
        shared * (threshold.numerator + threshold.denominator)
        >= 2 * threshold.numerator * size
    )
    postings = signatures.select(
        "id",
        size,
        shared,
        can_be_smaller.alias("can_be_smaller"),
        F.explode("signatures").alias("signature"),
    )
    unique_fraction = (size - shared) / size
    pivots = (
        postings.filter("can_be_smaller")
        .groupBy("signature")
        .agg(F.min(F.struct(unique_fraction, F.col("id"))).alias("best"))
    )
    assignments = materialize(
        join_aggregate(postings, pivots, "signature")
        .groupBy("id", "shared", "can_be_smaller")
        .agg(F.min("best")["id"].alias("pivot"))
    )
    blocks_needed = F.greatest(F.count("*") / block_docs, F.sum(shared) / BLOCK_TOKENS)
    block_counts = assignments.groupBy("pivot").agg(
        F.ceil(blocks_needed).alias("blocks")
    )
    block_id = F.pmod(F.hash("id"), "blocks").alias("block")
    return join_aggregate(assignments, block_counts, "pivot").select(
        "id", "can_be_smaller", "pivot", block_id
    )


def _build_candidate_tiles(postings: DataFrame) -> DataFrame:
    """Build tiles covering every pair that shares a signature, unless both match the same pivot."""
    family = F.col("family")
    partner = F.col("partner")
    label = F.when(family["joined"], family["pivot"]).otherwise(F.col("id"))
    unresolved_signatures = (
        postings.groupBy("signature")
        .agg(
            ((F.min(label) < F.max(label)) & F.max("can_be_smaller")).alias("unsettled")
        )
        .filter("unsettled")
    )
    posting_blocks = materialize(
        join_aggregate(postings, unresolved_signatures, "signature", "semi")
        .repartition("signature", "family", "block")
        .groupBy("signature", "family", "block")
        .agg(
            F.sort_array(F.collect_set("id")).alias("left"),
            F.max("can_be_smaller").alias("any_smaller"),
        )
    )
    # Pair families before pairing their blocks, to avoid self-joining an already connected family.
    partners = posting_blocks.select("signature", family.alias("partner")).distinct()
    left_blocks = join_aggregate(posting_blocks, partners, "signature").filter(
        (family < partner) | ((family == partner) & ~family["joined"])
    )
    right_blocks = posting_blocks.toDF(
        "signature", "partner", "partner_block", "right", "partner_smaller"
    )
    return (
        left_blocks.join(right_blocks, ["signature", "partner"])
        .filter((family != partner) | (F.col("block") <= F.col("partner_block")))
        .filter(F.col("any_smaller") | F.col("partner_smaller"))
        .groupBy("family", "block", "partner", "partner_block")
        .agg(*(_union_arrays(side) for side in ("left", "right")))
    )


def _union_arrays(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column))).alias(array_column)


def _verify_candidates(
    members: pa.StructArray, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return a tile's similar pairs if fewer than its members, else star edges per component."""
    left, right = get_side_indices(members)
    ids = members.field("id").to_numpy()
    sizes = members.field("size").to_numpy()
    tokens, offsets = _unpack_binary(members.field("tokens"), np.uint64)
    order = arrays.stable_argsort(tokens)
    doc_freqs = arrays.run_length_encode(tokens[order])[1]
    member_idx = arrays.lengths_to_row_indices(np.diff(offsets))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]

    overlap = np.zeros((len(left), len(right)), np.int64)
    token_offsets = arrays.lengths_to_offsets(doc_freqs)
    chunk_size = _MATRIX_CELLS // len(ids)
    for start in range(0, len(doc_freqs), chunk_size):
        token_idx = arrays.lengths_to_row_indices(doc_freqs[start : start + chunk_size])
        incidence = np.zeros((len(ids), token_idx[-1] + 1), np.float32)
        incidence[
            member_idx[token_offsets[start] : token_offsets[start] + len(token_idx)],
            token_idx,
        ] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)

    union = sizes[left, None] + sizes[right] - overlap
    is_similar = (overlap * threshold.denominator >= union * threshold.numerator) & (
        left[:, None] != right
    )
    rows, columns = np.nonzero(is_similar)
    edges = ids[left[rows]], ids[right[columns]]
    return dict(
        zip(("other", "id"), edges if len(rows) < len(ids) else star_edges(*edges))
    )
