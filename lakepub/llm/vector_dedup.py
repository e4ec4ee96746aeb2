"""Find near-duplicate embeddings with random-hyperplane LSH and exact cosine verification.

Identical vectors are deduplicated first. Each hash table then buckets the rest by the signs of
their projections. Only a short sketch of sign bits is shuffled for every table; full vectors are
sent only to tiles with similar sketches. Each pair is assigned to the first table in which it
collides, so it is counted once, and tiles emit link counts and star edges instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from lakepub.llm.components import connected_components, star_edges
from lakepub.llm.shards import column
from lakepub.llm.tiles import compare_tiles, get_side_indices
from lakepub.scratch import materialize

BUCKET_VECTORS = 128
BLOCK_VECTORS = 512

# Number of leading tables whose sign bits form a vector's sketch, which is sent to every table.
SKETCH_TABLES = 16

# Skip verification when the sketches' Hamming distance is more than this many standard deviations
# above the mean for a pair at the threshold. This drops about one in a million such pairs.
_SKETCH_DEVIATIONS = 5


def choose_lsh_params(
    num_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Choose bits per table to keep buckets small, and a table count to reach ``recall``."""
    num_bits = min(
        max(math.ceil(math.log2(max(num_vectors, 1) / BUCKET_VECTORS)), 4), 31
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Linked vectors have a double-precision cosine similarity of at least ``threshold``. A pair at
    the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. ``component_id`` is the smallest id in the connected component, and that vector
    is kept. Buckets larger than ``block_vectors`` are split into blocks, and all pairs of blocks
    are compared.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked; neither are vectors of different dimensions. Rows are deduplicated by id, keeping the
    greatest valid vector. Rows with a null id are dropped. Empty input produces empty output.
    Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise InvalidJobError(
            "the threshold and the recall must lie strictly between 0 and 1"
        )
    vector = column(vector_column)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = materialize(
        vectors.select(
            column(id_column).cast("long").alias("id"),
            F.when(is_valid, vector).alias("vector"),
        )
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("digest", F.unhex(F.md5(F.col("vector").cast("string"))))
    )
    distinct = materialize(
        rows.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    num_bits, num_tables = choose_lsh_params(distinct.count(), threshold, recall)
    sketches = materialize(
        _compute_sketches(distinct.select("id", "vector"), num_bits, num_tables, seed)
    )
    sketch_bits = num_bits * min(num_tables, SKETCH_TABLES)
    tiles = _filter_candidate_tiles(
        _build_bucket_tiles(sketches, block_vectors), sketch_bits, threshold
    )
    items = distinct.drop("digest").join(sketches, "id")
    matches = materialize(
        compare_tiles(
            tiles,
            items,
            lambda tile: _verify_candidates(tile, threshold),
            "id long, links long, root long",
        )
    )
    roots = connected_components(matches.select("id", "root")).withColumnRenamed(
        "node", "id"
    )

    results_by_digest = (
        distinct.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(roots, "id", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    component = F.coalesce("root", "id")
    return rows.join(results_by_digest, "digest", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to prevent overflow while preserving cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_sketches(
    vectors: DataFrame, num_bits: int, num_tables: int, seed: int
) -> DataFrame:
    """Compute each vector's ``keys``: its bucket key in every hash table."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = from_list_array(batch["vector"])
            keys = np.zeros((batch.num_rows, num_tables), np.int32)
            for dim in np.unique(np.diff(offsets)):
                rows = np.flatnonzero(np.diff(offsets) == dim)
                matrix = _rescale_vectors(values[offsets[rows, None] + np.arange(dim)])
                rng = np.random.default_rng([seed, dim])
                for table in range(num_tables):
                    signs = matrix @ rng.standard_normal((dim, num_bits)) > 0
                    keys[rows, table] = signs @ (1 << np.arange(num_bits))
            keys = to_list_array(
                keys.ravel(), num_tables * np.arange(batch.num_rows + 1)
            )
            yield pa.record_batch({"id": batch["id"], "keys": keys})

    return vectors.mapInArrow(sketch_partition, "id long, keys array<int>")


def _build_bucket_tiles(sketches: DataFrame, block_vectors: int) -> DataFrame:
    """Collect the ``members`` of each block pair (``low``, ``high``) within each bucket."""
    sketch = F.slice("keys", 1, SKETCH_TABLES).alias("keys")
    postings = sketches.select(
        "id", sketch, F.posexplode("keys").alias("table", "bucket")
    )
    block_counts = postings.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / block_vectors).alias("blocks")
    )
    # Few buckets need multiple blocks. Materialize them so Spark can broadcast them if small.
    oversized_buckets = materialize(block_counts.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    replicated = postings.join(
        oversized_buckets, ["table", "bucket"], "left"
    ).withColumns(
        {
            "block": F.pmod(F.hash("id"), num_blocks),
            "partner": F.explode(F.sequence(F.lit(0), num_blocks - 1)),
        }
    )
    tile_keys = ["table", "bucket", "low", "high"]
    return (
        replicated.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list(F.struct("id", "block", "keys")).alias("members"))
        .filter(F.size("members") > 1)
    )


def _filter_first_collisions(
    keys: np.ndarray, table: int, a: np.ndarray, b: np.ndarray
):
    """Keep the row pairs (a, b) that do not collide in any table before ``table``."""
    for table_keys in keys.T[:table]:
        no_collision = table_keys[a] != table_keys[b]
        a, b = a[no_collision], b[no_collision]
    return a, b


def _filter_candidate_tiles(
    tiles: DataFrame, sketch_bits: int, threshold: float
) -> DataFrame:
    """Prune tiles to the members of pairs with similar sketches and no earlier collision."""
    mismatch_prob = math.acos(threshold) / math.pi
    max_distance = sketch_bits * mismatch_prob + _SKETCH_DEVIATIONS * math.sqrt(
        sketch_bits * mismatch_prob * (1 - mismatch_prob)
    )

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blocks, keys = batch["members"].flatten().flatten()
            ids, blocks = ids.to_numpy(), blocks.to_numpy()
            keys = from_list_array(keys)[0].reshape(len(ids), -1)
            offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            candidates = []
            for i, tile in enumerate(batch.drop_columns("members").to_pylist()):
                members = np.arange(offsets[i], offsets[i + 1])
                left, right = (
                    members[blocks[members] == tile[side]] for side in ("low", "high")
                )
                similarity = (
                    _sign_matrix(keys[left], sketch_bits)
                    @ _sign_matrix(keys[right], sketch_bits).T
                )
                a, b = np.nonzero(similarity >= sketch_bits - 2 * max_distance)
                a, b = left[a], right[b]
                a, b = _filter_first_collisions(
                    keys, tile["table"], a[a != b], b[a != b]
                )
                if len(a):
                    candidates.append(
                        tile | {"left": ids[np.unique(a)], "right": ids[np.unique(b)]}
                    )
            if candidates:
                yield pa.RecordBatch.from_pylist(candidates)

    schema = "table long, bucket long, low long, high long, left array<long>, right array<long>"
    return tiles.mapInArrow(filter_partition, schema)


def _sign_matrix(keys: np.ndarray, sketch_bits: int) -> np.ndarray:
    """Unpack sketches to +1/-1 rows with dot product ``sketch_bits`` - 2 * Hamming distance."""
    shifts = np.arange(sketch_bits // keys.shape[1], dtype=np.int32)
    return (
        ((keys[:, :, None] >> shifts & 1) * 2 - 1)
        .reshape(len(keys), sketch_bits)
        .astype(np.float32)
    )


def _verify_candidates(
    members: pa.StructArray, threshold: float
) -> dict[str, np.ndarray]:
    """Check exact cosines and return each linked member's link count and root within the tile."""
    left, right = get_side_indices(members)
    tile = members.field("tile")[0].as_py()
    ids = members.field("id").to_numpy()
    copies = members.field("copies").to_numpy()
    values, offsets = from_list_array(members.field("vector"))
    dims = np.diff(offsets)
    vectors = np.zeros((len(ids), dims.max()))
    vectors.flat[concat_ranges(np.arange(len(ids)) * dims.max(), dims)] = values
    vectors = _rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])

    a, b = np.nonzero(cosines >= threshold)
    a, b = left[a], right[b]
    is_valid_pair = (dims[a] == dims[b]) & ((a < b) | (tile["low"] != tile["high"]))
    keys = from_list_array(members.field("keys"))[0].reshape(len(ids), -1)
    a, b = _filter_first_collisions(
        keys, tile["table"], a[is_valid_pair], b[is_valid_pair]
    )
    links = np.bincount(np.append(a, b), copies[np.append(b, a)], len(ids)).astype(
        np.int64
    )
    roots = ids.copy()
    leaf_indices, root_indices = star_edges(a, b)
    roots[leaf_indices] = ids[root_indices]
    return {"id": ids[links > 0], "links": links[links > 0], "root": roots[links > 0]}
