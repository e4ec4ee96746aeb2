"""Distributed connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.llm.tiles import join_aggregate
from lakepub.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    graph_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node; a root is its component's smallest id.

    ``graph_df`` is an edge list with two columns of non-null integer ids. Each iteration links
    nodes to their smallest neighbours, then runs path compression within partitions of about
    ``edges_per_task`` edges. The minima use partial aggregation and the joins can be split, so a
    high-degree node doesn't overload one task. Each iteration is materialised in the shared
    scratch directory.
    """
    id_cols = graph_df.columns
    edges_df = graph_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("root")))
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        stars_df = _small_star(_large_star(edges_df)).distinct()
        edges_df = materialize(
            stars_df.repartition(num_partitions).mapInArrow(
                _compress_paths, "node long, root long"
            )
        )
        if _is_star_forest(edges_df):
            return edges_df


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning the non-root nodes and their roots (smallest ids)."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _with_min_neighbor(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``least``, the smallest lower-id neighbour of the ``join_key`` endpoint, or null."""
    min_neighbors_df = edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return join_aggregate(edges_df, min_neighbors_df, join_key, "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges_df, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbor(edges_df, "node").select(
        relinked_node.alias("node"), F.col("least").alias("root")
    )


def _compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, roots = star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("roots")).union(
        edges_df.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("roots") > 0) & (F.col("edges") > 1)).count() == 0
