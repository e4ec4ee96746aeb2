"""Test connected components, the Jaccard join and embedding deduplication against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakepub.llm.arrays import splitmix64, lengths_to_offsets
from lakepub.llm.components import connected_components
from lakepub.llm.jaccard import drop_near_duplicates, jaccard_components
from lakepub.llm.prefixes import prefix_signatures
from lakepub.llm.vector_dedup import find_near_duplicate_vectors
from lakepub.runtime import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    split_on_whitespace,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def get_shingles(text):
    words = split_on_whitespace(text)
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 100)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), edges_per_task=100
    )
    roots = find_connected_components(range(-50, 600), edges)
    assert sorted(actual.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
@pytest.mark.parametrize("class_limits", [(3, 8), (0, 0), (0, 99), ()])
def test_similar_sets_share_a_signature(threshold, class_limits):
    rng = random.Random(2)
    for size in (1, 2, 5, 9, 17, 35, 70, 300):
        sets = [
            {token for token in range(size) if rng.random() > drop_rate}
            | {rng.randrange(2 * size)}
            for drop_rate in (0, 0, 0.02, 0.05, 0.1, 0.1, 0.15, 0.2, 0.2, 0.3, 0.6) * 2
        ]
        counts = Counter(token for tokens in sets for token in tokens)
        shared_tokens = [
            sorted((counts[t], t) for t in tokens if counts[t] > 1) for tokens in sets
        ]
        frequencies, tokens = np.array(
            [entry for row in shared_tokens for entry in row], np.uint64
        ).T
        offsets = lengths_to_offsets(list(map(len, shared_tokens)))
        sizes = np.array(list(map(len, sets)))
        signatures, sig_offsets = prefix_signatures(
            splitmix64(tokens), frequencies, offsets, sizes, threshold, class_limits
        )
        for i, j in find_similar_pairs(sets, threshold):
            assert set(signatures[sig_offsets[i] : sig_offsets[i + 1]]) & set(
                signatures[sig_offsets[j] : sig_offsets[j + 1]]
            )


@pytest.mark.parametrize(
    "layout", [{}, {"class_limits": (2, 9), "block_docs": 7, "shard_bytes": 9000}]
)
def test_jaccard_components_match_brute_force(spark, layout):
    base_text, omitted_text, chain_text = (
        generate_text(seed, 120) for seed in (1, 2, 3)
    )
    unique_words = [f"w{i}" for i in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "b a",
        base_text.upper(),
        *[base_text] * 30,
    ]
    texts += [apply_random_edits(base_text, seed, seed % 5) for seed in range(60)]
    texts += [
        apply_random_edits(omitted_text, seed, 1 + seed % 3) for seed in range(60)
    ]
    texts += [" ".join(chain_text.split()[pos : pos + 60]) for pos in range(0, 60, 5)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:12]),
        " ".join(unique_words[3:]),
    ]
    texts += [f"{base_text} {generate_text(seed, 10 + seed)}" for seed in range(10, 50)]
    random.Random(3).shuffle(texts)
    shingle_sets = list(map(get_shingles, texts))
    roots = find_connected_components(
        range(len(shingle_sets)), find_similar_pairs(shingle_sets, Fraction(4, 5))
    )
    actual = jaccard_components(documents(spark, texts), **layout)
    assert sorted(actual.collect()) == [
        (i, len(shingle_sets[i]), root) for i, root in roots.items()
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    conflicting_cols = {
        name: F.lit(0) for name in ("id", "place", "component_id", "shard", "column_1")
    }
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").withColumns(
        conflicting_cols
    )
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert Counter(row[:2] for row in deduped_docs.collect()) == Counter(
        [rows[0], *rows[4:]]
    )
    assert_rows_equal(drop_near_duplicates(docs, shard_bytes=100), deduped_docs)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_vectors", [512, 16])
def test_vector_deduplication_approximates_brute_force(spark, block_vectors):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(60, 32))
    diffuse_clusters = centroids[rng.integers(1, 60, 300)] + 0.32 * rng.normal(
        size=(300, 32)
    )
    dense_cluster = centroids[0] + 0.05 * rng.normal(size=(100, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                diffuse_clusters,
                dense_cluster,
                diffuse_clusters[:20],
                [centroids[0]] * 50,
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    embeddings = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    actual = sorted(
        find_near_duplicate_vectors(embeddings, block_vectors=block_vectors).collect()
    )
    missed_edges = adjacency.sum(axis=1) - [row.n_links for row in actual]
    assert missed_edges.min() >= 0 and missed_edges.sum() <= 4
    roots = find_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    assert all(roots[row.component_id] == roots[row.vec_id] for row in actual)
    assert (
        sum(row.kept for row in actual) - len(set(roots.values()))
        <= missed_edges.sum() / 2
    )


def test_vector_deduplication_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, None),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
    ]
    rows += [
        (4, [1.0, 2.0, 0.0]),
        (5, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 6),
    ]
    vectors = create_local_dataframe(spark, rows, VECTOR_SCHEMA).withColumns(
        {"id": F.lit("x"), "kept": F.lit("y")}
    )
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(4, 18)]
    assert sorted(find_near_duplicate_vectors(vectors).collect()) == expected
    assert find_near_duplicate_vectors(vectors.limit(0)).count() == 0
