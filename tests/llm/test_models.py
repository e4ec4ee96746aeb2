"""Test the GRU language model and the co-trained quality classifier on synthetic corpora."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakepub.llm import gru
from lakepub.llm.arrays import lengths_to_offsets
from lakepub.llm.gru import Architecture, Network
from lakepub.llm.language_model import score_documents, train_language_model
from lakepub.llm.quality import co_train, filter_by_quality, score_quality
from lakepub.llm.queries import (
    document_quality,
    language_model_scores,
    train_quality_model,
)
from lakepub.runtime import create_local_dataframe
from lakepub.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)

TINY_ARCHITECTURE = Architecture(classes=2, class_size=3, embedding=3, hidden=4)
DOC_SCHEMA = "doc_id long, text string, source string"


def make_quality_labels():
    return {"quality": F.col("quality") == 1}


@pytest.fixture
def network():
    n_weights = sum(map(math.prod, TINY_ARCHITECTURE.shapes()))
    return Network(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.7, n_weights)
    )


def test_gradient_matches_finite_differences(network):
    symbols = np.array([1, 4, 5, 0, 2, 2, 3])
    offsets = np.array([0, 3, 4, 7])
    inputs = np.append(network.inputs_for(symbols, offsets), 0).reshape(2, 4).T
    targets = np.append(symbols, -1).reshape(2, 4).T
    _, gradient = network.backpropagate(
        np.ones((TINY_ARCHITECTURE.hidden, 2)), inputs, targets
    )

    def compute_loss(delta):
        return (
            -Network(TINY_ARCHITECTURE, network.weights + delta)
            .log_likelihoods(symbols, offsets)
            .sum()
        )

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_probabilities_sum_to_one_and_hidden_state_persists_across_windows(
    network, monkeypatch
):
    trigrams = np.array(
        list(product(range(TINY_ARCHITECTURE.symbols), repeat=3))
    ).ravel()
    assert np.exp(
        network.log_likelihoods(trigrams, np.arange(0, 649, 3))
    ).sum() == pytest.approx(1)
    offsets = lengths_to_offsets([1, 400, 7, 240])
    expected = network.log_likelihoods(trigrams, offsets)
    monkeypatch.setattr(gru, "SCORING_WINDOW", 5)
    assert network.log_likelihoods(trigrams, offsets) == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_words", [10**5, 20])
def test_counts_and_base_scores_are_exact(spark, broadcast_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "One",
        *(generate_text(seed, 80) for seed in range(30)),
    ]
    model = train_language_model(
        documents(spark, train_texts), broadcast_words=broadcast_words
    )
    counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), ""]
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    texts = [*train_texts, "never seen " + "x" * 4999 + "y", generate_text(99, 300)]
    docs = documents(spark, texts).withColumns(
        {name: F.lit(None).cast("long") for name in ("doc_id", "row", "score")}
    )
    scored_rows = score_documents(docs, model, keep=docs.columns).collect()
    assert Counter(row.text for row in scored_rows) == Counter(texts)
    for row in scored_rows:
        frequencies = [counts[token] for token in [*split_on_whitespace(row.text), ""]]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )


def test_network_learns_word_order(spark):
    cycle = [f"w{i}" for i in range(20)] * 12
    texts = [" ".join(cycle[seed % 20 : 100 + seed // 3]) for seed in range(400)]
    model = train_language_model(documents(spark, texts).coalesce(2))
    test_docs = documents(spark, [" ".join(cycle[:90]), " ".join(reversed(cycle[:90]))])
    ordered_row, reversed_row = (
        score_documents(test_docs, model).orderBy("doc_id").collect()
    )
    assert reversed_row.score < ordered_row.base_score < 4 * ordered_row.score


def test_language_model_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, ["a b"]), model).collect()
    assert row[1:4] == (3, 0, 0) and row.score == pytest.approx(3 * math.log10(1 / 256))
    assert score_documents(documents(spark, []), model).count() == 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_co_training_propagates_labels_between_views(spark):
    # Labelled spam comes from one source and contains "jackpot". That source also uses "lottery",
    # and a second source uses "jackpot". Both can only be learned by exchanging pseudo-labels.
    templates = [
        ("", "news"),
        ("", "blog"),
        ("jackpot", "casino"),
        ("lottery", "casino"),
        ("jackpot", "bets"),
    ]
    template_ids = [0, 1, 2, 2] * 60 + random.Random(1).choices(range(5), k=1000)
    rows = [
        (
            n,
            f"{generate_text(n, 60, 30)} {templates[template_id][0]}",
            templates[template_id][1],
        )
        for n, template_id in enumerate(template_ids)
    ]
    labels = create_local_dataframe(
        spark,
        [(n, int(template_ids[n] < 2)) for n in range(240)],
        "doc_id long, quality int",
    )
    test_docs = create_local_dataframe(
        spark,
        [
            (1, generate_text(1, 60, 30) + " lottery", "new"),
            (2, generate_text(1, 60, 30), "bets"),
        ],
        DOC_SCHEMA,
    )
    models = [
        co_train(
            create_local_dataframe(spark, rows, DOC_SCHEMA),
            labels,
            make_quality_labels(),
            ["source"],
            n,
        )
        for n in (0, 2)
    ]
    scores_before, scores_after = (
        [row.quality_score for row in score_quality(test_docs, m).collect()]
        for m in models
    )
    assert min(models[1].pseudo_labels.values()) > 100
    assert (
        min(scores_before) > 0.9
        and scores_after[0] < 0.5
        and scores_after[1] < scores_before[1] - 0.05
    )


def test_classifier_distinguishes_repeated_stem_from_single_occurrence(spark):
    # Every synthetic document contains the same stem, in word forms unique to that document.
    def make_row(doc_id):
        word_forms = [f"gambl{doc_id}x{i}" for i in range(1 if doc_id % 4 else 3)]
        return (
            doc_id,
            " ".join([generate_text(doc_id, 40 + doc_id % 41, 30), *word_forms]),
            None,
        )

    train_docs, test_docs = (
        create_local_dataframe(spark, map(make_row, ids), DOC_SCHEMA)
        for ids in (range(200), range(200, 240))
    )
    labels = train_docs.select(
        "doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality")
    )
    accepted_docs = filter_by_quality(
        test_docs, co_train(train_docs, labels, make_quality_labels(), [], exchanges=0)
    ).collect()
    assert sorted(doc.doc_id for doc in accepted_docs) == [
        n for n in range(200, 240) if n % 4
    ]


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 4 > 0"))
    rows = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([(row.quality_score >= 0.5) == row.quality for row in rows]) > 0.96
    assert np.mean([(row.safety_score < 0.5) == row.toxic for row in rows]) > 0.93
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) > 0.97
    assert model.criteria["quality"].teachers == ("content",)
    assert document_quality(spark, sample_dir).count() == docs.count()


def test_classifier_handles_edge_cases(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a", "b"), (3, "One", None)]
    docs = create_local_dataframe(spark, rows, DOC_SCHEMA).withColumns(
        {n: F.lit(1) for n in ("kept", "id", "metadata")}
    )
    labels = create_local_dataframe(
        spark,
        [(0, 1), (3, 1), (3, 1), (4, None), (None, 0), (99, 0)],
        "doc_id long, quality int",
    )
    for train_labels in (labels, labels.limit(0)):
        model = co_train(
            docs, train_labels, make_quality_labels(), ["source", "id"], exchanges=1
        )
        assert filter_by_quality(docs, model).collect() == docs.collect()
    empty_docs = docs.limit(0)
    assert (
        filter_by_quality(
            empty_docs,
            co_train(empty_docs, labels, make_quality_labels(), [], exchanges=1),
        ).count()
        == 0
    )
