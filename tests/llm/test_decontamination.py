"""Test the FM-index and benchmark contamination search against a brute-force scan."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakepub.llm.decontamination import decontaminate, find_contamination
from lakepub.llm.fm_index import FMIndex
from lakepub.llm.queries import benchmark_contamination
from lakepub.llm.queries_sql import BENCHMARK_HITS
from lakepub.runtime import create_local_dataframe
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lowercase_ascii, generate_text

BENCHMARK_TEXT = "a b c d e f g h i j k l"


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_index_locates_every_occurrence(text, pattern):
    text = [*text, 3, 1, 2]
    index = FMIndex(np.array(text))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 400}])
def test_contamination_matches_brute_force_scan(spark, sizes):
    items = [
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (2, "CAFÉ TIME"),
        (3, None),
        (4, "?!"),
        (None, "one"),
    ]
    items += [(5, "la " * 12), (6, generate_text(1, 40, 3)), (7, "de ba fi")]
    texts = [
        *EDGE_CASE_TEXTS,
        "é A,B;c d e f g h i j! x",
        "a b c d e",
        "f g h i j",
        f"{BENCHMARK_TEXT} {BENCHMARK_TEXT} z {BENCHMARK_TEXT}",
    ]
    texts += [generate_text(seed, 200, 3) for seed in range(20)]
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, items), **sizes
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        words, hit_positions, hit_item_ids = extract_words(row.text), set(), set()
        for item_id, item_words in (
            (item_id, extract_words(text))
            for item_id, text in items
            if extract_words(text)
        ):
            n = min(10, len(item_words))
            ngrams = {
                tuple(item_words[pos : pos + n])
                for pos in range(len(item_words) - n + 1)
            }
            for pos in range(len(words)):
                if tuple(words[pos : pos + n]) in ngrams:
                    hit_positions |= set(range(pos, pos + n))
                    hit_item_ids.add("" if item_id is None else str(item_id))
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(words),
            len(hit_positions),
            sorted(hit_item_ids),
        )
        assert [span.first_word for span in row.spans] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        for span in row.spans:
            span_text = row.text[span.start : span.end]
            assert extract_words(span_text) == words[span.first_word : span.end_word]


def test_decontaminate_preserves_clean_rows_and_conflicting_columns(spark):
    rows = [
        (1, f"é {BENCHMARK_TEXT}. Ünd {BENCHMARK_TEXT}!"),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    conflicting_cols = {name: F.lit(7) for name in ("n_hit", "spans", "column_0")}
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    items = benchmark(spark, [(1, BENCHMARK_TEXT)])
    clean_rows = [(*row, 7, 7, 7) for row in rows[1:]]
    assert (
        decontaminate(docs.withColumns(conflicting_cols), items).collect() == clean_rows
    )
    redacted_docs = decontaminate(docs.withColumns(conflicting_cols), items, cut=True)
    assert redacted_docs.collect() == [(1, "é . Ünd !", 7, 7, 7), *clean_rows]
    assert decontaminate(docs, items.limit(0)).collect() == rows
    assert decontaminate(docs.limit(0), items).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        benchmark_contamination(spark, data_dir), data_dir, BENCHMARK_HITS
    )
