"""Test encoding, section counts, the token store and packing against full-text tokenization."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from lakepub.errors import InvalidJobError
from lakepub.llm.arrays import lengths_to_offsets, stable_argsort
from lakepub.llm.grammar import compress
from lakepub.llm.packing import first_fit_decreasing, pack_documents, unpack_pieces
from lakepub.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lakepub.llm.shards import ROW_BYTES
from lakepub.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_section_tokens,
    field_sections,
    line_sections,
)
from lakepub.llm.token_store import (
    read_token_ranges,
    read_token_store,
    write_token_store,
)
from lakepub.llm.tokenizing import PieceEncoder, tokenizer_path
from lakepub.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    encode,
    generate_text,
    load_tokenizer,
)

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed * 3) for seed in range(60))]
# Include a null ID, a duplicate row and two different texts with the same ID.
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3]), (4, "another text")]
FRAGMENTS = [*" \n\t\r  ́'sé1.A🙂", *",-_$|<", "  ", "the", "<|endoftext|>"]


def unpack_token_ids(data) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def cluttered(spark):
    conflicting_cols = {
        name: F.lit("x") for name in ("ids", "start", "group", "part", "length")
    }
    return create_local_dataframe(spark, ROWS, "doc_id long, text string").withColumns(
        conflicting_cols
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_piecewise_encoding_matches_full_text_encoding(name):
    encoder = PieceEncoder(
        load_tokenizer(name).to_str(), with_spans=True, cache_bytes=2000
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, offsets, spans = encoder.encode(pa.array(texts))
        char_offsets = lengths_to_offsets([len(text) for text in texts])
        for text, start, end, char_offset in zip(
            texts, offsets, offsets[1:], char_offsets
        ):
            expected = encode(name, text)
            assert ids[start:end].tolist() == expected.ids
            assert list(map(tuple, spans[start:end] - char_offset)) == expected.offsets

    assert_encodings_match()


def test_tokenizer_with_prepend_normalizer_encodes_full_text():
    tokenizer = Tokenizer.from_str(load_tokenizer(BYTE_TOKENIZER).to_str())
    tokenizer.normalizer = normalizers.Prepend("_")
    ids = (
        PieceEncoder(tokenizer.to_str(), with_spans=False)
        .encode(pa.array(["a b c"]))
        .ids
    )
    assert ids.tolist() == tokenizer.encode("a b c").ids


@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 9, 2**64 - 1)))
def test_stable_argsort_matches_numpy(keys):
    keys = np.array(keys, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(spark, rule):
    texts = [*EDGE_CASE_TEXTS[3:8], "international understanding"]
    lengths = [2, 0, 3, 4, 9, 1]
    sections = F.array(*(F.struct(F.lit("cut"), F.lit(length)) for length in lengths))
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    rows = count_section_tokens(
        documents(spark, texts), F.col("text"), sections, tokenizer_file, rule
    ).collect()
    for doc_id, text in enumerate(texts):
        char_to_section = np.repeat(
            range(len(lengths) + 1), [*lengths, len(text)]
        ).tolist()
        token_counts = Counter()
        weighted_counts = Counter()
        crossing_counts = Counter()
        for start, end in encode(BYTE_TOKENIZER, text).offsets:
            overlaps = Counter(char_to_section[start:end])
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            token_counts[section_by_rule[rule]] += 1
            weighted_counts.update(
                {
                    section: n_chars / (end - start)
                    for section, n_chars in overlaps.items()
                }
            )
            crossing_counts.update(list(overlaps) if len(overlaps) > 1 else [])
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert sum(row.n_chars for row in doc_rows) == len(text)
        for row in doc_rows:
            index = row.section_index
            assert (row.n_tokens, row.n_crossing) == (
                token_counts[index],
                crossing_counts[index],
            )
            assert row.weighted_tokens == pytest.approx(weighted_counts[index])
            assert row.doc_tokens == token_counts.total()


def test_line_token_counts_sum_to_document_totals_on_edge_cases(cluttered):
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    keep_cols = ["doc_id", "start"]
    counts = count_section_tokens(
        cluttered, *line_sections(), tokenizer_file, keep=keep_cols
    ).collect()
    assert len(counts) == sum((text or "").count("\n") + 1 for _, text in ROWS)
    expected = Counter(
        (doc_id, len(encode(WORD_TOKENIZER, text))) for doc_id, text in ROWS
    )
    assert (
        Counter((r.doc_id, r.doc_tokens) for r in counts if r.section == "title")
        == expected
    )
    assert sum(r.n_tokens for r in counts) == sum(n for _, n in expected.elements())
    assert (
        count_section_tokens(
            cluttered.limit(0), *line_sections(), tokenizer_file
        ).count()
        == 0
    )


def test_fields_are_concatenated_before_tokenization(spark):
    docs = create_local_dataframe(
        spark,
        [(1, "inter", None, "national law")],
        "doc_id long, a string, b string, c string",
    )
    sections = field_sections(["a", "b", "c"], separator="")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    counts = count_section_tokens(docs, *sections, tokenizer_file).select(
        "section", "n_tokens", "n_crossing"
    )
    assert counts.collect() == [("a", 0, 1), ("b", 0, 0), ("c", 2, 1)]
    with pytest.raises(InvalidJobError):
        count_section_tokens(docs, *sections, tokenizer_file, rule="any")


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1), st.data())
def test_grammar_round_trip_and_random_access(docs, data):
    docs = [[*doc, 70_000] * 3 for doc in docs]
    ids = np.concatenate(docs).astype("<u4")
    grammar, symbols, offsets = compress(
        ids, lengths_to_offsets([len(doc) for doc in docs])
    )
    assert [
        grammar.decode(symbols[a:b]).tolist() for a, b in zip(offsets, offsets[1:])
    ] == docs
    start, end = sorted(data.draw(st.integers(0, len(ids) + 3)) for _ in range(2))
    assert grammar.extract(symbols, start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("alphabet", [0, 70_000])
def test_grammar_nests_rules_at_either_symbol_width(alphabet):
    ids = np.append(np.arange(alphabet), np.tile([5, 6, 7, 7, 7, 8], 5000)).astype(
        "<u4"
    )
    grammar, symbols, _ = compress(ids, np.array([0, len(ids)]))
    assert len(symbols) < alphabet + 2000 and grammar.rule_lengths.max() > 16
    assert np.array_equal(grammar.decode(symbols), ids)


def test_token_store_round_trip(spark, cluttered, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(
        cluttered, path, tokenizer_path(WORD_TOKENIZER), end_id=2, shard_bytes=3000
    )
    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    expected = Counter(
        (doc_id, *encode(WORD_TOKENIZER, text).ids, 2) for doc_id, text in ROWS
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(i for i, _ in ROWS if i is not None),
    ]
    assert [row.start for row in stored_rows] == lengths_to_offsets(
        [r.n_tokens for r in stored_rows]
    )[:-1].tolist()

    corpus_ids = unpack_token_ids(b"".join(row.ids for row in stored_rows))
    nonempty_ranges = [
        (0, 1),
        (-3, 5),
        (777, 40),
        (100, 9000),
        (len(corpus_ids) - 2, 10),
    ]
    empty_ranges = [(5, 0), (None, 3), (3, None), (len(corpus_ids), 4)]
    requested_ranges = create_local_dataframe(
        spark, nonempty_ranges * 2 + empty_ranges, "start long, length long"
    )
    actual = {
        (r.start, r.length): unpack_token_ids(r.ids)
        for r in read_token_ranges(requested_ranges, path).collect()
    }
    assert actual == {
        (start, n): corpus_ids[max(start, 0) : start + n]
        for start, n in nonempty_ranges
    }


def test_empty_token_store(spark, cluttered, tmp_path):
    write_token_store(
        cluttered.limit(0), str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_packing_includes_every_token_exactly_once(cluttered):
    def pack(docs):
        return pack_documents(
            docs, tokenizer_path(BYTE_TOKENIZER), 128, 1, pad_id=9, group_bytes=20_000
        )

    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*encode(BYTE_TOKENIZER, text).ids, 1]
        expected.update(
            (doc_id, pos, len(ids), *ids[pos : pos + 128])
            for pos in range(0, len(ids), 128)
        )
    pieces = unpack_pieces(pack(cluttered)).collect()
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, *unpack_token_ids(p.ids)) for p in pieces
        )
        == expected
    )

    sequences = sorted(pack(cluttered).collect())
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.95 * 128 * len(sequences)
    for row in sequences:
        offsets = lengths_to_offsets([piece.length for piece in row.pieces]).tolist()
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == offsets
        assert unpack_token_ids(row.ids)[row.n_tokens :] == [9] * (128 - row.n_tokens)
    assert sorted(pack(cluttered.repartition(5)).collect()) == sequences
    assert pack(cluttered.limit(0)).count() == 0


def test_padding_can_be_skipped_for_power_of_two_lengths(spark):
    docs = documents(spark, [" a" * 7, " a" * 8])
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    sequences = pack_documents(
        docs, tokenizer_file, 16, 1, pad_powers_of_two=False
    ).collect()
    assert {row.n_tokens: len(unpack_token_ids(row.ids)) for row in sequences} == {
        8: 8,
        9: 16,
    }


def test_skewed_input_is_distributed_across_groups_and_parts(spark, tmp_path):
    skewed_docs = spark.range(2000).select(
        F.lit(5).alias("doc_id"), F.lit(" a" * 7).alias("text")
    )
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    n_groups = 20
    sequences = pack_documents(
        skewed_docs,
        tokenizer_file,
        8,
        1,
        group_bytes=2000 * (14 + ROW_BYTES) // n_groups,
    )
    group_sizes = Counter(row.sequence_id % n_groups for row in sequences.collect())
    assert group_sizes.total() == 2000 and max(group_sizes.values()) < 200

    write_token_store(
        skewed_docs, str(tmp_path), tokenizer_file, end_id=2, shard_bytes=8000
    )
    stored_rows = read_token_store(spark, str(tmp_path)).collect()
    assert sorted(row.start for row in stored_rows) == list(range(0, 16_000, 8))
    assert spark.read.parquet(f"{tmp_path}/parts").count() >= 5
