"""Test the pipeline from raw documents to packed sequences on an augmented sample corpus."""

from collections import Counter

import corpus_pipeline
from lakepub.llm.queries import BYTE_TOKENIZER
from lakepub.runtime import create_local_dataframe
from lakepub.sources.tables import read_table, table_path
from tests.llm.corpora import encode


def test_drops_bad_documents_and_fully_packs_clean_documents(
    spark, sample_dir, tmp_path
):
    docs, labels, benchmark_items = (
        read_table(spark, sample_dir, n) for n in ("documents", "labels", "benchmark")
    )
    clean_docs = docs.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND n_chars > 2000"
    )
    first_text, second_text = (
        " ".join(reversed(row.text.split()))
        for row in clean_docs.orderBy("doc_id").take(2)
    )
    # Synthetic texts: clean, exact duplicate, near duplicate, low quality, toxic and contaminated.
    injected_texts = [
        first_text,
        first_text,
        first_text + " and so on",
        second_text.upper().replace(" ", "!! "),
        second_text + " you stupid idiot, you worthless moron",
        second_text[:900] + " " + benchmark_items.first().text,
    ]
    rows = [
        (10**6 + n, text, "en", "src1", len(text))
        for n, text in enumerate(injected_texts)
    ]
    rows += [rows[0], (10**6 + 9, None, None, None, None)]
    tables = {
        "documents": docs.union(
            create_local_dataframe(spark, rows, docs.schema.toDDL())
        )
    }
    for name, table in (
        tables | {"labels": labels, "benchmark": benchmark_items}
    ).items():
        table.write.parquet(table_path(str(tmp_path), name))

    token_counts = Counter()
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts[10**6] == len(encode(BYTE_TOKENIZER, first_text)) + 1
    assert [token_counts[10**6 + n] for n in range(1, 6)] == [0] * 5
    assert len(token_counts) > 0.55 * docs.count()


def test_stages_handle_empty_input(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").limit(0)
    results = [stage(spark, docs, sample_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 4
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
