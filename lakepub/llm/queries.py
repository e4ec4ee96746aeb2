"""Predefined queries that run the training-data operators on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.llm.decontamination import find_contamination
from lakepub.llm.jaccard import jaccard_components
from lakepub.llm.language_model import score_documents, train_language_model
from lakepub.llm.main_text import extract_main_text
from lakepub.llm.packing import pack_documents, unpack_pieces
from lakepub.llm.quality import QualityModel, co_train, score_quality
from lakepub.llm.token_counts import count_section_tokens, line_sections
from lakepub.llm.token_store import read_token_store, write_token_store
from lakepub.llm.tokenizing import tokenizer_path
from lakepub.llm.vector_dedup import find_near_duplicate_vectors
from lakepub.scratch import new_scratch_dir
from lakepub.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document line, assigning boundary-crossing tokens by largest overlap."""
    docs = read_table(spark, data_dir, "documents")
    return count_section_tokens(docs, *line_sections(), tokenizer_path(BYTE_TOKENIZER))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store and read back positions and checksums."""
    path = new_scratch_dir(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, path, tokenizer_path(WORD_TOKENIZER), end_id=2)
    stored_df = read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each piece's position and checksum."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Build the :func:`packed_pieces` result for ``docs``, including each piece's ``ids``."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    sequences = pack_documents(
        docs, tokenizer_file, SEQUENCE_LENGTH, end_id=1, pad_powers_of_two=False
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return unpack_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads and other boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine >= 0.9), connected component and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and non-toxicity probabilities, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, keep=["doc_id"])


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the model used by :func:`document_quality` on the given documents and labels."""
    pass_conditions = {"quality": F.col("quality") == 1, "safety": F.col("toxic") == 0}
    return co_train(
        docs, labels, pass_conditions, metadata_columns=["source", "lang", "n_chars"]
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent model on six sevenths of the documents, and score all of them."""
    is_holdout = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(2))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", is_holdout.alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return score_documents(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
