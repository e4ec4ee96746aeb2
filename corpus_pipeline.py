"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
but the last only filter rows; see the underlying operators for null and duplicate handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepub.llm.decontamination import decontaminate
from lakepub.llm.jaccard import drop_near_duplicates
from lakepub.llm.quality import filter_by_quality
from lakepub.llm.queries import build_packed_pieces, train_quality_model
from lakepub.scratch import materialize
from lakepub.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and IDs."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
