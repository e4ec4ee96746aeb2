"""Store a tokenized corpus in grammar-compressed shards that support full scans and random access.

A store is a directory of two Parquet tables. Binary columns hold little-endian unsigned integers.

``shards`` has one row per shard, in ascending order of ``doc_id``:

- ``part``, ``part_start``, ``n_tokens``: the shard's range partition, its token offset within that
  partition, and its token count.
- ``terminals``, ``rules``, ``rule_lengths``: its Re-Pair grammar. Ids and lengths take four bytes;
  the symbol width is determined by :func:`lakepub.llm.grammar.symbol_dtype`.
- ``symbols``: the concatenated compressed documents.
- ``doc_ids``, ``doc_symbols``, ``doc_tokens``: each document's id, symbol count and token count.

``parts`` holds each partition's global token offset. It is written last and commits the store.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakepub.llm.arrays import lengths_to_offsets, to_binary_array
from lakepub.llm.grammar import MAX_PASSES, Grammar, compress, symbol_dtype
from lakepub.llm.shards import (
    SHARD_BYTES,
    select_id_and_text,
    salt_texts,
    iter_text_shards,
)
from lakepub.llm.tokenizing import SharedTokenizer

SHARDS_PER_PART = 4

# Caps the broadcast ``parts`` table at 12 MiB. A partition may hold any number of shards.
MAX_PARTS = 1 << 20

# Bin size, in tokens, for the range join between shards and requested ranges.
TOKENS_PER_CELL = 1 << 20

_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, terminals binary, rules binary, rule_lengths binary,"
    " symbols binary, doc_ids array<long>, doc_symbols array<long>, doc_tokens array<long>"
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    max_passes: int = MAX_PASSES,
) -> None:
    """Tokenize every document, append ``end_id``, and write a new store at ``path``.

    A shard holds about ``shard_bytes`` of text and never splits a document. Null or empty text is
    encoded as just ``end_id``. Null ids sort first. Rows with duplicate ids are all stored, in
    arbitrary order. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    texts, num_shards = salt_texts(
        select_id_and_text(docs, id_column, text_column), shard_bytes
    )
    min_partitions = min(num_shards, spark.sparkContext.defaultParallelism)
    num_partitions = min(
        max(math.ceil(num_shards / SHARDS_PER_PART), min_partitions), MAX_PARTS
    )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        part_start = 0
        for shard in iter_text_shards(batches, shard_bytes):
            ids, offsets, _ = tokenizer.encode(shard["text"]).ended_by(end_id)
            grammar, symbols, symbol_offsets = compress(ids, offsets, max_passes)
            row = {
                "part": np.int32(TaskContext.get().partitionId()),
                "part_start": part_start,
                "n_tokens": len(ids),
                **{
                    name: values.tobytes() for name, values in grammar._asdict().items()
                },
                "symbols": symbols.tobytes(),
                "doc_ids": shard["doc_id"],
                "doc_symbols": np.diff(symbol_offsets),
                "doc_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {name: _singleton_array(value) for name, value in row.items()}
            )
            part_start += len(ids)

    sort_keys = ["doc_id", "draw"]
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    compressed = sorted_texts.mapInArrow(compress_partition, _SHARD_SCHEMA)
    compressed.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

    sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    tokens_before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", tokens_before.alias("tokens_before")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents: ``doc_id``, corpus offset ``start``, ``n_tokens`` and uint32 ``ids``."""

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar, symbols in _deserialize_shards(batches):
            offsets = lengths_to_offsets(shard["doc_tokens"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["shard_start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(grammar.decode(symbols), offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(decode_shards, schema)


def read_token_ranges(ranges: DataFrame, path: str) -> DataFrame:
    """Read the token ``ids`` for each distinct (``start``, ``length``) range by random access.

    Only rules that overlap a range are expanded. Ranges may span documents and shards, and are
    clipped to the corpus bounds. Ranges that contain no tokens or have a null field are dropped.
    """
    shards = _read_shards_with_offsets(ranges.sparkSession, path)
    corpus_tokens = shards.agg(F.sum("n_tokens")).first()[0] or 0

    def explode_to_bins(spans: DataFrame) -> DataFrame:
        start, length = map(F.col, spans.columns)
        first = F.greatest(start, F.lit(0))
        last = F.least(start + length, F.lit(corpus_tokens)) - 1
        bins = F.sequence(
            F.floor(first / TOKENS_PER_CELL), F.floor(last / TOKENS_PER_CELL)
        )
        return spans.dropna().filter(first <= last).withColumn("cell", F.explode(bins))

    start = F.col("start")
    length = F.col("length")
    shard_start = F.col("shard_start")
    requests = (
        explode_to_bins(
            ranges.select(start.cast("long"), length.cast("long")).distinct()
        )
        .join(explode_to_bins(shards.select("shard_start", "n_tokens")), "cell")
        .filter(
            (start < shard_start + F.col("n_tokens")) & (start + length > shard_start)
        )
        .groupBy("shard_start")
        .agg(F.collect_set(F.struct(start, length)).alias("requests"))
    )

    def extract_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar, symbols in _deserialize_shards(batches):
            shard_offset = shard["shard_start"].as_py()
            positions = shard_offset + lengths_to_offsets(grammar.lengths()[symbols])
            rows = []
            for request in shard["requests"].as_py():
                low = max(request["start"], shard_offset)
                high = request["start"] + request["length"]
                first, last = np.searchsorted(positions, [low, high], "right") - 1
                offset = positions[first]
                ids = grammar.extract(
                    symbols[first : last + 1], low - offset, high - offset
                )
                rows.append(
                    request | {"shard_start": shard_offset, "ids": ids.tobytes()}
                )
            yield pa.RecordBatch.from_pylist(rows)

    chunks = shards.join(requests, "shard_start").mapInArrow(
        extract_ranges, "start long, length long, shard_start long, ids binary"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("shard_start", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return chunks.groupBy("start", "length").agg(concatenated.alias("ids"))


def _singleton_array(value) -> pa.Array:
    if isinstance(value, (pa.Array, np.ndarray)):
        return pa.ListArray.from_arrays([0, len(value)], value)
    return pa.array([value])


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    part_offsets = spark.read.schema("part int, tokens_before long").parquet(
        f"{path}/parts"
    )
    shards = _read_shards(spark, path).join(F.broadcast(part_offsets), "part")
    return shards.withColumn(
        "shard_start", F.col("tokens_before") + F.col("part_start")
    )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, Grammar, np.ndarray]]:
    """Yield each row of ``shards`` with its deserialized grammar and symbols."""
    for batch in batches:
        for shard in batch.to_struct_array():
            terminals = np.frombuffer(shard["terminals"].as_py(), "<u4")
            dtype = symbol_dtype(len(terminals))
            rules = np.frombuffer(shard["rules"].as_py(), dtype).reshape(-1, 2)
            grammar = Grammar(
                terminals, rules, np.frombuffer(shard["rule_lengths"].as_py(), "<u4")
            )
            yield shard, grammar, np.frombuffer(shard["symbols"].as_py(), dtype)
