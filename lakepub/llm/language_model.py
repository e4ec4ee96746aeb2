"""Train a recurrent word-level language model on a corpus, and score whole documents with it.

Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-sequence (EOS)
token per document. They are identified by 64-bit keys and all counted, in a table that grows with
the corpus. The most frequent get their own symbol in the network's vocabulary. Every other word
maps to a symbol for its shape (its first two bytes), and gets a share of that symbol's probability
proportional to its add-one smoothed count.

Training runs for one epoch, in stages of increasing size. In each stage, every task trains a
replica of the network on its partition, and the replicas' weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.llm import arrays
from lakepub.llm.gru import Architecture, Network, Trainer
from lakepub.llm.shards import annotate, column, text_or_empty, iter_text_shards
from lakepub.llm.words import WHITE_SPACE, Words
from lakepub.scratch import materialize

NUM_WORD_SHAPES = 256

# The counts of at most this many words are broadcast; the rest are looked up with a join.
BROADCAST_WORDS = 1 << 19

# (fraction of the training documents, learning rate) for each stage.
TRAINING_SCHEDULE = ((0.1, 0.04), (0.25, 0.025), (0.65, 0.01))

# Bytes of text per scoring batch, large enough that long documents are batched with others.
_SCORING_BYTES = 20 << 20

_EOS = 0
_KEYS_PER_COUNT = 4 << 20
_WEIGHTS_PER_ROW = 32
_PARTIAL_SCORE_SCHEMA = "n_tokens long, listed long, listed_logs double, symbol_logs double, unlisted array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the ``counts`` (key, count) of all training words, and their totals.

    ``lexicon`` holds the sorted ``keys`` of the most frequent words with their ``counts`` and
    ``symbols``, each shape's symbol as ``shape_symbols``, and each symbol's add-one smoothed count
    as ``masses``.
    """

    network: Network
    lexicon: Broadcast
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    architecture: Architecture = Architecture(),
    bptt_steps: int = 12,
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    broadcast_words: int = BROADCAST_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of ``docs``, truncating backpropagation to ``bptt_steps`` tokens.

    A null text is treated as empty and yields only an EOS token. Duplicate rows count each time,
    and other columns are ignored. On empty input, the model gives all shapes the same probability.
    """
    if architecture.symbols <= NUM_WORD_SHAPES:
        raise InvalidJobError(f"the network needs more than {NUM_WORD_SHAPES} symbols")
    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_keys, "key long, count long")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    shape_stats = (
        counts.groupBy(F.pmod("key", F.lit(NUM_WORD_SHAPES)).alias("shape"))
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    shapes, token_counts, distinct_counts = (
        values.to_numpy() for values in shape_stats.columns
    )
    shape_masses = (
        np.bincount(shapes, token_counts + distinct_counts, NUM_WORD_SHAPES) + 1.0
    )
    lexicon = _build_lexicon(
        _get_most_frequent_words(counts, broadcast_words),
        shape_masses,
        architecture.symbols,
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    network = Network.untrained(architecture, lexicon["masses"], seed)
    split_key = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) / (1 << 20)
    cumulative_fractions = np.cumsum([0, *(fraction for fraction, _ in schedule)])
    bounds = (cumulative_fractions / cumulative_fractions[-1]).tolist()
    for low, high, (_, learning_rate) in zip(bounds, bounds[1:], schedule):
        network = _train_stage(
            texts.filter((split_key >= low) & (split_key < high)),
            network,
            broadcast_lexicon,
            bptt_steps,
            learning_rate,
        )
    return LanguageModel(
        network,
        broadcast_lexicon,
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, with the hidden state carried from
    the first token to EOS. ``base_score`` is the log10 probability under an add-one smoothed
    unigram model. ``n_known`` counts the tokens seen in training.

    A null or empty text yields only an EOS token. Each row is scored independently, regardless of
    its id. Empty input gives empty output. Output columns replace ``keep`` columns of the same name.
    """
    architecture = model.network.size
    weights = model.network.weights
    broadcast_lexicon = model.lexicon

    def encode_shard(shard: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        keys, offsets = _token_keys(shard["text"])
        symbols, counts = _look_up_tokens(keys, broadcast_lexicon.value)
        num_rare = arrays.row_sums(counts == 0, offsets, np.int64)
        rare_keys = keys[counts == 0].view(np.int64)
        stats = {
            "n_tokens": np.diff(offsets),
            "listed": np.diff(offsets) - num_rare,
            "listed_logs": arrays.row_sums(np.log10(counts + 1), offsets),
            "mass_logs": arrays.row_sums(
                np.log10(broadcast_lexicon.value["masses"])[symbols], offsets
            ),
            "unlisted": arrays.to_list_array(
                rare_keys, arrays.lengths_to_offsets(num_rare)
            ),
        }
        return symbols, pa.record_batch(stats)

    def score_batch(batch: pa.RecordBatch) -> dict:
        symbols, shard_stats = zip(*map(encode_shard, iter_text_shards([batch])))
        stats = dict(
            zip(shard_stats[0].schema.names, pa.concat_batches(shard_stats).columns)
        )
        offsets = arrays.lengths_to_offsets(stats["n_tokens"].to_numpy())
        log_probs = Network(architecture, weights).log_likelihoods(
            np.concatenate(symbols), offsets
        )
        return stats | {
            "symbol_logs": log_probs / math.log(10) - stats["mass_logs"].to_numpy()
        }

    output_columns = ["n_tokens", "n_known", "base_score", "score"]
    passthrough_columns = [name for name in keep if name.lower() not in output_columns]
    aliases = [f"column_{index}" for index in range(len(passthrough_columns))]
    aliased = docs.select(
        *map(column, passthrough_columns), text_or_empty(text_column)
    ).toDF(*aliases, "text")
    scored = annotate(
        aliased,
        aliases,
        {"text": F.col("text")},
        score_batch,
        _PARTIAL_SCORE_SCHEMA,
        _SCORING_BYTES,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("unlisted").alias("key"))
        .join(model.counts, "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("joined"),
            F.sum(F.log10(F.col("count") + 1)).alias("joined_logs"),
        )
    )
    log_count_sum = F.col("listed_logs") + F.coalesce("joined_logs", F.lit(0))
    log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return (
        scored.join(rare_word_stats, "row", "left")
        .select(
            *aliases,
            "n_tokens",
            F.col("listed") + F.coalesce("joined", F.lit(0)),
            log_count_sum - F.col("n_tokens") * log_normalizer,
            log_count_sum + F.col("symbol_logs"),
        )
        .toDF(*passthrough_columns, *output_columns)
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token keys and per-text offsets. A key is a hash whose low byte is the word shape."""
    words = Words(texts, WHITE_SPACE)
    keys = words.hashes() << 8 | arrays.splitmix64(words.beginnings(2)) >> 56
    return np.insert(keys, words.offsets[1:], _EOS), arrays.lengths_to_offsets(
        words.counts + 1
    )


def _count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffered_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = arrays.run_length_encode(np.sort(np.concatenate(buffer)))
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    buffer = []
    for shard in iter_text_shards(batches):
        buffer.append(_token_keys(shard["text"])[0])
        if sum(map(len, buffer)) >= _KEYS_PER_COUNT:
            yield count_buffered_keys(buffer)
            buffer = []
    if buffer:
        yield count_buffered_keys(buffer)


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the words above the lowest count cutoff that keeps at most ``limit`` of them."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > limit
    ]
    return counts.filter(F.col("count") > int(excluded_counts.max(initial=0))).toArrow()


def _build_lexicon(
    frequent_words: pa.Table, shape_masses: np.ndarray, num_symbols: int
) -> dict[str, np.ndarray]:
    """Assign symbol ids to top words and shapes by descending mass, so a class has similar masses."""
    keys = frequent_words["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    counts = frequent_words["count"].to_numpy()[order]
    shapes = (keys % NUM_WORD_SHAPES).astype(np.int64)
    vocab_idx = np.argsort(-counts, kind="stable")[: num_symbols - NUM_WORD_SHAPES]
    # Symbols that a small corpus leaves unused get negligible mass.
    masses = np.full(num_symbols, 1e-9)
    masses[:NUM_WORD_SHAPES] = shape_masses - np.bincount(
        shapes[vocab_idx], counts[vocab_idx] + 1, NUM_WORD_SHAPES
    )
    masses[NUM_WORD_SHAPES : NUM_WORD_SHAPES + len(vocab_idx)] = counts[vocab_idx] + 1
    mass_order = np.argsort(-masses, kind="stable")
    symbol_ids = np.argsort(mass_order).astype(np.int32)
    word_symbols = symbol_ids[shapes]
    word_symbols[vocab_idx] = symbol_ids[
        NUM_WORD_SHAPES : NUM_WORD_SHAPES + len(vocab_idx)
    ]
    return {
        "keys": keys,
        "counts": counts,
        "symbols": word_symbols,
        "shape_symbols": symbol_ids[:NUM_WORD_SHAPES],
        "masses": masses[mass_order],
    }


def _look_up_tokens(
    keys: np.ndarray, lexicon: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
    order = arrays.stable_argsort(keys)
    lexicon_idx = arrays.find_sorted(lexicon["keys"], keys[order])
    matched_idx = order[lexicon_idx >= 0]
    lexicon_idx = lexicon_idx[lexicon_idx >= 0]
    symbols = lexicon["shape_symbols"][keys.astype(np.uint8)]
    counts = np.zeros(len(keys), np.int64)
    symbols[matched_idx], counts[matched_idx] = (
        lexicon["symbols"][lexicon_idx],
        lexicon["counts"][lexicon_idx],
    )
    return symbols, counts


def _train_stage(
    texts: DataFrame,
    initial_network: Network,
    lexicon: Broadcast,
    bptt_steps: int,
    learning_rate: float,
) -> Network:
    """Train a replica of ``initial_network`` per partition and return the token-weighted average."""
    architecture = initial_network.size
    weights = initial_network.weights

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            Network(architecture, weights.copy()), bptt_steps, learning_rate
        )
        num_tokens = 0
        for shard in iter_text_shards(batches):
            keys, offsets = _token_keys(shard["text"])
            trainer.learn(_look_up_tokens(keys, lexicon.value)[0], offsets)
            num_tokens += len(keys)
        if num_tokens:
            weighted = num_tokens * np.append(trainer.network.weights.astype(float), 1)
            padded = np.pad(weighted, (0, -len(weighted) % _WEIGHTS_PER_ROW))
            rows = padded.reshape(-1, _WEIGHTS_PER_ROW)
            yield pa.record_batch(
                [np.arange(len(rows)), *rows.T.copy()], ["row", *weight_columns]
            )

    weight_columns = [f"weight_{index}" for index in range(_WEIGHTS_PER_ROW)]
    replicas = texts.mapInArrow(
        train_partition,
        "row long" + "".join(f", {name} double" for name in weight_columns),
    )
    sums = (
        replicas.groupBy("row")
        .sum(*weight_columns)
        .toArrow()
        .sort_by("row")
        .drop_columns("row")
    )
    if not sums.num_rows:
        return initial_network
    flat_sums = np.column_stack([values.to_numpy() for values in sums.columns]).ravel()
    return Network(
        architecture,
        (flat_sums[: len(weights)] / flat_sums[len(weights)]).astype(np.float32),
    )
