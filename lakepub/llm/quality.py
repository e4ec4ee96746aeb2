"""A document quality filter co-trained on a small labelled set and an unlabelled corpus.

Each document has two views, text and metadata, each with its own classifier. In every co-training
round (exchange), both classifiers score a new split of the unlabelled documents on the cluster, and
each one's most confident predictions become pseudo-labels for the other. The final score sums the
calibrated log-odds of both views and subtracts the prior, which would otherwise be counted twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakepub.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
    run_length_encode,
    to_list_array,
)
from lakepub.llm.linear import NUM_FEATURES, LinearModel, fit_linear, probability
from lakepub.llm.shards import annotate, column, text_or_empty, iter_text_shards
from lakepub.llm.words import NON_ALPHANUMERIC, Words
from lakepub.scratch import materialize

VIEWS = ("content", "metadata")
MAX_LABELLED = 8_000

# Every Nth labelled row is held out of a trial fit to calibrate the classifiers.
CALIBRATION_STEP = 5

# Byte classes whose fraction of a text is measured, and the thresholds that binarize each fraction.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_FEATURE_THRESHOLDS = np.array(
    [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
_FIRST_WORD_FEATURE = 1024

# Stem lengths in bytes, and the per-text occurrence counts at which a stem becomes a feature.
# Repeated use is a stronger signal than a single occurrence.
_STEM_BYTES = (4, 5)
_STEM_COUNT_THRESHOLDS = (1, 2, 3)

# Number of random document strata; the most confident predictions are selected within each.
_STRATA = 50


class Criterion(NamedTuple):
    """The calibrated per-view classifiers for one quality criterion.

    Only ``teachers``, the views that clearly beat the prior on held-out labels, produce
    pseudo-labels. A view that is confident by chance would propagate its errors.
    """

    content: LinearModel
    metadata: LinearModel
    prior: float
    teachers: tuple[str, ...]

    def combined(self, content: pa.Array, metadata: pa.Array) -> np.ndarray:
        """Return the probability of passing, treating the views as conditionally independent."""
        total_log_odds = self.content.log_odds(content) + self.metadata.log_odds(
            metadata
        )
        return probability(total_log_odds - self.prior)


@dataclass(frozen=True)
class QualityModel:
    """The criteria by name, the metadata columns, and how many pseudo-labels each view received."""

    criteria: dict[str, Criterion]
    metadata_columns: tuple[str, ...]
    pseudo_labels: dict[tuple[str, str], int]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    pass_conditions: Mapping[str, Column],
    metadata_columns: Sequence[str],
    exchanges: int = 2,
    confidence: float = 0.95,
    labels_per_exchange: int = 500,
    max_labelled: int = MAX_LABELLED,
    max_features: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Co-train a content and a metadata classifier for each criterion.

    ``pass_conditions`` maps criterion names to conditions on ``labels`` that good documents meet.
    Training uses a sample of at most ``max_labelled`` labelled documents. Every other document is
    scored in one of the ``exchanges`` rounds. In each round, a view produces about
    ``labels_per_exchange`` pseudo-labels per criterion, in proportion to the class priors and only
    from predictions that reach ``confidence``.

    Null labels and labels without a matching document are ignored. An id with multiple labels
    passes only if all of them do. A criterion with no labels passes every document. Null text is
    treated as empty, null metadata is a separate category, and other columns are ignored.
    """
    label_columns = [f"label_{i}" for i in range(len(pass_conditions))]
    input_df = docs.select(
        column(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
        _metadata_features(docs, metadata_columns).alias("metadata"),
    )
    labels_by_id = labels.groupBy(column(id_column).alias("id")).agg(
        *(
            F.min(condition).alias(name)
            for name, condition in zip(label_columns, pass_conditions.values())
        )
    )
    valid_labels = labels_by_id.dropna("all", subset=label_columns).join(
        input_df.select("id"), "id", "semi"
    )
    sampled_labels = F.broadcast(
        materialize(valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    )
    sample = _labelled_sample(input_df.join(sampled_labels, "id"), label_columns)

    model_keys = [
        (criterion_idx, view)
        for criterion_idx in range(len(label_columns))
        for view in VIEWS
    ]
    pseudo_labels = {key: [] for key in model_keys}

    def fit(criterion_idx: int, view: str) -> _ViewFit:
        return _fit_view(
            sample,
            label_columns[criterion_idx],
            view,
            pseudo_labels[criterion_idx, view],
            max_features,
        )

    def build_criteria() -> list[Criterion]:
        return [
            _build_criterion([fits[i, view] for view in VIEWS])
            for i in range(len(label_columns))
        ]

    fits = {key: fit(*key) for key in model_keys}
    unlabelled_df = input_df.join(sampled_labels, "id", "anti")
    for round_idx in range(exchanges):
        pool_df = unlabelled_df.filter(
            F.pmod(F.hash("id"), F.lit(exchanges)) == round_idx
        )
        new_labels = _select_pseudo_labels(
            pool_df, build_criteria(), confidence, labels_per_exchange
        )
        for criterion_idx, view in model_keys:
            view_labels = new_labels.filter(
                (pc.field("criterion") == criterion_idx) & (pc.field("pupil") == view)
            )
            if view_labels.num_rows:
                pseudo_labels[criterion_idx, view].append(view_labels)
                fits[criterion_idx, view] = fit(criterion_idx, view)
    counts = {
        (list(pass_conditions)[criterion_idx], view): sum(
            map(len, pseudo_labels[criterion_idx, view])
        )
        for criterion_idx, view in model_keys
    }
    return QualityModel(
        dict(zip(pass_conditions, build_criteria())), tuple(metadata_columns), counts
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default all), each ``<criterion>_score``, and a ``kept`` flag.

    A score is the probability of passing, and ``kept`` is true if every score is at least 0.5. Rows
    are scored independently, including those with null or empty text. Empty input produces empty
    output. A result column replaces a ``keep`` column of the same name.
    """
    metadata = _metadata_features(docs, model.metadata_columns)
    return _add_scores(docs, model.criteria, text_or_empty(text_column), metadata, keep)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass every criterion, with their columns unchanged."""
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    inputs = [
        text_or_empty(text_column),
        _metadata_features(docs, model.metadata_columns),
    ]
    input_df = docs.select("*", *inputs).toDF(*aliases, "text", "metadata")
    scored_df = _add_scores(
        input_df, model.criteria, F.col("text"), F.col("metadata"), aliases
    )
    return scored_df.filter("kept").select(*aliases).toDF(*docs.columns)


def _add_scores(
    df: DataFrame, criteria: dict[str, Criterion], text: Column, metadata: Column, keep
) -> DataFrame:
    criteria = {
        f"{name.lower()}_score": criterion for name, criterion in criteria.items()
    }

    def score_shard(shard: pa.RecordBatch) -> dict:
        content = _content_features(shard["text"])
        scores = {
            name: c.combined(content, shard["metadata"]) for name, c in criteria.items()
        }
        return scores | {"kept": np.min(list(scores.values()), axis=0) >= 0.5}

    added_schema = "".join(f"`{name}` double, " for name in criteria) + "kept boolean"
    return annotate(
        df, keep, {"text": text, "metadata": metadata}, score_shard, added_schema
    )


def _metadata_features(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature index, bucketing numbers on a log scale."""

    def hash_feature(name: str) -> Column:
        value = column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(2 * F.log1p(F.abs(value.cast("double"))))
        return F.pmod(F.hash(F.lit(name), value.cast("string")), F.lit(NUM_FEATURES))

    return F.array_distinct(
        F.array(*map(hash_feature, metadata_columns)).cast("array<int>")
    )


def _content_features(texts: pa.Array) -> pa.ListArray:
    """Return feature indices for each text's words, stems and thresholded text statistics."""
    words = Words(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    doc_idx = lengths_to_row_indices(words.counts)
    lengths = words.ends - words.starts
    word_features = _encode_count_features(doc_idx, hashes)
    stem_features = [
        _encode_count_features(
            doc_idx[lengths >= size],
            splitmix64(words.beginnings(size)[lengths >= size]),
            _STEM_COUNT_THRESHOLDS,
        )
        for size in _STEM_BYTES
    ]

    raw_bytes = words.data.tobytes()
    text_sizes = np.diff(words.text_offsets)
    class_masks = (
        np.frombuffer(
            raw_bytes.translate(bytes(b in byte_class for b in range(256))), np.uint8
        )
        for byte_class in _BYTE_CLASSES
    )
    byte_counts = [row_sums(mask, words.text_offsets, np.int32) for mask in class_masks]
    word_counts = [
        row_sums(
            ~(run_start_mask(hashes) | run_start_mask(doc_idx)), words.offsets, np.int32
        ),
        words.counts - np.bincount(word_features // NUM_FEATURES, minlength=len(texts)),
        row_sums(lengths > 3, words.offsets, np.int32),
    ]
    # Smooth the denominators so that very short texts don't produce extreme ratios.
    ratios = np.vstack(
        [
            np.array(byte_counts) / (text_sizes + 10),
            np.array(word_counts) / (words.counts + 2),
        ]
    )
    text_idx, level = np.nonzero(
        (ratios.T[:, :, None] > _FEATURE_THRESHOLDS).reshape(len(texts), -1)
    )

    unique_keys = run_length_encode(
        np.sort(
            np.concatenate(
                [word_features, *stem_features, text_idx * NUM_FEATURES + level]
            )
        )
    )[0]
    text_idx, features = np.divmod(unique_keys, NUM_FEATURES)
    return to_list_array(
        features.astype(np.int32),
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
    )


def _encode_count_features(
    doc_idx: np.ndarray, hashes: np.ndarray, thresholds: Sequence[int] = (1,)
) -> np.ndarray:
    """Return a packed (document, feature) key for each count threshold a hashed word reaches."""
    num_buckets = (NUM_FEATURES - _FIRST_WORD_FEATURE) // len(thresholds)
    base_feature = _FIRST_WORD_FEATURE + len(thresholds) * (
        (hashes >> 32) * num_buckets >> 32
    ).view(np.int64)
    unique_keys, counts = run_length_encode(
        np.sort(doc_idx * NUM_FEATURES + base_feature)
    )
    return np.concatenate(
        [
            unique_keys[counts >= min_count] + level
            for level, min_count in enumerate(thresholds)
        ]
    )


def _labelled_sample(df: DataFrame, label_columns: Sequence[str]) -> pa.Table:
    """Collect the labels and both views' features, one row per id, in deterministic order."""
    features_df = annotate(
        df,
        ["id", "metadata", *label_columns],
        {"text": F.col("text")},
        lambda shard: {"content": _content_features(shard["text"])},
        "content array<int>",
    )
    deduplicated_df = features_df.groupBy("id", *label_columns).agg(
        F.max(F.struct(*VIEWS)).alias("views")
    )
    sample_df = deduplicated_df.select(
        F.xxhash64("id").alias("draw"), *label_columns, "views.*"
    )
    return sample_df.toArrow().sort_by("draw")


class _ViewFit(NamedTuple):
    model: LinearModel
    prior: float
    can_teach: bool


def _fit_view(
    sample: pa.Table,
    label_column: str,
    view: str,
    pseudo_labels: list[pa.Table],
    max_features: int,
) -> _ViewFit:
    """Calibrate a view on a holdout split, then refit on all labels because they are scarce."""
    sample = sample.select([view, label_column]).filter(
        pc.is_valid(sample[label_column])
    )
    features = sample[view]
    labels = sample[label_column].to_numpy().astype(bool)
    prior = math.log((labels.sum() + 1) / ((~labels).sum() + 1))
    is_holdout = np.arange(len(labels)) % CALIBRATION_STEP == CALIBRATION_STEP - 1
    train, holdout = (
        (features.filter(mask), labels[mask]) for mask in (~is_holdout, is_holdout)
    )
    trial_model = fit_linear(
        *_append_pseudo_labels(*train, pseudo_labels), prior, max_features
    )
    calibration = trial_model.calibration(*holdout)
    can_teach = trial_model.rescaled(*calibration).is_informative(*holdout)
    final_model = fit_linear(
        *_append_pseudo_labels(features, labels, pseudo_labels), prior, max_features
    )
    return _ViewFit(final_model.rescaled(*calibration), prior, can_teach)


def _build_criterion(fits: Sequence[_ViewFit]) -> Criterion:
    teachers = tuple(view for view, fit in zip(VIEWS, fits) if fit.can_teach)
    return Criterion(*(fit.model for fit in fits), fits[0].prior, teachers)


def _append_pseudo_labels(
    features: pa.ChunkedArray, labels: np.ndarray, pseudo_labels: list[pa.Table]
) -> tuple[pa.Array, np.ndarray]:
    """Return the features and labels with the pseudo-labelled rows appended."""
    parts = [features, *(table["features"] for table in pseudo_labels)]
    feature_arrays = [
        part.combine_chunks().cast(pa.list_(pa.int32())) for part in parts
    ]
    label_arrays = [labels, *(table["label"].to_numpy() for table in pseudo_labels)]
    return pa.concat_arrays(feature_arrays), np.concatenate(label_arrays).astype(bool)


def _select_pseudo_labels(
    pool_df: DataFrame, criteria: list[Criterion], confidence: float, limit: int
) -> pa.Table:
    """Select pseudo-labels for each criterion and view from the other view's predictions."""
    min_log_odds = math.log(confidence / (1 - confidence))
    per_stratum = math.ceil(limit / _STRATA)

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_text_shards(batches):
            views = {
                "content": _content_features(shard["text"]),
                "metadata": shard["metadata"],
            }
            for criterion_idx, criterion in enumerate(criteria):
                for teacher, student in (VIEWS, VIEWS[::-1]):
                    if teacher not in criterion.teachers:
                        continue
                    log_odds = getattr(criterion, teacher).log_odds(views[teacher])
                    # Skip predictions that only reflect an imbalanced prior; they add no signal.
                    is_candidate = (np.abs(log_odds) >= min_log_odds) & (
                        np.abs(log_odds - criterion.prior) >= 1
                    )
                    class_prior = probability(np.sign(log_odds) * criterion.prior)
                    yield pa.record_batch(
                        {
                            "criterion": np.full(shard.num_rows, criterion_idx),
                            "pupil": pa.repeat(student, shard.num_rows),
                            "label": log_odds > 0,
                            "quota": per_stratum * class_prior,
                            "certainty": np.abs(log_odds),
                            "draw": shard["draw"],
                            "features": views[student].cast(pa.list_(pa.int32())),
                        }
                    ).filter(is_candidate)

    candidates_df = pool_df.select(
        "text", "metadata", F.xxhash64("id").alias("draw")
    ).mapInArrow(
        generate_candidates,
        "criterion long, pupil string, label boolean, quota double, certainty double, draw long,"
        " features array<int>",
    )
    stratum_window = Window.partitionBy(
        "criterion", "pupil", "label", F.pmod("draw", F.lit(_STRATA))
    )
    rank = F.row_number().over(stratum_window.orderBy(F.desc("certainty"), "draw"))
    # Spark applies the constant limit in every task, before the shuffle.
    top_df = candidates_df.withColumn("place", rank).filter(
        F.col("place") <= per_stratum
    )
    return top_df.filter(F.col("place") <= F.ceil("quota")).toArrow().sort_by("draw")
