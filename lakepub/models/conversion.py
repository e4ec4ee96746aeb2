"""Predict the probability that a record is a conversion."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.functions.numbers import finite_or_null
from lakepub.functions.values import fill_default
from lakepub.operators.lookup import lookup_join
from lakepub.runtime import create_local_dataframe
from lakepub.scratch import materialize
from lakepub.sources.cohort import DEFAULT_COHORT_RULES
from lakepub.storage.paths import HadoopPath

# Smoothing strength: at this many records, an entity's rate and the global rate have equal weight.
_PRIOR_RECORDS = 10
_HOURS_PER_DAY_PART = 6
# Features are quantized to this step size for training.
_GRID_STEP = 1 / 32


def is_conversion() -> Column:
    """Return whether a cohort record's ``kind_group`` is 'convert'. Never null."""
    return F.col("kind_group") == "convert"


@dataclass(frozen=True)
class TrainingBaseline:
    """Training set statistics used to normalize a record's features."""

    tiers: Sequence[str]
    rate: float
    low_measure: float
    typical_measure: float
    high_measure: float

    def inputs(self, record_count: Column, conversion_count: Column) -> list[Column]:
        """Build a record's features, each in [-1, 1], given its entity's training counts."""
        measure = finite_or_null("measure")
        measure_range = self.high_measure - self.low_measure
        scaled_measure = (
            fill_default(measure, self.typical_measure) - self.low_measure
        ) / (measure_range or 1.0)
        lift = (conversion_count - record_count * self.rate) / (
            record_count + _PRIOR_RECORDS
        )
        day_part = F.floor(F.hour("started_at") / _HOURS_PER_DAY_PART)
        flags = [
            measure == 0,
            *(F.col("tier") == tier for tier in self.tiers[1:]),
            *(day_part == part for part in range(1, 24 // _HOURS_PER_DAY_PART)),
        ]
        return [
            F.least(F.greatest(scaled_measure, F.lit(0.0)), F.lit(1.0)),
            fill_default(lift, 0.0),
            *(F.when(flag, 1.0).otherwise(0.0) for flag in flags),
        ]


@dataclass(frozen=True)
class ConversionModel:
    """A logistic regression on measure, tier, time of day and the entity's past conversion rate.

    It is trained on counts of quantized feature vectors, so iteration cost is independent of the
    record count. Per-entity counts are joined in from a DataFrame, since there can be billions.
    """

    baseline: TrainingBaseline
    intercept: float
    weights: Sequence[float]
    entities: DataFrame

    @classmethod
    def fit(
        cls, cohort: DataFrame, tiers: Sequence[str] = DEFAULT_COHORT_RULES.tiers
    ) -> ConversionModel:
        """Fit the model on cohort records."""
        label = F.col("label")
        records = cohort.select(
            "entity_id",
            "tier",
            "measure",
            "started_at",
            is_conversion().cast("int").alias("label"),
        )
        entity_counts = materialize(
            records.filter(F.isnotnull("entity_id"))
            .groupBy("entity_id")
            .agg(F.count("*").alias("records"), F.sum(label).alias("conversions"))
        )
        quantiles = F.percentile_approx(
            finite_or_null("measure"), [0.005, 0.5, 0.995], 1000
        )
        rate, measure_quantiles = records.agg(F.avg(label), quantiles).first()
        baseline = TrainingBaseline(
            list(tiers), rate or 0.0, *(measure_quantiles or [0.0] * 3)
        )

        # Add one pseudo-observation per class so the fit is well defined for any input.
        prior = create_local_dataframe(cohort.sparkSession, [(0,), (1,)], "label int")
        examples = lookup_join(records, entity_counts, ["entity_id"]).unionByName(
            prior, True
        )
        # Use leave-one-out entity counts to avoid target leakage.
        features = baseline.inputs(F.col("records") - 1, F.col("conversions") - label)
        quantized = F.array(
            *(F.rint(value / _GRID_STEP) * _GRID_STEP for value in features)
        )
        train_df = materialize(
            examples.groupBy(quantized.alias("cell"), "label").count()
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(F.col("cell")))
        )
        return cls(
            baseline,
            model.intercept,
            model.coefficients.toArray().tolist(),
            entity_counts,
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Add a ``probability`` column. The record's own kind is not used as a feature."""
        features = self.baseline.inputs(F.col("records"), F.col("conversions"))
        terms = (
            value * weight for value, weight in zip(features, self.weights, strict=True)
        )
        probability = 1 / (1 + F.exp(-sum(terms, self.intercept)))
        return lookup_join(records, self.entities, ["entity_id"]).select(
            *records.columns, probability.alias("probability")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory, writing ``model.json`` last as the commit marker."""
        model_dir = HadoopPath(self.entities.sparkSession, path)
        self.entities.write.parquet(f"{model_dir}/entities")
        params = {
            **asdict(self.baseline),
            "intercept": self.intercept,
            "weights": self.weights,
        }
        (model_dir / "model.json").create_with_text(json.dumps(params))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConversionModel:
        """Load a saved model."""
        model_dir = HadoopPath(spark, path)
        params = json.loads((model_dir / "model.json").read_text())
        intercept = params.pop("intercept")
        weights = params.pop("weights")
        entity_counts = spark.read.parquet(f"{model_dir}/entities")
        return cls(TrainingBaseline(**params), intercept, weights, entity_counts)
