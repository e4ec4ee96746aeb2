"""Predict the duration of records that have no end time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.times import elapsed_hours
from lakepub.runtime import create_local_dataframe
from lakepub.scratch import materialize

_INPUT_COLUMNS = ("kind", "tier", "day_part")
_NUM_HASHED_FEATURES = 256

# Predictions are clamped to between one second and one year.
_LOG_HOURS_RANGE = (math.log(1 / 3600), math.log(365 * 24))


@dataclass(frozen=True)
class DurationModel:
    """A ridge regression of log hours on kind, tier and time of day.

    It is trained on the median for each feature combination, weighted by row count. This needs a
    single scan and is robust to outliers from bad timestamps. Feature hashing avoids building a
    vocabulary and handles unseen and null values.
    """

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, records: DataFrame) -> DurationModel:
        """Fit the model on records with a positive duration."""
        hours = elapsed_hours("started_at", "ended_at")
        medians = (
            _with_day_part(records.filter(hours > 0))
            .groupBy(*_INPUT_COLUMNS)
            .agg(
                F.percentile_approx(F.log(hours), 0.5, 500).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        # Add a one-hour pseudo-observation as a prior so the model can be fitted on empty input.
        prior = create_local_dataframe(
            records.sparkSession, [(0.0, 1)], "label double, weight bigint"
        )
        train_df = _with_features(
            materialize(medians.unionByName(prior, allowMissingColumns=True))
        )
        estimator = LinearRegression(weightCol="weight", regParam=0.01, solver="normal")
        return cls(estimator.fit(train_df))

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_hours``, which is always positive and finite."""
        low, high = map(F.lit, _LOG_HOURS_RANGE)
        hours = F.exp(F.least(F.greatest("prediction", low), high))
        scored = self.regression.transform(_with_features(_with_day_part(records)))
        return scored.select(*records.columns, hours.alias("predicted_hours"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> DurationModel:
        """Load a saved model."""
        return cls(LinearRegressionModel.load(path))


def _with_day_part(df: DataFrame) -> DataFrame:
    return df.withColumn("day_part", F.floor(F.hour("started_at") / 6).cast("string"))


def _with_features(df: DataFrame) -> DataFrame:
    # The feature cross also distinguishes kinds whose individual hashes collide.
    crossed = df.withColumn("kind_in_tier", F.concat_ws("/", "kind", "tier"))
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*_INPUT_COLUMNS, "kind_in_tier"],
        outputCol="features",
    )
    return hasher.transform(crossed)
