"""Predefined queries that train and apply the models on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.functions.times import elapsed_hours, utc_literal
from lakepub.models.conversion import ConversionModel, is_conversion
from lakepub.models.duration import DurationModel
from lakepub.models.segments import segment_entities
from lakepub.scratch import new_scratch_dir
from lakepub.sources.tables import load_cohort

TRAINING_CUTOFF = datetime(2024, 10, 1)


def _split_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cohort = load_cohort(spark, data_dir)
    is_train = F.col("started_at") < utc_literal(TRAINING_CUTOFF)
    return cohort.filter(is_train), cohort.filter(~is_train)


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the duration model on records before the cutoff, save it, and score the test set."""
    train_df, test_df = _split_train_test(spark, data_dir)
    model = DurationModel.fit(train_df)
    model.save(new_scratch_dir(spark, "duration-model"))
    actual = elapsed_hours("started_at", "ended_at").alias("duration_hours")
    return model.score(test_df).select(
        "row_id", "started_at", actual, "predicted_hours"
    )


def conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the conversion model on records before the cutoff, save it, and score the test set."""
    train_df, test_df = _split_train_test(spark, data_dir)
    model = ConversionModel.fit(train_df)
    model.save(new_scratch_dir(spark, "conversion-model"))
    records = test_df.select(
        "row_id",
        "entity_id",
        "tier",
        "measure",
        "started_at",
        is_conversion().alias("converted"),
    )
    return model.score(records).select(
        "row_id", "started_at", "converted", "probability"
    )


def entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity in the cohort to one of four behavioral segments."""
    return segment_entities(load_cohort(spark, data_dir))
