"""Cluster entities into behavioral segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.numbers import finite_or_null
from lakepub.functions.values import fill_default
from lakepub.models.conversion import is_conversion
from lakepub.scratch import materialize

_FEATURE_COLUMNS = ("mean_measure", "convert_share")
_CELLS_PER_STDDEV = 32


def segment_entities(
    cohort: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each entity's mean measure, conversion rate and the resulting k-means ``segment``.

    Both features are standardized first. K-means is trained on a fine grid of weighted cells, so
    iteration cost is independent of the number of entities.
    """
    entities = materialize(
        cohort.filter(F.isnotnull("entity_id"))
        .groupBy("entity_id")
        .agg(
            fill_default(F.avg(finite_or_null("measure")), 0.0).alias("mean_measure"),
            F.avg(is_conversion().cast("int")).alias("convert_share"),
        )
    )
    stats = entities.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c)) for c in _FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return entities.withColumn("segment", F.lit(0))
    z_scores = [
        (F.col(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, stats, strict=True)
    ]
    cells = entities.groupBy(
        *(F.floor(z_score * _CELLS_PER_STDDEV) for z_score in z_scores)
    ).agg(
        array_to_vector(F.array(*map(F.avg, z_scores))).alias("features"),
        F.count("*").alias("weight"),
    )
    estimator = KMeans(
        k=num_segments, seed=seed, weightCol="weight", predictionCol="segment", tol=0.01
    )
    model = estimator.fit(materialize(cells.select("features", "weight")))
    features_df = entities.withColumn("features", array_to_vector(F.array(*z_scores)))
    return model.transform(features_df).drop("features")
