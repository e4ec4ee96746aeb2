"""Batch enrichment with published features, the bulk equivalent of online key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.values import fill_default
from lakepub.operators.filters import filter_not_null
from lakepub.operators.lookup import lookup_join
from lakepub.serving.loading import KeyLayout


def attach_features(
    records_df: DataFrame,
    features_df: DataFrame,
    layout: KeyLayout,
    default: object = 0,
) -> DataFrame:
    """Left join features onto records by key and add an ``is_found`` flag.

    Unmatched records, records with a null join key and null feature values all get ``default``.
    """
    feature_cols = [name for name in features_df.columns if name not in layout.keys]
    lookup_df = filter_not_null(features_df, layout.keys).withColumn(
        "is_found", F.lit(True)
    )
    return lookup_join(records_df, lookup_df, layout.keys).select(
        *records_df.columns,
        *(fill_default(name, default).alias(name) for name in feature_cols),
        fill_default("is_found", False).alias("is_found"),
    )
