"""Entry points that read the sources in a data directory. Caches use new scratch directories."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lakepub.scratch import new_scratch_dir
from lakepub.sources.cache import KeyedCache, read_cleansed, read_cohort, refresh_cache
from lakepub.sources.lake import arrived_between
from lakepub.sources.tables import load_lake, lake_path

BATCH_CUTOFFS = (datetime(2024, 7, 1), datetime(2024, 10, 1))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lake and validate its schema."""
    return load_lake(spark, data_dir)


def cleanse_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and cleanse the raw lake without using a cache."""
    return read_cleansed(spark, lake_path(data_dir))


def scan_cached_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleansed lake through a cache that is populated on first use."""
    return read_cleansed(spark, lake_path(data_dir), new_scratch_dir(spark, "cache"))


def refresh_source_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleansed cache and return its contents."""
    return refresh_cache(spark, lake_path(data_dir), new_scratch_dir(spark, "cache"))


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input cohort for feature jobs through the cache."""
    return read_cohort(spark, lake_path(data_dir), new_scratch_dir(spark, "cache"))


def merge_into_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lake into a keyed cache in three batches by arrival time, and read the cache."""
    lake_df = load_lake(spark, data_dir)
    cache = KeyedCache(spark, new_scratch_dir(spark, "keyed-cache"))
    for start, end in pairwise([None, *BATCH_CUTOFFS, None]):
        cache.merge(lake_df.filter(arrived_between(start, end)))
    return cache.read()
