"""Materialized caches of the cleansed lake, so feature jobs do not repeat the cleansing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepub.errors import InvalidJobError
from lakepub.operators.filters import filter_not_null
from lakepub.operators.keyed import deduplicate_by_key
from lakepub.sources.cohort import (
    DEFAULT_COHORT_RULES,
    CohortRules,
    cleanse,
    select_cohort,
)
from lakepub.sources.lake import read_lake
from lakepub.storage.buckets import BucketedTable
from lakepub.storage.paths import COMMIT_MARKER
from lakepub.storage.versions import VersionedDataset

# The metadata log in which a Structured Streaming file sink records its committed files.
_STREAM_LOG = "_spark_metadata"


def refresh_cache(
    spark: SparkSession,
    lake_path: str,
    cache_path: str,
    rules: CohortRules = DEFAULT_COHORT_RULES,
) -> DataFrame:
    """Replace the cache with the cleansed lake and return it.

    Readers see the previous version until the new one is fully written.
    """
    cache = VersionedDataset(spark, cache_path)
    if (cache.folder / _STREAM_LOG).exists():
        raise InvalidJobError(f"the cache {cache_path} is kept up to date by a stream")
    cache.replace(cleanse(read_lake(spark, lake_path), rules))
    return cache.read()


def read_cleansed(
    spark: SparkSession,
    lake_path: str,
    cache_path: str | None = None,
    rules: CohortRules = DEFAULT_COHORT_RULES,
) -> DataFrame:
    """Return cleansed records from the raw lake, or from the cache if ``cache_path`` is set.

    An existing cache is read without a freshness check. It can be :func:`refresh_cache` output, a
    plain committed Parquet directory or a streaming file sink. A missing cache is populated first.
    """
    if cache_path is None:
        return cleanse(read_lake(spark, lake_path), rules)
    cache = VersionedDataset(spark, cache_path)
    if cache.exists():
        return cache.read()
    if (cache.folder / COMMIT_MARKER).exists() or (cache.folder / _STREAM_LOG).exists():
        return spark.read.parquet(cache_path)
    return refresh_cache(spark, lake_path, cache_path, rules)


def read_cohort(
    spark: SparkSession,
    lake_path: str,
    cache_path: str | None = None,
    rules: CohortRules = DEFAULT_COHORT_RULES,
) -> DataFrame:
    """Select the cohort from :func:`read_cleansed`. This is the input to every feature job."""
    return select_cohort(read_cleansed(spark, lake_path, cache_path, rules), rules)


def get_latest_deliveries(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest delivery per ``row_id`` by ``landed_at``, dropping rows with a null ID."""
    return deduplicate_by_key(
        filter_not_null(df, ["row_id"]), ["row_id"], ["landed_at"], count_as
    )


class KeyedCache:
    """A cleansed cache with one row per record, updated by merging batches of deliveries.

    Each record's latest delivery is stored even if it is deleted or blocked. Such rows act as
    tombstones and are filtered on read, so a late-arriving older delivery cannot restore the
    record. The payload column is stored only as a tiebreaker and is pruned on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CohortRules = DEFAULT_COHORT_RULES,
        buckets: int | None = None,
    ):
        self.rules = rules
        self._deliveries = BucketedTable(
            spark, f"{path}/deliveries", ["row_id"], buckets
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert raw lake rows. The merge is idempotent and independent of batch order."""
        self._deliveries.merge(
            filter_not_null(deliveries_df, ["row_id"]),
            lambda existing_df, batch_df: get_latest_deliveries(
                existing_df.unionByName(batch_df)
            ),
        )

    def read(self) -> DataFrame:
        """Return the records whose latest delivery passes cleansing."""
        return cleanse(self._deliveries.read(), self.rules)
