"""Streaming jobs over lake records.

Start a job's ``writer`` with :func:`lakepub.streaming.files.start_stream` and call ``read`` for
its current output. Records can arrive months late and must still be processed, so no job uses a
watermark. Results don't depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakepub.functions.times import (
    duration_hours,
    elapsed_seconds,
    epoch_hours,
    hour_start,
)
from lakepub.functions.values import fill_default
from lakepub.operators.filters import filter_not_null
from lakepub.operators.keyed import deduplicate_by_key
from lakepub.operators.lookup import lookup_join
from lakepub.plans.features import (
    HISTORY_COLUMNS,
    DEFAULT_SCORE_RULE,
    ScoreRule,
    compute_features_for_entities,
    get_affected_entities,
)
from lakepub.scratch import materialization_scope
from lakepub.sources.cohort import (
    DEFAULT_COHORT_RULES,
    CohortRules,
    cleanse,
    select_cohort,
)
from lakepub.sources.lake import LAKE_SCHEMA
from lakepub.storage.buckets import BucketedTable


class LakeStreamJob(ABC):
    """Base class for jobs that maintain a table at ``path`` from a stream of lake records.

    ``buckets`` is the number of buckets for jobs that write a keyed table.
    """

    #: The schema that the job's input stream must declare.
    reads = LAKE_SCHEMA.without("payload")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CohortRules = DEFAULT_COHORT_RULES,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.rules = rules
        self.buckets = buckets

    @abstractmethod
    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw lake records, without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    def _cohort(self, records_df: DataFrame) -> DataFrame:
        return select_cohort(cleanse(records_df, self.rules), self.rules)


class AppendJob(LakeStreamJob):
    """Appends to a Parquet directory. Spark's file sink log guarantees exactly-once output."""

    @abstractmethod
    def new_rows(self, records_df: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        return (
            self.new_rows(records_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class CleanseToCache(AppendJob):
    """Appends to the cleansed cache as lake files arrive, avoiding a full rebuild."""

    def new_rows(self, records_df: DataFrame) -> DataFrame:
        return cleanse(records_df, self.rules)


class DeduplicateRecords(AppendJob):
    """Deduplicates record versions. Rows that differ only in ``landed_at`` are duplicates.

    State holds an ID and a SHA-256 digest per version, regardless of payload size. Spark doesn't
    deduplicate a stream before the shuffle, so each task first deduplicates its Arrow batches;
    otherwise every copy of a heavily duplicated version would be shuffled to one task.
    """

    reads = LAKE_SCHEMA

    def new_rows(self, records_df: DataFrame) -> DataFrame:
        versions_df = filter_not_null(records_df, ["row_id"]).drop("landed_at")
        # Adding zero normalizes -0.0 to 0.0 so that equal values hash the same.
        fields = [
            (
                F.col(name) + 0 if type_name in ("float", "double") else F.col(name)
            ).alias(name)
            for name, type_name in versions_df.dtypes
        ]
        row_json = F.to_json(
            F.struct(*fields), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        hashed_df = versions_df.withColumn("_digest", F.unhex(F.sha2(row_json, 256)))
        return (
            hashed_df.mapInArrow(_deduplicate_within_batches, hashed_df.schema)
            .dropDuplicates(["row_id", "_digest"])
            .drop("_digest")
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))


class UpsertJob(LakeStreamJob):
    """Upserts each micro-batch into a table, keeping the highest row by ``precedence`` per key."""

    keys: Sequence[str]
    precedence: Sequence[str]

    @abstractmethod
    def changed_rows(self, cohort_df: DataFrame) -> DataFrame:
        """Return the stream of rows to upsert."""

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        # The merge is idempotent, so a replayed batch is merged again. It must not be skipped,
        # because Spark commits aggregation state only when the batch's output is consumed.
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table().merge(batch_df, merge_by_precedence)

        def merge_by_precedence(
            existing_df: DataFrame, batch_df: DataFrame
        ) -> DataFrame:
            return deduplicate_by_key(
                existing_df.unionByName(batch_df), self.keys, self.precedence
            )

        changes_df = self.changed_rows(self._cohort(records_df))
        return changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> BucketedTable:
        return BucketedTable(self.spark, self.path, self.keys, self.buckets)


class EntityState(UpsertJob):
    """Tracks counts, minimum measure and latest start per entity. A higher row count is newer."""

    keys, precedence = ("entity_id",), ("row_count",)

    def changed_rows(self, cohort_df: DataFrame) -> DataFrame:
        return cohort_df.groupBy("entity_id").agg(
            F.count("*").alias("row_count"),
            F.count("item_key").alias("item_count"),
            fill_default(F.min("measure"), 0.0).alias("min_measure"),
            F.max("started_at").alias("last_started_at"),
        )


class HourlyActivity(UpsertJob):
    """Totals rows and seconds by start hour and kind group. Late rows update their start hour."""

    keys, precedence = ("hour_start", "kind_group"), ("row_count",)

    def changed_rows(self, cohort_df: DataFrame) -> DataFrame:
        seconds = fill_default(elapsed_seconds("started_at", "ended_at"), 0)
        return (
            filter_not_null(cohort_df, ["started_at"])
            .groupBy(
                hour_start(epoch_hours("started_at")).alias("hour_start"), "kind_group"
            )
            .agg(F.count("*").alias("row_count"), F.sum(seconds).alias("total_seconds"))
        )


class LatestPerItem(UpsertJob):
    """Keeps the latest record per entity and item, ignoring older rows that arrive out of order."""

    keys = ("entity_id", "item_key")
    precedence = ("landed_at", "row_id", "duration_hours", "measure")
    batches_are_keyed = False

    def changed_rows(self, cohort_df: DataFrame) -> DataFrame:
        return (
            filter_not_null(cohort_df, self.keys)
            .withColumn("duration_hours", duration_hours("started_at", "ended_at"))
            .select(*self.keys, *self.precedence)
        )


class FeatureRefresh(LakeStreamJob):
    """Recomputes the prepare job's features for the entities affected by each micro-batch.

    History is stored in a table rather than in streaming state, where one task would hold all rows
    of a hot key. History and features are bucketed by entity. Each batch appends its records, then
    reads and updates only the buckets of the affected entities.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CohortRules = DEFAULT_COHORT_RULES,
        buckets: int | None = None,
        score: ScoreRule = DEFAULT_SCORE_RULE,
    ):
        super().__init__(spark, path, rules, buckets)
        self.score = score
        self._history = BucketedTable(spark, f"{path}/history", ["entity_id"], buckets)
        self._features = BucketedTable(
            spark, f"{path}/features", ["entity_id"], buckets
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        cohort_df = self._cohort(records_df).select(*HISTORY_COLUMNS)
        return cohort_df.writeStream.foreachBatch(self.revise)

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of cohort records. A retry redoes only the uncommitted step."""
        self._history.append(batch_df, batch_id)
        with materialization_scope(self.spark):
            affected_df = get_affected_entities(batch_df)

            def replace_affected_entities(
                existing_df: DataFrame, updated_df: DataFrame
            ) -> DataFrame:
                return lookup_join(
                    existing_df, affected_df, ["entity_id"], "left_anti"
                ).unionByName(updated_df)

            updated_df = compute_features_for_entities(
                affected_df, self._history.read(near=affected_df), self.score
            )
            self._features.merge(updated_df, replace_affected_entities, batch_id)

    def read(self) -> DataFrame:
        return self._features.read()
