"""Per-record time and history features for the serving table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.functions.times import duration_hours, hour_of_day, month_of_year
from lakepub.functions.values import presence_flags
from lakepub.operators.filters import is_tagged_or_above
from lakepub.operators.lookup import lookup_join
from lakepub.operators.records import RecordSchema
from lakepub.operators.running import prior_count, running_min, with_running_aggregates
from lakepub.scratch import materialize

FEATURE_SCHEMA = RecordSchema(
    {
        "item_key": "bigint",
        "end_month": "int",
        "duration_hours": "double",
        "prior_count": "bigint",
        "running_min": "double",
        "has_kind": "int",
    }
)
FEATURE_COLUMNS = tuple(FEATURE_SCHEMA.types)

# Histories are ordered by measure, with all other feature inputs as tiebreakers. Rows that still
# tie are interchangeable, so the result is deterministic.
HISTORY_ORDER = (
    "measure",
    "row_id",
    "item_key",
    "kind",
    "score_text",
    "started_at",
    "ended_at",
)
HISTORY_COLUMNS = ("entity_id", *HISTORY_ORDER)

# ID columns that must be stored with the features to support incremental refresh.
RECORD_IDS = ("entity_id", "row_id")


@dataclass(frozen=True)
class ScoreRule:
    """Serving filter that accepts pinned records and eligible records scoring above a threshold."""

    pinned_tag: str = "pinned"
    excluded_kind: str = "error"
    threshold: float = 100.0

    def qualifies(self) -> Column:
        """Return a predicate that is true for records to serve, and false or null otherwise."""
        is_eligible = F.col("kind") != self.excluded_kind
        return is_tagged_or_above(
            "score_text", self.pinned_tag, self.threshold, is_eligible
        )


DEFAULT_SCORE_RULE = ScoreRule()


def time_columns() -> dict[str, Column]:
    """Return the time feature expressions. Each defaults to 0 if a required timestamp is null."""
    return {
        "duration_hours": duration_hours("started_at", "ended_at"),
        "start_hour": hour_of_day("started_at"),
        "end_hour": hour_of_day("ended_at"),
        "end_month": month_of_year("ended_at"),
    }


def with_history(df: DataFrame, order: Sequence[str] = HISTORY_ORDER) -> DataFrame:
    """Add the ``prior_count`` of items and ``running_min`` of measure, partitioned by entity."""
    aggregates = {
        "prior_count": prior_count("item_key"),
        "running_min": running_min("measure"),
    }
    return with_running_aggregates(df, ["entity_id"], order, aggregates)


def compute_entity_features(
    cohort_df: DataFrame,
    score_rule: ScoreRule = DEFAULT_SCORE_RULE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns followed by the features for each qualifying cohort record.

    The score filter runs after the history aggregates, so filtered-out records still count in them.
    """
    return (
        with_history(cohort_df.select(*dict.fromkeys([*HISTORY_COLUMNS, *keep])))
        .filter(score_rule.qualifies())
        .withColumns(time_columns() | presence_flags(cohort_df, ["kind"]))
        .select(*keep, *FEATURE_COLUMNS)
    )


def get_affected_entities(new_records_df: DataFrame) -> DataFrame:
    """Return the distinct entities whose features are affected by the new cohort records."""
    return materialize(new_records_df.select("entity_id").distinct())


def compute_features_for_entities(
    entities_df: DataFrame,
    cohort_df: DataFrame,
    score_rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Compute features for the given entities from their full histories, keeping ``RECORD_IDS``."""
    history_df = lookup_join(
        cohort_df.select(*HISTORY_COLUMNS), entities_df, ["entity_id"], "left_semi"
    )
    return compute_entity_features(materialize(history_df), score_rule, keep=RECORD_IDS)


def refresh_features(
    stored_df: DataFrame,
    cohort_df: DataFrame,
    new_records_df: DataFrame,
    score_rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Incrementally refresh stored features. ``cohort_df`` must already include ``new_records_df``.

    A late record can sort anywhere in its entity's history, so affected entities are fully
    recomputed and the rest are left unchanged. The added ``recomputed`` column distinguishes them.
    """
    affected_entities_df = get_affected_entities(new_records_df)
    unchanged_df = lookup_join(
        stored_df.select(*RECORD_IDS, *FEATURE_COLUMNS),
        affected_entities_df,
        ["entity_id"],
        "left_anti",
    )
    recomputed_df = compute_features_for_entities(
        affected_entities_df, cohort_df, score_rule
    )
    return unchanged_df.withColumn("recomputed", F.lit(False)).unionByName(
        recomputed_df.withColumn("recomputed", F.lit(True))
    )
