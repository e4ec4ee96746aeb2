"""Lake record cleansing and cohort selection for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lakepub.functions.values import label_by_membership, presence_flags
from lakepub.operators.filters import (
    exclude_deleted,
    exclude_tagged,
    filter_in,
    filter_not_null,
)


@dataclass(frozen=True)
class CohortRules:
    """Rules for filtering feature job input and mapping record kinds to groups."""

    blocked_tag: str = "blocked"
    tiers: Sequence[str] = ("A", "B", "C")
    kind_groups: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "browse": ("view", "click"),
            "convert": ("purchase", "signup"),
        }
    )


DEFAULT_COHORT_RULES = CohortRules()


def cleanse(lake_df: DataFrame, rules: CohortRules = DEFAULT_COHORT_RULES) -> DataFrame:
    """Drop blocked and deleted records and the large payload column, and add ``has_measure``."""
    return (
        lake_df.transform(exclude_tagged, "tags", rules.blocked_tag)
        .transform(exclude_deleted, "deleted")
        .withColumns(presence_flags(lake_df, ["measure"]))
        .drop("payload")
    )


def select_cohort(
    cleansed_df: DataFrame, rules: CohortRules = DEFAULT_COHORT_RULES
) -> DataFrame:
    """Keep cleansed records with a non-null ID and an allowed tier, and add ``kind_group``."""
    return (
        cleansed_df.transform(filter_in, "tier", rules.tiers)
        .transform(filter_not_null, ["row_id"])
        .withColumn("kind_group", label_by_membership("kind", rules.kind_groups))
    )
