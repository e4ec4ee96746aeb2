"""Reports on queued and served features: snapshot audits, change history and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepub.functions.numbers import finite_or_null
from lakepub.functions.values import any_of, fill_default
from lakepub.operators.lookup import lookup_join
from lakepub.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from lakepub.scratch import materialize
from lakepub.serving.loading import KeyLayout
from lakepub.serving.pointers import ROLES
from lakepub.storage.commits import COMMIT_ORDER

_SNAPSHOT_KEYS = ["queue_name", "snapshot_name"]


def audit_snapshots(
    snapshots_df: DataFrame, commits_df: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Report each snapshot's commit status and count what a load would reject, keep or overwrite.

    A key conflicts if its rows differ in any value column. Exact duplicates are not conflicts.
    """
    value_cols = _value_columns(snapshots_df, layout)
    # Per-column min, max and count allow hash aggregation, unlike min and max of a struct.
    conflict_checks = [
        ~F.equal_null(F.min(name), F.max(name))
        | F.count(name).between(1, F.count("*") - 1)
        for name in value_cols
    ]
    key_stats_df = snapshots_df.groupBy(*_SNAPSHOT_KEYS, *layout.keys).agg(
        F.count("*").alias("rows"), any_of(conflict_checks).alias("varies")
    )
    is_missing_key = layout.lacks_key()
    count_exprs = {
        "row_count": F.sum("rows"),
        "null_key_rows": F.sum(F.when(is_missing_key, F.col("rows"))),
        "distinct_keys": F.count_if(~is_missing_key),
        "conflicting_keys": F.count_if(~is_missing_key & F.col("varies")),
    }
    return (
        key_stats_df.groupBy(*_SNAPSHOT_KEYS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(commits_df, _SNAPSHOT_KEYS, "full")
        .select(
            *_SNAPSHOT_KEYS,
            F.isnotnull("committed_at").alias("is_committed"),
            *(fill_default(name, 0).alias(name) for name in count_exprs),
        )
    )


def build_feature_history(
    snapshots_df: DataFrame, commits_df: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Build an SCD Type 2 history from each queue's full snapshots, with one row per key version.

    ``valid_from`` is the commit time of the version's first snapshot. ``valid_to`` is the commit
    time of the snapshot after its last, or null for a current version. Snapshots are deduplicated
    by key first, so a key's window partition has one row per snapshot containing that key.
    """
    value_cols = _value_columns(snapshots_df, layout)
    sequence_agg = {
        "step": RunningAggregate("count", "snapshot_name", WindowFrame.THROUGH)
    }
    numbered_commits_df = with_running_aggregates(
        commits_df, ["queue_name"], COMMIT_ORDER, sequence_agg
    )
    next_commits_df = numbered_commits_df.select(
        "queue_name",
        (F.col("step") - 1).alias("step"),
        F.col("committed_at").alias("next_commit"),
    )
    timeline_df = materialize(
        numbered_commits_df.join(next_commits_df, ["queue_name", "step"], "left")
    )
    committed_rows_df = lookup_join(
        snapshots_df, timeline_df.select(*_SNAPSHOT_KEYS), _SNAPSHOT_KEYS, "left_semi"
    )
    deduped_df = lookup_join(
        layout.winners(committed_rows_df, _SNAPSHOT_KEYS),
        timeline_df,
        _SNAPSHOT_KEYS,
        "inner",
    )
    key_window = Window.partitionBy("queue_name", *layout.keys).orderBy("step")

    def differs_at(offset: int) -> Column:
        """Check whether the key is missing or has different values ``offset`` snapshots away."""
        adjacent_row = F.lead(
            F.struct(F.col("step") - offset, *value_cols), offset
        ).over(key_window)
        return ~F.equal_null(adjacent_row, F.struct("step", *value_cols))

    version_start = F.when(F.col("begins"), F.struct("snapshot_name", "committed_at"))
    return (
        deduped_df.withColumns({"begins": differs_at(-1), "ends": differs_at(1)})
        .withColumn("start", F.last(version_start, ignorenulls=True).over(key_window))
        .filter("ends")
        .select(
            "queue_name",
            F.col("start.snapshot_name").alias("first_snapshot"),
            *layout.keys,
            *value_cols,
            F.col("start.committed_at").alias("valid_from"),
            F.col("next_commit").alias("valid_to"),
        )
    )


def _value_columns(snapshots_df: DataFrame, layout: KeyLayout) -> list[str]:
    return [
        name
        for name in snapshots_df.columns
        if name not in (*_SNAPSHOT_KEYS, *layout.keys)
    ]


def compute_feature_drift(
    pointers_df: DataFrame, serving_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compare each feature's finite values between the live and standby tables of every alias.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic: the maximum distance between
    the two cumulative distributions. It is null if either table has no values.
    """
    table_pairs_df = pointers_df.filter(F.col("live_table") != F.col("standby_table"))
    table_roles_df = table_pairs_df.unpivot(
        "table_alias", [f"{role}_table" for role in ROLES], "role", "table_name"
    )
    numeric_df = serving_df.select(
        "table_name", *(F.col(f).cast("double") for f in feature_cols)
    )
    group_keys = ["table_alias", "feature"]
    histogram_df = (
        lookup_join(numeric_df, table_roles_df, ["table_name"], "inner")
        .unpivot(["table_alias", "role"], list(feature_cols), "feature", "value")
        .filter(finite_or_null("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(
            *(
                F.count_if(F.col("role") == f"{role}_table").alias(role)
                for role in ROLES
            )
        )
    )
    window_sums = {
        f"{role}_{frame.name}": RunningAggregate("sum", role, frame)
        for role in ROLES
        for frame in (WindowFrame.THROUGH, WindowFrame.WHOLE)
    }
    live_cdf, standby_cdf = (
        F.try_divide(f"{role}_THROUGH", f"{role}_WHOLE") for role in ROLES
    )
    drift_df = (
        with_running_aggregates(
            materialize(histogram_df), group_keys, ["value"], window_sums
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(role).alias(f"{role}_values") for role in ROLES),
            *(
                F.try_divide(F.sum(F.col(role) * F.col("value")), F.sum(role)).alias(
                    f"{role}_mean"
                )
                for role in ROLES
            ),
            F.max(F.abs(live_cdf - standby_cdf)).alias("max_gap"),
        )
    )
    all_groups_df = table_pairs_df.select(
        "table_alias", F.explode(F.lit(list(feature_cols))).alias("feature")
    )
    return all_groups_df.join(drift_df, group_keys, "left").fillna(
        0, [f"{role}_values" for role in ROLES]
    )
