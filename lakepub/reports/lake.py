"""Exact data quality and timing reports for lake records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.functions.numbers import bits_to_decimal
from lakepub.functions.times import SECONDS_PER_HOUR, elapsed_seconds, epoch_hours
from lakepub.functions.values import any_of, fill_default, presence_flag, presence_flags
from lakepub.operators.filters import is_not_deleted, lacks_tag
from lakepub.operators.outliers import clip_outliers
from lakepub.operators.quantiles import count_rows, percentile, rank_values
from lakepub.plans.features import DEFAULT_SCORE_RULE, ScoreRule
from lakepub.runtime import create_local_dataframe
from lakepub.sources.cohort import DEFAULT_COHORT_RULES, CohortRules

KEPT = "kept"


def filter_funnel(
    lake_df: DataFrame,
    quarantine_path: str,
    rules: CohortRules = DEFAULT_COHORT_RULES,
    score_rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Count the rows and entities rejected by each rule of the prepare job, and those that pass.

    A row's ``outcome`` is the first rule it fails. Rejected rows are written with all their
    columns to ``quarantine_path``, which must not already exist.
    """
    checks = {
        "tags": lacks_tag("tags", rules.blocked_tag),
        "deleted": is_not_deleted("deleted"),
        "tier": F.col("tier").isin(*rules.tiers),
        "row_id": F.isnotnull("row_id"),
        "score": score_rule.qualifies(),
    }
    failures = (
        F.when(~fill_default(predicate, False), name)
        for name, predicate in checks.items()
    )
    labelled_df = lake_df.withColumn("outcome", F.coalesce(*failures, F.lit(KEPT)))
    labelled_df.filter(F.col("outcome") != KEPT).write.parquet(quarantine_path)

    zero_counts = [(outcome, None, 0) for outcome in (*checks, KEPT)]
    return (
        labelled_df.groupBy("outcome", "entity_id")
        .count()
        .union(
            create_local_dataframe(
                lake_df.sparkSession,
                zero_counts,
                "outcome string, id bigint, count bigint",
            )
        )
        .groupBy("outcome")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("entity_id").alias("entity_count"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the null, empty, present and distinct values in each column.

    A single scan unpivots each cell into a narrow row with one value column (slot) per data type,
    so values are compared in their native type and pre-aggregated before the shuffle.
    """
    slot_types = {
        f"slot_{i}": t
        for i, t in enumerate(dict.fromkeys(f.dataType for f in df.schema))
    }
    typed_nulls = {
        slot: F.lit(None).cast(data_type) for slot, data_type in slot_types.items()
    }
    slot_arrays = [
        F.array(
            *(
                f.name if f.dataType == data_type else typed_nulls[slot]
                for f in df.schema
            )
        )
        for slot, data_type in slot_types.items()
    ]
    cells = F.inline(F.arrays_zip(F.lit(list(range(len(df.columns)))), *slot_arrays))
    has_value = any_of(map(F.isnotnull, slot_types))
    is_present = (
        sum(presence_flag(slot, data_type) for slot, data_type in slot_types.items())
        > 0
    )
    count_exprs = {
        "null_rows": F.sum(F.when(~has_value, F.col("count"))),
        "empty_rows": F.sum(F.when(has_value & ~is_present, F.col("count"))),
        "present_rows": F.sum(F.when(is_present, F.col("count"))),
        "distinct_values": F.count_if(has_value),
    }
    column_stats_df = (
        df.select(cells.alias("position", *slot_types))
        .groupBy("position", *slot_types)
        .count()
        .groupBy("position")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    ddl = "position int, column_name string"
    column_names_df = create_local_dataframe(
        df.sparkSession, enumerate(df.columns), ddl
    )
    return (
        column_names_df.join(column_stats_df, "position", "left")
        .drop("position")
        .fillna(0)
    )


def count_presence_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per presence pattern of ``columns``, shown as a bit mask and its decimal value."""
    flags = (flag.cast("string") for flag in presence_flags(df, columns).values())
    return (
        df.groupBy(F.concat(*flags).alias("pattern"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "pattern", bits_to_decimal("pattern").alias("pattern_value"), "row_count"
        )
    )


def summarize_late_arrivals(lake_df: DataFrame, run_minute: int = 30) -> DataFrame:
    """Summarise, per ``ended_at`` date, how many hourly runs (at ``run_minute``) records missed."""

    def get_last_run_hour(timestamp_col: str) -> Column:
        return epoch_hours(timestamp_col) - (F.minute(timestamp_col) < run_minute).cast(
            "int"
        )

    missed_runs = F.greatest(
        get_last_run_hour("landed_at") - get_last_run_hour("ended_at"), F.lit(0)
    )
    delays_df = lake_df.filter(
        F.isnotnull("ended_at") & F.isnotnull("landed_at")
    ).select(
        F.col("ended_at").cast("date").alias("end_date"), missed_runs.alias("missed")
    )
    return (
        rank_values(delays_df, ["end_date"], "missed")
        .groupBy("end_date")
        .agg(
            count_rows().alias("row_count"),
            count_rows(F.col("missed") > 0).alias("late_rows"),
            F.max("missed").alias("max_missed_runs"),
            percentile("missed", 95).alias("p95_missed_runs"),
        )
    )


def summarize_clipped_durations(
    cohort_df: DataFrame, max_deviations: int = 5
) -> DataFrame:
    """Compute the min, max and mean duration per tier after iterative outlier clipping."""
    durations_df = cohort_df.select(
        "tier", elapsed_seconds("started_at", "ended_at").alias("seconds")
    )
    stats_in_hours = [
        (F.col(f"{statistic}_value") / SECONDS_PER_HOUR).alias(f"{statistic}_hours")
        for statistic in ("min", "max", "mean")
    ]
    return clip_outliers(durations_df, "tier", "seconds", max_deviations).select(
        "tier", "rounds", "kept_rows", "removed_rows", *stats_in_hours
    )
