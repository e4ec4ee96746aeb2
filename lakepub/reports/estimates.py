"""Single-pass estimates. Each task builds a fixed-size sketch, so no raw records are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.times import elapsed_hours, month_of_year

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def estimate_key_counts(cohort_df: DataFrame) -> DataFrame:
    """Estimate distinct entity, item and serving key counts per tier and overall (tier 'all')."""
    serving_key = F.when(
        F.isnotnull("item_key"), F.xxhash64("item_key", month_of_year("ended_at"))
    )
    key_cols = {
        "entities": "entity_id",
        "item_keys": "item_key",
        "serving_keys": serving_key,
    }
    by_tier_df = cohort_df.groupBy("tier").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key, _HLL_PRECISION).alias(name)
            for name, key in key_cols.items()
        ),
    )
    overall_df = by_tier_df.agg(
        F.lit("all").alias("tier"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in key_cols),
    )
    return by_tier_df.unionByName(overall_df).withColumns(
        {name: F.hll_sketch_estimate(name) for name in key_cols}
    )


def estimate_duration_quantiles(
    cohort_df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate duration percentiles per month, with relative rank error at most ``rank_error``."""
    fractions = [pct / 100 for pct in percentiles]
    return (
        cohort_df.filter(F.isnotnull("started_at") & F.isnotnull("ended_at"))
        .groupBy(F.month("ended_at").alias("end_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                elapsed_hours("started_at", "ended_at"), fractions, int(1 / rank_error)
            ).alias("quantiles"),
        )
        .select(
            "end_month",
            "row_count",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "duration_hours"
            ),
        )
        .select("end_month", "pct", "row_count", "duration_hours")
    )


def estimate_frequent_values(
    df: DataFrame, column: str, share: float = 0.01
) -> DataFrame:
    """Estimate counts for values, including null, with a relative frequency of at least ``share``.

    Values below ``share / 2`` are never reported. Count error is under ``share / 4`` of all rows.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the row count, here share / 10.
    top_k = int(2 / share)
    max_items_tracked = int(35 / share)
    top_values = F.call_function(
        "approx_top_k", F.col(column), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        df.agg(top_values.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias(column, "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
    )
