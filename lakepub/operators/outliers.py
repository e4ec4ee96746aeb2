"""Iterative sigma clipping of outliers in integer columns."""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.operators.lookup import lookup_join
from lakepub.runtime import union_all
from lakepub.scratch import materialize

# Values within this distance of an interval bound each get their own bin; the rest share one.
_EDGE_WIDTH = 4096

Interval = tuple[int, int]


def clip_outliers(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: int = 5
) -> DataFrame:
    """Per group, repeatedly drop values over ``num_stddevs`` standard deviations from the mean.

    Runs to convergence and returns one row per group, with ``rounds`` (iterations that removed
    values), ``kept_rows``, ``removed_rows``, and the ``min_value``, ``max_value`` and
    ``mean_value`` of the retained values.

    The input is scanned once to build a histogram. The retained values always form an interval, so
    each iteration needs only sums over the histogram, and iterations that trim only near the
    bounds share one Spark job. Integer arithmetic keeps clipping independent of summation order.
    """
    histogram_df = materialize(
        df.filter(F.isnotnull(value_col))
        .groupBy(group_col, F.col(value_col).alias("_value"))
        .count()
    )
    joined_df = lookup_join(
        histogram_df,
        _compute_clip_intervals(histogram_df, group_col, num_stddevs),
        [group_col],
        "inner",
    )
    inlier = F.when(_is_within_interval(0), F.col("_value"))
    weight = F.col("count")
    inlier_count = F.sum(F.when(inlier.isNotNull(), weight))
    return joined_df.groupBy(group_col, "rounds").agg(
        inlier_count.alias("kept_rows"),
        (F.sum(weight) - inlier_count).alias("removed_rows"),
        F.min(inlier).alias("min_value"),
        F.max(inlier).alias("max_value"),
        (
            F.sum(weight * inlier.cast("decimal(19,0)")).cast("double") / inlier_count
        ).alias("mean_value"),
    )


def _compute_clip_intervals(
    histogram_df: DataFrame, group_col: str, num_stddevs: int
) -> DataFrame:
    """Return each group's final bounds (``_low``, ``_high``) and iteration count (``rounds``)."""

    def clip(table: pa.Table) -> pa.Table:
        return _clip_group(table, num_stddevs)

    schema = histogram_df.select(group_col).schema.toDDL()
    schema += ", _low bigint, _high bigint, rounds int, _is_settled boolean"
    bins_df = _aggregate_bins(
        histogram_df.withColumn("rounds", F.lit(0)), group_col, F.lit(False)
    )
    converged_dfs = []
    while True:
        intervals_df = materialize(
            bins_df.groupBy(group_col).applyInArrow(clip, schema)
        )
        converged_dfs.append(intervals_df.filter("_is_settled"))
        unconverged_df = intervals_df.filter("NOT _is_settled")
        if unconverged_df.isEmpty():
            return union_all(converged_dfs)
        remaining_df = lookup_join(
            histogram_df, unconverged_df, [group_col], "inner"
        ).filter(_is_within_interval(0))
        bins_df = _aggregate_bins(
            remaining_df, group_col, ~_is_within_interval(_EDGE_WIDTH)
        )


class _BinStats(NamedTuple):
    """Summary statistics for a bin covering a single value or a range of values."""

    rows: int
    total: int
    squares: int
    low: int
    high: int


def _is_within_interval(margin: int) -> Column:
    return F.col("_value").between(F.col("_low") + margin, F.col("_high") - margin)


def _aggregate_bins(
    histogram_df: DataFrame, group_col: str, needs_own_bin: Column
) -> DataFrame:
    """Aggregate each group into one bin per value matching ``needs_own_bin`` and one for the rest."""
    bin_stats = F.struct(
        F.sum("count"),
        F.expr("sum(count * CAST(_value AS DECIMAL(19, 0)))"),
        F.expr("sum(count * CAST(_value AS DECIMAL(19, 0)) * _value)"),
        F.min("_value"),
        F.max("_value"),
    )
    bin_key = F.when(needs_own_bin, F.col("_value")).alias("_apart")
    return histogram_df.groupBy(group_col, "rounds", bin_key).agg(
        bin_stats.alias("_lump")
    )


def _clip_group(table: pa.Table, num_stddevs: int) -> pa.Table:
    """Compute one group's next interval from its bins (at most ``2 * _EDGE_WIDTH + 1``)."""
    bins = [
        _BinStats(*map(int, stats.values())) for stats in table["_lump"].to_pylist()
    ]
    (low, high), iterations, has_converged = _clip_bins(bins, num_stddevs)
    rounds = pa.array([table["rounds"][0].as_py() + iterations], pa.int32())
    result = {
        "_low": [low],
        "_high": [high],
        "rounds": rounds,
        "_is_settled": [has_converged],
    }
    return pa.table({table.column_names[0]: table[0][:1], **result})


def _clip_bins(bins: list[_BinStats], num_stddevs: int) -> tuple[Interval, int, bool]:
    """Clip until an iteration removes nothing (converged) or splits a bin (needs rebinning).

    Returns the remaining interval, the number of iterations that removed values, and whether
    clipping converged.
    """
    iterations = 0
    while True:
        count, total, sum_squares, _, _ = map(sum, zip(*bins))
        # A value v is retained if |count * v - total| is at most this threshold.
        threshold = isqrt(num_stddevs**2 * (count * sum_squares - total**2))
        prev_bounds = min(stats.low for stats in bins), max(
            stats.high for stats in bins
        )
        low = max(prev_bounds[0], -((threshold - total) // count))
        high = min(prev_bounds[1], (total + threshold) // count)
        if (low, high) == prev_bounds:
            return prev_bounds, iterations, True
        iterations += 1
        bins = [stats for stats in bins if stats.high >= low and stats.low <= high]
        if any(stats.low < low or stats.high > high for stats in bins):
            return (low, high), iterations, False
