"""Exact medians and percentiles per group, without collecting a group's values in memory.

:func:`rank_values` builds a cumulative histogram. :func:`median` and
:func:`percentile` are aggregates over that histogram::

    rank_values(df, ["host"], "wait_ms").groupBy("host").agg(percentile("wait_ms", 95))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from lakepub.scratch import materialize


def rank_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and distinct value, with its ``occurrences`` and rank in the group.

    Nulls are kept and counted but excluded from ranking. ``also_by`` breaks down the occurrences
    by additional columns, so callers can derive other counts from the same pass.
    """
    histogram_df = df.groupBy(*group_cols, value_col, *also_by).agg(
        F.count("*").alias("occurrences")
    )
    weight = F.when(F.isnotnull(value_col), F.col("occurrences"))
    rank_aggregates = {
        "last_rank": RunningAggregate("sum", weight, WindowFrame.THROUGH),
        "value_count": RunningAggregate("sum", weight, WindowFrame.WHOLE),
    }
    return with_running_aggregates(
        materialize(histogram_df), group_cols, [value_col], rank_aggregates
    )


def count_rows(condition: Column | None = None) -> Column:
    """Count the input rows represented by the histogram, optionally filtered by ``condition``."""
    if condition is None:
        return F.sum("occurrences")
    return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile, with ``percent`` on a scale of 0 to 100."""
    return _min_where(
        value_col, F.col("last_rank") * 100 >= F.col("value_count") * percent
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the middle two; null if there are no values."""
    upper_median = _min_where(value_col, F.col("last_rank") * 2 > F.col("value_count"))
    return (percentile(value_col, 50).cast("double") + upper_median) / 2


def _min_where(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))
