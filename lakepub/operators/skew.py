"""Detect skewed (hot) groups, which exceed one task's share of the rows, and split them into slices.

Hot groups and their slice boundaries are determined from a sample of the key columns, similar to
Spark's range partitioning. Sampling only affects how rows are distributed across tasks: every row
is processed, and the result is independent of the boundaries. ``MAX_SLICES`` caps the slice count
regardless of data or cluster size, which bounds the sample and all data collected or broadcast here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.runtime import UNKNOWN_BYTES, estimate_input_bytes, get_parallelism
from lakepub.scratch import materialize

SLICE = "_slice"
SLICE_COUNT = "_slice_count"

# Session config for the minimum planned slice size. Below it, stage overhead outweighs the gain.
MIN_SLICE_ROWS = "spark.lakepub.skew.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

SLICES_PER_TASK = 4
MAX_SLICES = 32_768
# At this sample size, slice sizes vary by about 20%.
_SAMPLES_PER_SLICE = 32
_LEADING_COLUMNS = 2
# Deliberately high estimate of the stored row size, so the sampling rate errs on the high side.
_WIDE_ROW_BYTES = 2048


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their ``SLICE_COUNT``, or None if there are none."""
    hot_groups = _find_hot_groups(df, keys, order=[])
    return None if hot_groups is None else hot_groups.frame


@dataclass(frozen=True)
class SlicedRows:
    """All rows with their slice ID (null outside hot groups), plus the subset in hot groups."""

    rows: DataFrame
    hot_rows: DataFrame


def slice_hot_groups(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> SlicedRows | None:
    """Split each hot group into numbered ranges by ``order``. Return None if no group is hot."""
    output_cols = [*df.columns, SLICE]
    # The leading sort columns usually distinguish rows, which lets the extra scans prune the rest.
    range_cols = order[:_LEADING_COLUMNS]
    hot_groups = _find_hot_groups(df, group_keys, range_cols)
    if (
        hot_groups is not None
        and hot_groups.cuts_repeat
        and len(order) > len(range_cols)
    ):
        range_cols = order
        hot_groups = _find_hot_groups(df, group_keys, range_cols)
    if hot_groups is not None and hot_groups.cuts_repeat:
        # Enough rows tie on every sort column to fill whole slices. Add a random tiebreaker and
        # materialize it so that later passes and task retries see the same values.
        df = materialize(df.withColumn("_tie", F.rand()))
        range_cols = [*order, "_tie"]
        hot_groups = _find_hot_groups(df, group_keys, range_cols)
    if hot_groups is None:
        return None
    sliced_df = _assign_slice_ids(df, group_keys, range_cols, hot_groups)
    return SlicedRows(
        sliced_df.select(*output_cols),
        sliced_df.filter(F.isnotnull("_cuts")).select(*output_cols),
    )


@dataclass(frozen=True)
class _HotGroups:
    """One row per hot group, collected to the driver so that every pass sees the same groups."""

    table: pa.Table
    frame: DataFrame

    @property
    def cuts_repeat(self) -> bool:
        """Whether any boundary is duplicated, meaning one sort key spans more than a slice."""
        return any(self.table["_cuts_repeat"].to_pylist())


def _sample_for_planning(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a bounded uniform sample in which ``_SAMPLES_PER_SLICE`` rows represent one slice."""
    max_slices = min(SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICES)
    input_bytes = estimate_input_bytes(df)
    estimated_rows = (
        input_bytes // _WIDE_ROW_BYTES if input_bytes < UNKNOWN_BYTES else 0
    )
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(
        min_slice_rows, estimated_rows // max_slices, _SAMPLES_PER_SLICE
    )
    oversampled_df = df.select(*dict.fromkeys(columns)).sample(
        _SAMPLES_PER_SLICE / rows_per_slice, seed=1
    )
    return oversampled_df.orderBy(F.rand(seed=2)).limit(_SAMPLES_PER_SLICE * max_slices)


def _find_hot_groups(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> _HotGroups | None:
    """Compute each hot group's slice count and, if ``order`` is given, its slice boundaries."""
    sample_df = _sample_for_planning(df, [*group_keys, *order])
    agg_exprs = [(F.count("*") / _SAMPLES_PER_SLICE).cast("int").alias(SLICE_COUNT)]
    if order:
        sort_keys = F.sort_array(F.collect_list(F.struct(*order)))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
        )
        next_boundaries = F.slice(boundaries, 2, MAX_SLICES)
        has_duplicates = F.array_contains(
            F.zip_with(boundaries, next_boundaries, F.equal_null), True
        )
        agg_exprs += [boundaries.alias("_cuts"), has_duplicates.alias("_cuts_repeat")]
    hot_groups_df = (
        sample_df.groupBy(*group_keys)
        .agg(*agg_exprs)
        .filter(F.col(SLICE_COUNT) >= SLICES_PER_TASK)
    )
    table = hot_groups_df.toArrow()
    if not table.num_rows:
        return None
    return _HotGroups(
        table, df.sparkSession.createDataFrame(table, hot_groups_df.schema)
    )


def _assign_slice_ids(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    hot_groups: _HotGroups,
) -> DataFrame:
    """Set each row's slice ID to the number of boundaries at or before it, using binary search.

    Each search step is a plain projection, so it stays in codegen and reads the broadcast array
    in place. A higher-order function would cause the array to be copied into every row.
    """
    boundaries_df = F.broadcast(hot_groups.frame.select(*group_keys, "_cuts"))
    is_hot = F.isnotnull("_cuts")
    sliced_df = null_safe_join(df, boundaries_df, group_keys, "left").withColumns(
        {"_position": F.when(is_hot, F.struct(*order)), SLICE: F.when(is_hot, 0)}
    )
    max_boundaries = max(hot_groups.table[SLICE_COUNT].to_pylist())
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        boundary_reached = f"get(_cuts, {SLICE} + {step - 1}) <= _position"
        sliced_df = sliced_df.withColumn(
            SLICE, F.expr(f"{SLICE} + if({boundary_reached}, {step}, 0)")
        )
    return sliced_df
