"""Skew-tolerant running aggregates over ordered groups.

A normal group uses a single window partition. A hot group is split into consecutive slices that
are windowed in parallel. Each slice's result is then merged with a carry: the aggregate of the
preceding slices, or of all slices for a whole-group frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakepub.functions.values import ColumnOrName, fill_default
from lakepub.operators.skew import SLICE, null_safe_join, slice_hot_groups


class WindowFrame(Enum):
    """Window frame bounds relative to the current row."""

    BEFORE = (Window.unboundedPreceding, -1)
    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of the non-null values in a window frame; ``default`` replaces a null result."""

    function: Literal["count", "sum", "min", "max"]
    value: ColumnOrName
    frame: WindowFrame
    default: object = None


def prior_count(value_col: ColumnOrName) -> RunningAggregate:
    """Define a count of the non-null values in preceding rows; 0 for a group's first row."""
    return RunningAggregate("count", value_col, WindowFrame.BEFORE)


def running_min(value_col: ColumnOrName, default: object = 0) -> RunningAggregate:
    """Define a minimum through the current row; ``default`` until the first non-null value."""
    return RunningAggregate("min", value_col, WindowFrame.THROUGH, default)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, ordered by ``order_cols`` ascending with nulls first.

    Null keys form their own group, and the order of ties is undefined. The rows are shuffled
    once. A large input is scanned more than once, so it must be deterministic.
    """
    sliced = slice_hot_groups(df, group_cols, order_cols)
    if sliced is None:
        result_df = df.withColumns(
            _build_window_columns(
                aggregates, Window.partitionBy(*group_cols).orderBy(*order_cols)
            )
        )
    else:
        slice_window_cols = _build_window_columns(
            aggregates, Window.partitionBy(*group_cols, SLICE).orderBy(*order_cols)
        )
        carries_df = F.broadcast(
            _compute_slice_carries(sliced.hot_rows, group_cols, aggregates)
        )
        result_df = null_safe_join(
            sliced.rows.withColumns(slice_window_cols),
            carries_df,
            [*group_cols, SLICE],
            "left",
        ).withColumns(
            {name: _merge_carry(name, agg) for name, agg in aggregates.items()}
        )
    filled_cols = (
        name if agg.default is None else fill_default(name, agg.default).alias(name)
        for name, agg in aggregates.items()
    )
    return result_df.select(*df.columns, *filled_cols)


class _AggregateFunction(NamedTuple):
    of_rows: Callable[[ColumnOrName], Column]
    of_totals: Callable[[ColumnOrName], Column]
    of_two: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_AGGREGATE_FUNCTIONS = {
    "count": _AggregateFunction(F.count, F.sum, _null_safe_add),
    "sum": _AggregateFunction(F.sum, F.sum, _null_safe_add),
    "min": _AggregateFunction(F.min, F.min, F.least),
    "max": _AggregateFunction(F.max, F.max, F.greatest),
}


def _build_window_columns(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: _AGGREGATE_FUNCTIONS[agg.function]
        .of_rows(agg.value)
        .over(window.rowsBetween(*agg.frame.value))
        for name, agg in aggregates.items()
    }


def _compute_slice_carries(
    hot_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per slice, with aggregates over the preceding slices or the whole group."""
    window = Window.partitionBy(*group_cols).orderBy(SLICE)
    partial_aggs, carry_cols = [], []
    for name, agg in aggregates.items():
        agg_func = _AGGREGATE_FUNCTIONS[agg.function]
        frame = (
            WindowFrame.WHOLE if agg.frame is WindowFrame.WHOLE else WindowFrame.BEFORE
        )
        carry = agg_func.of_totals(name).over(window.rowsBetween(*frame.value))
        partial_aggs.append(agg_func.of_rows(agg.value).alias(name))
        carry_cols.append(carry.alias(f"_carry_{name}"))
    return (
        hot_df.groupBy(*group_cols, SLICE)
        .agg(*partial_aggs)
        .select(*group_cols, SLICE, *carry_cols)
    )


def _merge_carry(name: str, agg: RunningAggregate) -> Column:
    slice_value = F.col(name)
    carry = F.col(f"_carry_{name}")
    if agg.frame is WindowFrame.WHOLE:
        return F.coalesce(carry, slice_value)
    return _AGGREGATE_FUNCTIONS[agg.function].of_two(slice_value, carry)
