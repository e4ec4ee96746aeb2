"""Row filters, plus their predicates for callers that need to report why a row was dropped.

A row is kept only when its predicate is true, so a predicate that evaluates to null drops it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lacks_tag(tags: str, tag: object) -> Column:
    """True where the array does not contain ``tag``; null if a null array or element may hide it."""
    return ~F.array_contains(tags, tag)


def is_not_deleted(flag: str) -> Column:
    """True where a soft-delete flag is exactly 0."""
    return F.col(flag) == 0


def is_tagged_or_above(
    score_col: str, tag: str, threshold: float, is_eligible: Column
) -> Column:
    """True where the score equals ``tag``, or the row is eligible and scores above ``threshold``.

    Other non-numeric strings do not match and raise no error, regardless of ANSI mode.
    """
    matches_tag = F.col(score_col).cast("string") == tag
    return matches_tag | (
        is_eligible & (F.col(score_col).try_cast("double") > threshold)
    )


def exclude_tagged(rows: DataFrame, tags: str, tag: object) -> DataFrame:
    """Drop rows whose array is null or contains ``tag`` or a null. Empty arrays are kept."""
    return rows.filter(lacks_tag(tags, tag))


def exclude_deleted(rows: DataFrame, flag: str) -> DataFrame:
    """Drop rows whose soft-delete flag is anything but 0."""
    return rows.filter(is_not_deleted(flag))


def filter_in(rows: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Keep rows whose ``column`` value is in ``allowed``."""
    return rows.filter(F.col(column).isin(*allowed))


def filter_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        rows = rows.filter(F.isnotnull(column))
    return rows
