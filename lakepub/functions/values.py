"""Presence flags, null defaults and labels for columns of any type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def fill_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with ``default``. Unlike ``DataFrame.fillna``, this preserves NaN."""
    return F.coalesce(value, F.lit(default))


def presence_flag(value: ColumnOrName, data_type: DataType) -> Column:
    """Return 0 for null, zero, false or empty values, and 1 otherwise.

    The string '0', NaN, an array containing only null, and any non-null date, timestamp or struct
    count as present.
    """
    value = as_column(value)
    if isinstance(data_type, BooleanType):
        is_present = value
    elif isinstance(data_type, NumericType):
        is_present = value != 0
    elif isinstance(data_type, StringType | BinaryType):
        is_present = F.octet_length(value) > 0
    elif isinstance(data_type, ArrayType | MapType):
        is_present = F.size(value) > 0
    else:
        is_present = value.isNotNull()
    return F.when(is_present, 1).otherwise(0)


def presence_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build a ``has_<column>`` presence flag for each column, based on its data type in ``df``."""
    return {
        f"has_{name}": presence_flag(name, df.schema[name].dataType) for name in columns
    }


def label_by_membership(
    value: ColumnOrName, members_by_label: Mapping[str, Sequence], default: str = "none"
) -> Column:
    """Return the first label whose list contains the value, or ``default`` if null or unmatched."""
    value = as_column(value)
    labels = [
        F.when(value.isin(*members), label)
        for label, members in members_by_label.items()
    ]
    return F.coalesce(*labels, F.lit(default))
