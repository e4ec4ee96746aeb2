"""Record schemas, with helpers for schema validation and enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakepub.errors import SchemaMismatchError
from lakepub.functions.times import zoned_to_utc

# For each type, the narrower types that convert to it without loss.
_NARROWER_TYPES = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


@dataclass(frozen=True)
class RecordSchema:
    """An ordered mapping of field names to Spark types, with optional default values."""

    types: Mapping[str, str]
    defaults: Mapping[str, object] = field(default_factory=dict)

    def without(self, *names: str) -> RecordSchema:
        """Return a copy of this schema without the named fields."""
        return RecordSchema(
            {n: t for n, t in self.types.items() if n not in names}, self.defaults
        )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for a Spark reader."""
        return ", ".join(
            f"`{name}` {type_name}" for name, type_name in self.types.items()
        )

    @property
    def schema(self) -> StructType:
        """The schema as a ``StructType``. Requires an active Spark session."""
        return StructType.fromDDL(self.ddl)


def conform(
    df: DataFrame, schema: RecordSchema, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Conform ``df`` to ``schema``.

    Columns are cast to their field's type, and nulls and missing columns take the field's default.
    All other columns are dropped except ``passthrough_cols``, which come first.
    """
    existing_cols = set(df.columns)

    def conform_column(name: str, type_name: str) -> Column:
        default = F.lit(schema.defaults.get(name)).cast(type_name)
        value = (
            F.coalesce(F.col(name).cast(type_name), default)
            if name in existing_cols
            else default
        )
        return value.alias(name)

    return df.select(
        *passthrough_cols, *(conform_column(*item) for item in schema.types.items())
    )


def require_columns(df: DataFrame, required_cols: Sequence[str], label: str) -> None:
    """Raise :class:`SchemaMismatchError` if a column is missing. ``label`` prefixes the message."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise SchemaMismatchError(f"{label}: missing columns {missing_cols}")


def require_types(
    df: DataFrame, expected_types: Mapping[str, str], label: str
) -> DataFrame:
    """Cast columns to ``expected_types``, or raise :class:`SchemaMismatchError`.

    Only lossless conversions are applied: narrower numeric types are widened and timezone-aware
    timestamps are converted to UTC.
    """
    require_columns(df, list(expected_types), label)
    actual_types = dict(df.dtypes)
    casts = {}
    for name, expected_type in expected_types.items():
        if actual_types[name] in _NARROWER_TYPES.get(expected_type, ()):
            casts[name] = F.col(name).cast(expected_type)
        elif (actual_types[name], expected_type) == ("timestamp", "timestamp_ntz"):
            casts[name] = zoned_to_utc(name)
        elif actual_types[name] != expected_type:
            raise SchemaMismatchError(
                f"{label}: column {name} is {actual_types[name]}, not {expected_type}"
            )
    return df.withColumns(casts) if casts else df
