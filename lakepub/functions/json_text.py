"""JSON serialisation of rows and strict JSON parsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakepub.functions.times import format_timestamp, zoned_to_utc
from lakepub.functions.values import ColumnOrName, as_column

# Lift the parser's limits on string length, number length and nesting depth.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Also disable the non-standard JSON extensions that Spark accepts by default.
_STRICT_JSON_OPTIONS = UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Patterns matching the valid literals of each Spark type, as returned by ``extract_json_fields``.
_LITERAL_PATTERNS_BY_TYPE = {
    "string": r"\A=",
    "boolean": r"\A(true|false)\z",
    "bigint": r"\A-?\d+\z",
    "double": r'\A(-?\d|"-?Infinity)',
}


def row_to_json(schema: StructType) -> Column:
    """Serialise a row as one line of JSON, with explicit nulls and formatted UTC timestamps."""
    fields = [
        _format_nested_timestamps(F.col(f.name), f.dataType).alias(f.name)
        for f in schema
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _format_nested_timestamps(value: Column, data_type: DataType) -> Column:
    if "timestamp" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _format_nested_timestamps(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _format_nested_timestamps(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _format_nested_timestamps(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return format_timestamp(
        zoned_to_utc(value) if isinstance(data_type, TimestampType) else value
    )


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one strict JSON value. Never returns null.

    Surrounding whitespace is allowed. Spark's parser ignores anything after the first value, so
    the text is parsed both as array contents and as a field value: only a single value is valid in
    both positions. The parser skips over it without materialising it, whatever its size or depth.
    """

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        document = F.concat(
            F.lit('{"skipped":' + prefix), text, F.lit(suffix + ',"end":true}')
        )
        return F.from_json(document, "end boolean", _STRICT_JSON_OPTIONS)[
            "end"
        ].eqNullSafe(True)

    return is_valid_when_wrapped("[", "]") & is_valid_when_wrapped("", "")


def starts_with_json_object(text: ColumnOrName) -> Column:
    """Return whether the first non-whitespace character is '{', which in valid JSON is an object."""
    return as_column(text).rlike(r"\A\s*\{")


def extract_json_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Extract top-level JSON fields into a struct of strings. Duplicate keys keep the last value.

    Spark parses 7 and "7" to the same string, so string literals are first prefixed with '='.
    """
    prefixed_json = F.regexp_replace(text, _STRING_LITERAL, '"=$1"')
    prefixed_schema, output_schema = (
        StructType([StructField(prefix + name, StringType()) for name in field_names])
        for prefix in ("=", "")
    )
    return F.from_json(prefixed_json, prefixed_schema, _STRICT_JSON_OPTIONS).cast(
        output_schema
    )


def cast_json_fields(
    fields: ColumnOrName, field_types: Mapping[str, str]
) -> dict[str, Column]:
    """Cast the fields of an :func:`extract_json_fields` struct, returning null on a type mismatch.

    Nothing is coerced: "7" and 7.0 are not ``bigint`` values, and 7 is not a ``string``.
    """

    def cast_literal(literal: Column, type_name: str) -> Column:
        # A number that overflows a double is extracted as "Infinity", including the quotes.
        stripped = F.regexp_replace(
            literal, r"\A=" if type_name == "string" else '"', ""
        )
        return F.when(
            literal.rlike(_LITERAL_PATTERNS_BY_TYPE[type_name]),
            stripped.try_cast(type_name),
        )

    return {
        name: cast_literal(as_column(fields)[name], type_name)
        for name, type_name in field_types.items()
    }
