"""Numeric helpers: finite values, array medians and binary string conversion."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepub.functions.values import ColumnOrName, as_column

# Matches sign, prefix and digits. Underscores are validated with lookarounds because a repeated
# group would overflow the regex engine's stack on long input.
_BINARY_STRING_PATTERN = r"\A\s*[+-]?(?:0[bB]_?)?(?![01_]*__)([01][01_]*)(?<!_)\s*\z"
_NATIVE_BITS = 64


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def array_median(numbers: ColumnOrName) -> Column:
    """Return the exact median of each array as a 32-bit float.

    Returns null if the array or any element is null. Otherwise, returns NaN if the array is empty
    or contains NaN.
    """
    sorted_values = F.sort_array(as_column(numbers).cast("array<double>"))
    size = F.array_size(sorted_values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    # Nulls sort first and NaNs sort last.
    return (
        F.when(size == 0, float("nan"))
        .when(F.isnull(F.get(sorted_values, 0)), None)
        .when(F.isnan(F.get(sorted_values, size - 1)), float("nan"))
        .otherwise((lower + upper) / 2)
        .cast("float")
    )


def bits_to_decimal(bits: ColumnOrName) -> Column:
    """Convert a binary string of any length to a decimal string, or null if it is invalid.

    Surrounding whitespace, a sign, a '0b' prefix and single underscores between digits are allowed.
    Spark validates all input and converts up to 64 bits natively; longer values use a pandas UDF.
    """
    digits = F.replace(F.regexp_extract(bits, _BINARY_STRING_PATTERN, 1), F.lit("_"))
    native_digits, wide_digits = (
        F.regexp_substr(digits, F.lit(rf"\A.{{{length_range}}}\z"))
        for length_range in (f"1,{_NATIVE_BITS}", f"{_NATIVE_BITS + 1},")
    )
    convert_wide_udf = F.pandas_udf(_wide_bits_to_decimal, "string")
    magnitude = F.coalesce(convert_wide_udf(wide_digits), F.conv(native_digits, 2, 10))
    is_negative = as_column(bits).contains("-") & as_column(bits).contains("1")
    return F.concat(F.when(is_negative, "-").otherwise(""), magnitude)


def _wide_bits_to_decimal(digits: pd.Series) -> pd.Series:
    # Format with Decimal because str(int) is limited to 4,300 digits.
    return digits.map(lambda text: str(Decimal(int(text, 2))), na_action="ignore")
