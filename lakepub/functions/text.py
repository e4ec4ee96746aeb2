"""Key normalisation and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepub.functions.values import ColumnOrName, as_column

# Identifiers used as keys unchanged: ASCII letters and digits, with an optional trailing newline.
_PLAIN_KEY_PATTERN = r"\A[a-zA-Z0-9]*\n?\z"


def needs_hashing(identifier: ColumnOrName) -> Column:
    """Return whether :func:`normalize_key` hashes this identifier; false for null."""
    return F.coalesce(~as_column(identifier).rlike(_PLAIN_KEY_PATTERN), F.lit(False))


def normalize_key(identifier: ColumnOrName) -> Column:
    """Keep a plain identifier and replace any other with the hex MD5 digest of its UTF-8 bytes."""
    return F.when(needs_hashing(identifier), F.md5(identifier)).otherwise(
        as_column(identifier)
    )


def utf8_or_null(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are malformed."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode UTF-8 to ``(is_valid, text)``: (false, '') if malformed, (null, null) if null."""
    text = as_column(data).cast("string")
    is_valid = F.is_valid_utf8(text)
    return F.struct(
        is_valid.alias("is_valid"), F.when(~is_valid, "").otherwise(text).alias("text")
    )
