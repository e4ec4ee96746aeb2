"""Parsing and validation of object keys and URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepub.functions.values import ColumnOrName, as_column, fill_default

MAX_SEGMENT_BYTES = 255


def is_traversal_safe(key: ColumnOrName) -> Column:
    """Return whether a relative key is safe from path traversal: no empty, '.' or '..' segments."""
    return ~F.arrays_overlap(F.split(key, "/"), F.lit(["", ".", ".."]))


def is_safe_key(key: ColumnOrName) -> Column:
    """Return whether a relative key is safe from path traversal and is a valid file path."""
    is_too_long = F.exists(
        F.split(key, "/"), lambda segment: F.octet_length(segment) > MAX_SEGMENT_BYTES
    )
    return is_traversal_safe(key) & ~is_too_long & ~as_column(key).contains("\0")


def folder_depth(key: ColumnOrName) -> Column:
    """Count the '/' separators in a key."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("/")))


def folder_at_depth(key: ColumnOrName, depth: Column) -> Column:
    """Return the key prefix up to and including the ``depth``-th '/', or '' for depth 0."""
    prefix = F.call_function("substring_index", as_column(key), F.lit("/"), depth)
    return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))


def parent_folder(key: ColumnOrName) -> Column:
    """Return the key prefix up to and including the last '/', or '' if there is none."""
    return folder_at_depth(key, folder_depth(key))


def ancestor_folders(key: ColumnOrName) -> Column:
    """Return all folder prefixes of a key, root first: 'a/b/c' gives '', 'a/' and 'a/b/'."""
    depths = F.sequence(F.lit(0), folder_depth(key))
    return F.transform(depths, lambda depth: folder_at_depth(key, depth))


def url_host(url: ColumnOrName) -> Column:
    """Return the host of an HTTP(S) URL with ASCII letters lowercased, or '' for other input."""
    host = F.regexp_extract(url, r"\A(?i:https?)://([^/:?#]*)", 1)
    return fill_default(F.translate(host, ascii_uppercase, ascii_lowercase), "")
