"""Python reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

INVALID_JSON = object()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_json_strict(data: bytes | None) -> object:
    """Parse UTF-8 bytes as a single JSON value, returning ``INVALID_JSON`` on failure."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads((data or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def extract_offer_fields(offer: dict) -> tuple[str, float, int]:
    """Extract title, rating and stock from a JSON object, defaulting missing or invalid values."""
    title, rating, stock = map(offer.get, ("title", "rating", "stock"))
    return (
        title if type(title) is str else "",
        float(rating) if type(rating) in (int, float) else 0.0,
        stock if type(stock) is int and -(2**63) <= stock < 2**63 else 0,
    )
