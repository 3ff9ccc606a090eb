"""Header contracts of raw deliveries, checked before any work is planned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..sources.tables import ORDER_COLS


class HeaderError(ValueError):
    """A delivery's columns do not match its contract."""


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace and quotes from column names."""
    return df.toDF(*[c if c in ORDER_COLS else c.strip().strip('"').strip() for c in df.columns])


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop blank, `Unnamed*` and Spark's positional `_cN` header placeholders."""
    def unnamed(c: str) -> bool:
        return c == "" or c.startswith("Unnamed") or (c.startswith("_c") and c[2:].isdigit())
    return df.select(*[c for c in df.columns if not unnamed(c)])


def require_exact(df: DataFrame, expected: Sequence[str], what: str) -> DataFrame:
    """Fail on header drift: the data columns must be `expected`, in order."""
    cols = [c for c in df.columns if c not in ORDER_COLS]
    if tuple(cols) != tuple(expected):
        raise HeaderError(f"{what}: header drift, columns {cols} != expected {list(expected)}")
    return df


def require_columns(df: DataFrame, expected: Sequence[str], what: str) -> DataFrame:
    """Fail when any expected column is missing (extra columns are allowed)."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise HeaderError(f"{what}: missing columns {missing}")
    return df
