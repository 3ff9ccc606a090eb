"""One row per key, chosen by an explicit ordering.

Selection is an aggregation (`min_by` over the whole row), not a window: the
map side keeps one candidate per key before the shuffle, so a key holding a
large share of the rows costs no more than any other and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import delivery_order

_ROW = "_chosen_row"
_ORDER = "_chosen_by"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _chosen(df: DataFrame, keys: str | Sequence[str], choose: Callable[[str, str], Column], order: Column) -> DataFrame:
    ks = _keys(keys)
    rest = [c for c in df.columns if c not in ks]
    # The row is packed before it is aggregated: packed within the aggregate, a row of many
    # columns makes a generated method that is too long to be compiled.
    packed = df.select(*ks, F.struct(*[F.col(c) for c in rest]).alias(_ROW), order.alias(_ORDER))
    out = packed.groupBy(*ks).agg(choose(_ROW, _ORDER).alias(_ROW))
    return out.select(*ks, *[F.col(f"{_ROW}.{c}").alias(c) for c in rest])


def best_per_key(df: DataFrame, keys: str | Sequence[str], rank: Column) -> DataFrame:
    """Keep the whole row with the smallest `rank` per key (rank must be unique per key)."""
    return _chosen(df, keys, F.min_by, rank)


def first_per_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The first row per key in delivery order, kept whole."""
    return best_per_key(df, keys, delivery_order())


def last_per_key(df: DataFrame, keys: str | Sequence[str], order: Column) -> DataFrame:
    """The row with the largest `order` per key, kept whole."""
    return _chosen(df, keys, F.max_by, order)
