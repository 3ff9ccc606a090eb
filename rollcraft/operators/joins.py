"""Many-to-one left joins that only add columns.

The right side must already hold one row per key.  Only the right's columns the
left lacks are added, so a column already on the left wins even where it is
null, and the left's row count never changes.  Spark resolves names without
regard to case, so the comparison ignores case too.  The join strategy is left
to adaptive execution: a side measured under the broadcast threshold at run
time is broadcast, anything larger is sort-merge joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_only_left_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    rk = right_key or key
    have = {c.lower() for c in left.columns}
    extra = [c for c in right.columns if c != rk and c.lower() not in have]
    side = right.select(F.col(rk).alias("_join_key"), *extra)
    joined = left.join(side, left[key] == side["_join_key"], "left")
    return joined.drop("_join_key")
