"""Bring a written roll up to date with a corrected delivery, rewriting only the files that change.

A roll's files follow each other by parcel key.  Their key ranges split the delivery too, and each range
gets a digest on both sides: the number of rows and a sum over their hashes, so that order doesn't
matter and repeats do.  Ranges with equal digests keep their files.  New files, and a list of those that make up
the roll now, go to a folder of changes; nothing is removed, and readers of the old list aren't disturbed.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.sink import KEY, ROW_GROUP_ROWS
from ..sources.tables import ORDER_COLS, data_columns
from ..streaming.table import written_epochs, epoch_path


def current_files(spark: SparkSession, path: str, changes: str) -> list[str]:
    """The files that make up the roll at `path`: those of the last refresh, or all that were written there."""
    lists = written_epochs(spark, f"{changes}/files")
    if lists:
        return [r.file for r in spark.read.parquet(epoch_path(f"{changes}/files", lists[-1])).collect()]
    return [r.file for r in spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file")).distinct().collect()]


def read_refreshed(spark: SparkSession, path: str, changes: str) -> DataFrame:
    """The rows of the roll at `path` as of its last refresh, without partition columns."""
    return spark.read.parquet(*current_files(spark, path, changes))


def _digests(rows: DataFrame, group: str, columns: list[str]) -> dict:
    # A null leaves a hash as it was, so where the nulls are is hashed too.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    found = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(row.cast("decimal(20)")).alias("total"))
    return {r[group]: (r.n, r.total) for r in found.collect()}


def _ranges(files: list) -> tuple[list[str], list[list[str]]]:
    """(first key of each range but the first, files of each range); files that share a key are one range.  Rows without a key come last."""
    starts, groups, last = [], [], None
    for f in sorted(files, key=lambda f: (f.low is None, f.low or "", f.high or "")):
        if groups and (f.low is None or f.low <= last):
            groups[-1].append(f.file)
        else:
            starts.append(f.low)
            groups.append([f.file])
        last = max(last or "", f.high or "")
    return starts[1:], groups


def refresh(spark: SparkSession, path: str, delivery: DataFrame, changes: str) -> int:
    """Make the roll at `path` hold the rows of `delivery`, a cleaned roll; returns the number of files that were replaced or added.

    `changes` is a folder outside the roll that belongs to it, empty before the first refresh.

    The driver sees a key range and a digest for each file, never rows.
    """
    old = spark.read.parquet(*current_files(spark, path, changes))
    columns = [c for c in old.columns if c in delivery.columns]
    own = old.select(*columns, F.col("_metadata.file_path").alias("file"))
    files = own.groupBy("file").agg(F.min(KEY).alias("low"), F.max(KEY).alias("high")).collect()
    starts, groups = _ranges(files)
    place = {f: k for k, group in enumerate(groups) for f in group}

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([len(starts) if k is None else bisect_right(starts, k) for k in keys.to_pylist()], pa.int32())

    order = [c for c in ORDER_COLS if c in delivery.columns]
    new = materialize(delivery.select(*columns, *order).withColumn("_range", range_of(KEY)))
    before: dict[int, tuple] = {}
    for file, (n, total) in _digests(own, "file", columns).items():
        known = before.get(place[file], (0, 0))
        before[place[file]] = known[0] + n, known[1] + total
    after = _digests(new, "_range", columns)
    changed = [k for k in range(len(groups)) if before.get(k) != after.get(k)]
    if not changed:
        return 0
    epoch = max(written_epochs(spark, f"{changes}/files"), default=-1) + 1
    target = epoch_path(f"{changes}/rows", epoch)
    keys = [F.col(KEY).asc_nulls_last(), *order]
    rows = new.filter(F.col("_range").isin(changed)).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_range", *order)
    rows.write.mode("overwrite").option("parquet.block.row.count.limit", str(ROW_GROUP_ROWS)).parquet(target)
    added = [r.file for r in spark.read.schema(rows.schema).parquet(target).select(F.col("_metadata.file_path").alias("file")).distinct().collect()]
    kept = [f for k, group in enumerate(groups) if k not in set(changed) for f in group]
    # The new list counts once it is complete; until then the roll is as it was.
    spark.createDataFrame([(f,) for f in kept + added], "file string").coalesce(1).write.mode("overwrite").parquet(epoch_path(f"{changes}/files", epoch))
    return len(added) + len(files) - len(kept)
