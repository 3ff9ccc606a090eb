"""Lookups in a written curated roll that open only the files with an answer.

Beside the roll lies an index: for each parcel number and each address, by its hash, the
files that have it.  It takes a few bytes a row and is dealt to folders by hash, so a batch
of requests reads little of it.  Build it again after each write of the roll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import match_key
from ..session import materialize

#: Folders of an index.
BUCKETS = 64
KINDS = {"apn": "apn_normalized", "address": "address"}


def lookup_key(kind: Column, text: Column) -> Column:
    """What a request is compared by: letters and digits of a parcel number, or an upper-cased address."""
    return F.when(kind == "apn", match_key(text)).when(kind == "address", F.upper(text))


def _keys_by_file(rows: DataFrame) -> DataFrame:
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("lookup_key")) for kind, column in KINDS.items()])
    return rows.select("apn_normalized", "address", F.col("_metadata.file_path").alias("file")).select(
        "apn_normalized", "file", F.explode(kinds).alias("k")).select("apn_normalized", "file", "k.kind", "k.lookup_key").filter(F.col("lookup_key").isNotNull())


def _bucket(key_hash: str) -> Column:
    return F.pmod(F.col(key_hash), F.lit(BUCKETS)).cast("int")


def write_key_index(spark: SparkSession, roll_path: str, index_path: str) -> None:
    """Index the written roll below `roll_path`; an index that is there is replaced."""
    entries = _keys_by_file(spark.read.parquet(roll_path)).select("kind", F.xxhash64("lookup_key").alias("key_hash"), "file").distinct()
    order = ["bucket", "key_hash"]
    entries.withColumn("bucket", _bucket("key_hash")).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("bucket").parquet(index_path)


def lookup_in_files(spark: SparkSession, index_path: str, requests: DataFrame) -> DataFrame:
    """One row per request: its kind and lookup_key, the matching `parcels` in order, and `files_opened`.

    `requests`: request_id, kind (apn or address), text.  Only files that the index names are read;
    repeated parcels stay, and null ones are left out.
    """
    asked = materialize(requests.select("request_id", "kind", lookup_key(F.col("kind"), F.col("text")).alias("lookup_key")))
    hashed = asked.withColumn("key_hash", F.xxhash64("lookup_key")).filter(F.col("lookup_key").isNotNull())
    buckets = [r.bucket for r in hashed.select(_bucket("key_hash").alias("bucket")).distinct().collect()]
    index = spark.read.parquet(index_path).filter(F.col("bucket").isin(buckets))
    routed = materialize(hashed.join(index, ["kind", "key_hash"]).select("request_id", "kind", "lookup_key", "file"))
    opened = routed.groupBy("request_id").agg(F.count_distinct("file").alias("files_opened"))
    # File names only: as many as the roll has files, at most.
    files = [r.file for r in routed.select("file").distinct().collect()]
    out = asked.join(opened, "request_id", "left")
    nothing = F.array().cast("array<string>")
    if files:
        found = routed.join(_keys_by_file(spark.read.parquet(*files)), ["file", "kind", "lookup_key"]).groupBy("request_id").agg(F.sort_array(F.collect_list("apn_normalized")).alias("parcels"))
        out = out.join(found, "request_id", "left")
    else:
        out = out.withColumn("parcels", nothing)
    return out.select("request_id", "kind", "lookup_key", F.coalesce("parcels", nothing).alias("parcels"), F.coalesce("files_opened", F.lit(0)).cast("long").alias("files_opened"))
