"""Count the tokens of documents in flat token files.

A flat token file is nothing but token ids of a fixed width, one after another, with
an end-of-document id behind each document and no index.  Each file is cut into
blocks, which are dealt over all tasks and searched for that id as arrays; a running maximum over the blocks
of a file then tells where the document that ends first in a block began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

BLOCK_TOKENS = 1 << 20
#: Blocks that a task reads, one after another, when there are enough for all cores.
TASK_BLOCKS = 64
_BLOCKS = "file string, block int, docs array<struct<first: long, end: long>>"


def write_token_files(docs: DataFrame, ids: str, end_id: int, path: str, width: int = 2, docs_per_file: int = 20_000) -> None:
    """Write the binary column `ids` (little-endian ids of `width` bytes) as flat token files in the rows' order.

    Null counts as a document without tokens.  Spark's text writer puts the end id
    behind each row; files have the ending .txt.
    """
    end = end_id.to_bytes(width, "little").decode("latin-1")
    rows = docs.select(F.coalesce(F.col(ids), F.lit(b"")).cast("string").alias("value"))
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", end).option("maxRecordsPerFile", docs_per_file).text(path)


def token_counts(spark: SparkSession, path: str, end_id: int, width: int = 2) -> DataFrame:
    """(file, place, first, n_tokens) of every document in the token files under `path`.

    `place` counts the documents of a file from 0, `first` is the position of the
    first token in the file, and `n_tokens` leaves out the end id.  Tokens behind the last end id
    are a document too.  Files of a mounted file system (`file:`) may have any size: each task
    reads its own blocks.  Python can't open those of other stores, so Spark reads each as one
    value there, of up to 2 GB.
    """
    kind, size = np.dtype(f"<u{width}"), BLOCK_TOKENS

    def searched(name: str, k: int, tokens: np.ndarray, is_last: bool) -> pa.RecordBatch:
        ends = np.flatnonzero(tokens == end_id) + k * size
        if is_last and tokens[-1] != end_id:
            ends = np.append(ends, k * size + len(tokens))
        # Where the first document began is known only with the blocks before.
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate(([-1], ends[:-1] + 1))[: len(ends)]), pa.array(ends)], ["first", "end"])
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([k], pa.int32()), pa.ListArray.from_arrays([0, len(ends)], spans)], names=["file", "block", "docs"])

    def from_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, k, is_last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open(name.removeprefix("file:"), "rb") as file:
                    file.seek(k * size * width)
                    yield searched(name, k, np.frombuffer(file.read(-1 if is_last else size * width), kind), is_last)

    def from_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                tokens = np.frombuffer(content.as_buffer(), kind)
                for k, at in enumerate(range(0, len(tokens), size)):
                    yield searched(name.as_py(), k, tokens[at : at + size], at + size >= len(tokens))

    files = spark.read.format("binaryFile").load(path)
    n_blocks = F.ceil(F.col("length") / (size * width)).cast("int")
    total, name = files.select("path", n_blocks.alias("n")).agg(F.sum("n"), F.min("path")).first()
    if name and name.startswith("file:"):
        blocks = files.filter("length > 0").select("path", n_blocks.alias("n")).select("path", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"), "n")
        tasks = max(min(total, spark.sparkContext.defaultParallelism), -(-total // TASK_BLOCKS), 1)
        found = blocks.select("path", "block", (F.col("block") == F.col("n") - 1).alias("is_last")).repartition(tasks).mapInArrow(from_ranges, _BLOCKS)
    else:
        found = files.select("path", "content").mapInArrow(from_values, _BLOCKS)
    found = stored(found, "token-blocks")
    # The scan over a file's blocks sees three numbers of each, never its documents.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("file", "block", F.array_max("docs.end").alias("last"), F.size("docs").cast("long").alias("n"))
    begins = ends.select("file", "block", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("begin"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    stitched = found.join(begins, ["file", "block"]).select("file", "begin", "before", F.posexplode("docs").alias("k", "d"))
    first = F.when(F.col("d.first") < 0, F.col("begin")).otherwise(F.col("d.first"))
    return stitched.select("file", (F.col("before") + F.col("k")).alias("place"), first.alias("first"), (F.col("d.end") - first).alias("n_tokens"))
