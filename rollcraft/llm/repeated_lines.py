"""Drop lines that repeat across documents, without moving the texts.

Each distinct line of a document becomes a hash with the places where it stands.  The
hashes are dealt to tasks by range and sorted by line, then by document, so a task
reads the documents of one line after another and holds only a few of them.  A very
common line is spread over many tasks; what a task can't decide, because the line may go on in
its neighbours, it passes on: a few rows each.  The result is a compressed bitmap for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

SPACES = b" \t\n\x0b\x0c\r"


def _line_hashes(least_chars: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, places = [], [], []
            for row, text in enumerate(batch["text"]):
                own: dict[bytes, list[int]] = {}
                for place, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    own.setdefault(line.strip(SPACES).lower(), []).append(place)
                for line, where in own.items():
                    if len(line) >= least_chars and (least_chars < 2 or len(line.decode()) >= least_chars):
                        rows.append(row)
                        hashes.append(blake2b(line, digest_size=16).digest())
                        places.append(where)
            key = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            docs = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*docs.columns, pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(places, pa.list_(pa.int32()))],
                                             names=["doc_id", "text_key", "line1", "line2", "places"])

    return lines


def _frequent(least: int):
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of lines found in `least` documents or more; `docs` is null.

        The first and last line of a task may go on elsewhere.  Of these come the rows that are
        undecided with `docs` 1, and the first row of a line that is frequent already with `docs` = `least`.
        """
        held, seen, first_line, last = None, 0, None, None

        def out(batch: pa.RecordBatch, rows: np.ndarray, first: np.ndarray, docs: np.ndarray | None) -> pa.RecordBatch:
            part = batch.take(pa.array(rows))
            docs = pa.nulls(len(rows), pa.int64()) if docs is None else pa.array(docs)
            return pa.RecordBatch.from_arrays([*(part[k] for k in ("doc_id", "text_key", "line1", "line2", "places")), pa.array(first), docs],
                                              names=["doc_id", "text_key", "line1", "line2", "places", "first", "docs"])

        for batch in batches:
            # Copies of a row are one document.
            key = np.stack([batch[k].to_numpy() for k in ("line1", "line2", "doc_key", "text_key")], 1)
            before = np.concatenate([key[:1] - 1 if last is None else last, key[:-1]])
            last = key[-1:] if len(key) else last
            batch = batch.filter(pa.array((key != before).any(1)))
            n_held = len(held) if held is not None else 0
            if n_held:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not len(batch):
                continue
            line = np.stack([batch["line1"].to_numpy(), batch["line2"].to_numpy()], 1)
            first = np.concatenate(([True], (line[1:] != line[:-1]).any(1)))
            run = np.cumsum(first) - 1
            sizes = np.bincount(run)
            sizes[0] += seen - n_held
            if first_line is None:
                first_line = tuple(line[0])
            frequent = (sizes >= least)[run]
            ongoing = run == run[-1]
            at_start = (run == 0) & (tuple(line[0]) == first_line)
            undecided = first | ~frequent
            rows = np.flatnonzero(frequent & ~(first & (ongoing | at_start)))
            yield out(batch, rows, first[rows], None)
            rows = np.flatnonzero(at_start & ~ongoing & undecided)
            yield out(batch, rows, first[rows], np.where(frequent[rows], least, 1))
            held, seen = batch.take(pa.array(np.flatnonzero(ongoing & undecided))), int(sizes[-1])
        if held is not None:
            rows = np.arange(len(held))
            yield out(held, rows, rows == 0, np.where(np.full(len(held), seen >= least), least, 1))

    return decide


def keep_bitmaps(docs: DataFrame, least_docs: int = 2, keep_first: bool = True, least_chars: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_key, n_dropped, keep) of the documents that lose lines.

    A line, without white space at its ends and with a-z for A-Z, goes if `least_docs` documents
    or more have it; with `keep_first`, its first place in the document with the smallest id stays.
    Lines of fewer than `least_chars` characters stay.  `keep` is zlib data: bit k, lowest first, is 0 if
    line k goes, and lines beyond its end stay.  `text_key` is the xxhash64 of the text: rows that
    are equal in id and text are one document, others with the same id are documents of their own.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, text_key long, line1 long, line2 long, places array<int>"
    order = ["line1", "line2", "doc_id", "text_key"]
    sorted_lines = texts.mapInArrow(_line_hashes(least_chars), columns).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(sorted_lines.withColumn("doc_key", F.xxhash64("doc_id")).mapInArrow(_frequent(least_docs), f"{columns}, first boolean, docs long"), "frequent-lines")
    open_rows = rows.filter("docs IS NOT NULL")
    doc = F.struct("doc_id", "text_key")
    totals = open_rows.groupBy("line1", "line2").agg(F.sum("docs").alias("total"), F.min(doc).alias("first_doc")).filter(F.col("total") >= least_docs)
    settled = open_rows.join(totals, ["line1", "line2"]).withColumn("first", doc.eqNullSafe(F.col("first_doc")))
    dropped = rows.filter("docs IS NULL").select("doc_id", "text_key", "places", "first").unionByName(settled.select("doc_id", "text_key", "places", "first"))
    if keep_first:
        dropped = dropped.withColumn("places", F.when(F.col("first"), F.expr("slice(places, 2, size(places))")).otherwise(F.col("places"))).filter(F.size("places") > 0)

    @F.arrow_udf("binary")
    def packed(places: pa.Array) -> pa.Array:
        out = []
        for x in places:
            gone = np.array(x.as_py(), np.int64)
            bits = np.ones(int(gone.max()) // 8 * 8 + 8 if len(gone) else 0, bool)
            bits[gone] = False
            out.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
        return pa.array(out, pa.binary())

    by_doc = dropped.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("places")).alias("places"))
    return by_doc.select("doc_id", "text_key", F.size("places").cast("long").alias("n_dropped"), packed("places").alias("keep"))


def without_dropped_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text", count_into: str | None = None) -> DataFrame:
    """`docs` with only the lines that stay in `text`, joined by line breaks; texts without a bitmap stay as they are, null included.

    With `count_into`, that further column has the number of lines that went.
    """

    @F.arrow_udf("string")
    def kept(texts: pa.Array, keep: pa.Array) -> pa.Array:
        out = []
        for text, bitmap in zip(texts, keep, strict=True):
            if not bitmap.is_valid:
                out.append(None)
                continue
            lines = (text.as_py() or "").split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8), bitorder="little")[: len(lines)].tolist()
            out.append("\n".join([*(line for line, bit in zip(lines, bits, strict=False) if bit), *lines[len(bits) :]]))
        return pa.array(out, pa.string())

    own = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"))
    found = own.join(bitmaps, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    # Only texts that lose lines go to Python.
    changed = F.when(F.col("keep").isNotNull(), F.col(f"row.`{text}`"))
    found = found.withColumn("kept", F.coalesce(kept(changed, F.col("keep")), F.col(f"row.`{text}`")))
    count = [F.coalesce("n_dropped", F.lit(0)).cast("long").alias(count_into)] if count_into else []
    return found.select(*[F.col("kept").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], *count)


def line_report(docs: DataFrame, least_docs: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its lines, how many of them at least `least_docs` documents have, and the digest of the others.

    All lines of that kind go, in every document.  A null text counts as an empty one, which has one empty line.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    texts = texts.withColumn("n_lines", lines.cast("long"))
    clean = without_dropped_lines(texts, keep_bitmaps(texts, least_docs, keep_first=False), count_into="n_dropped")
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
