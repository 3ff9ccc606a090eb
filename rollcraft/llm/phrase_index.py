"""Positional inverted index of a corpus, and phrase and proximity search in it.

The index is a table of segments.  A segment covers a few megabytes of whole
texts and has one row per term with the positions of the term in the segment,
so that a word which stands in every text is spread over all segments.  A search
looks up only the terms of the queries: each window of a query is anchored at
its rarest term over the corpus, segments without any anchor are left out, and
in the others the position lists, each shifted by the place of its term in the
window, are intersected from the shortest list on.

Terms are 64-bit hashes of words in lower case (A-Z only).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored
from .words import LETTERS_AND_DIGITS, text_slices, words_of

#: Free positions between two texts of a segment; words may be off their place by less than half of it.
GAP = 32
#: Words of a query in one row; longer queries take several rows, which overlap by a window.
QUERY_WORDS = 512

_TERM_ROWS = T.StructType([
    T.StructField("segment", T.LongType()), T.StructField("term", T.LongType()), T.StructField("first", T.IntegerType()),
    T.StructField("n", T.IntegerType()), T.StructField("positions", T.BinaryType()),
])
_HITS = "segment long, first int, n_hit long, items array<string>"


def build_index(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The index of `text`, written to the shared folder.

    Rows with a `term` hold the differences between its positions as 32-bit
    integers.  Rows without one stand for a text each: its `doc` id, `first`
    position and number of words `n` (0 for a null or empty text).
    """
    schema = T.StructType([*_TERM_ROWS, T.StructField("doc", docs.schema[doc_id].dataType)])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.columns
            for row, offsets, data in text_slices(texts, 1 << 22):
                n = len(offsets) - 1
                owner, _, _, terms = words_of(offsets, data, LETTERS_AND_DIGITS)
                counts = np.bincount(owner, minlength=n)
                first = np.cumsum(counts) - counts + GAP * np.arange(n)
                nothing = pa.nulls(n, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, number)), nothing, pa.array(first.astype(np.int32)), pa.array(counts.astype(np.int32)), pa.nulls(n, pa.binary()), ids.slice(row, n)], names=schema.names)
                order = np.argsort(terms, kind="stable")
                terms, places = terms[order], (order + GAP * owner[order]).astype(np.int32)
                starts = np.flatnonzero(np.diff(terms, prepend=~terms[:1])) if len(terms) else np.zeros(0, np.int64)
                steps = np.diff(places, prepend=np.int32(0))
                steps[starts] = places[starts]
                ends = np.append(starts, len(terms)).astype(np.int32)
                lists = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends * np.int32(4)), pa.py_buffer(steps.astype(np.int32))])
                for k in range(0, len(starts), 50_000):
                    m = min(50_000, len(starts) - k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(m, number)), pa.array(terms[starts[k : k + m]].view(np.int64)), pa.nulls(m, pa.int32()), pa.array(np.diff(ends[k : k + m + 1])), lists.slice(k, m), pa.nulls(m, ids.type)], names=schema.names)
                number += 1

    return stored(docs.select(doc_id, text).mapInArrow(segments, schema), "phrase-index")


def _query_rows(queries: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(item, chunk, words): the terms of each query in order, long ones in several overlapping rows; `chunk` is unique."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                owner, _, _, terms = words_of(offsets, data, LETTERS_AND_DIGITS)
                bounds = np.searchsorted(owner, np.arange(len(offsets)))
                out = []
                for k in range(len(offsets) - 1):
                    own = terms[bounds[k] : bounds[k + 1]].view(np.int64)
                    item = batch.column(0)[row + k].as_py()
                    for c in range(0, max(len(own) - window + 1, min(len(own), 1)), QUERY_WORDS):
                        out.append({"item": item, "chunk": number, "words": own[c : c + QUERY_WORDS + window - 1]})
                        number += 1
                yield pa.RecordBatch.from_pylist(out, pa.schema([("item", pa.string()), ("chunk", pa.int64()), ("words", pa.list_(pa.int64()))]))

    return queries.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).mapInArrow(rows, "item string, chunk long, words array<long>")


def _search_segment(window: int, slop: int):
    def search(key: tuple[pa.Scalar, ...], lists: pa.Table, queries: pa.Table) -> pa.Table:
        terms = lists.column("term")
        docs = lists.filter(terms.is_null())
        order = np.argsort(docs.column("first").to_numpy())
        first, n_words = docs.column("first").to_numpy()[order], docs.column("n").to_numpy()[order]
        lists = lists.filter(terms.is_valid())
        raw = dict(zip(lists.column("term").to_pylist(), lists.column("positions").to_pylist(), strict=True))
        places: dict[int, np.ndarray] = {}

        def positions(term: int) -> np.ndarray:
            if term not in places:
                places[term] = np.cumsum(np.frombuffer(raw[term], np.int32))
            return places[term]

        covered = np.zeros(int(first[-1] + n_words[-1]) + 2, np.int32)
        found: dict[int, set[str]] = {}
        for item, words in zip(queries.column("item").to_pylist(), queries.column("words").to_pylist(), strict=True):
            size = min(window, len(words))
            missing = [-1, *(k for k, w in enumerate(words) if w not in raw), len(words)]
            runs = [(a + 1, b) for a, b in zip(missing, missing[1:], strict=False) if b - a - 1 >= size]
            for start in (s for a, b in runs for s in range(a, b - size + 1)):
                by_length = sorted(range(size), key=lambda k, s=start: len(raw[words[s + k]]))
                at = positions(words[start + by_length[0]]) - by_length[0]
                for k in by_length[1:]:
                    own = positions(words[start + k])
                    near = np.minimum(np.searchsorted(own, at + (k - slop)), len(own) - 1)
                    at = at[np.abs(own[near] - at - k) <= slop]
                    if not len(at):
                        break
                if len(at):
                    owner = np.searchsorted(first, at + by_length[0], "right") - 1
                    np.add.at(covered, np.maximum(at, first[owner]), 1)
                    np.add.at(covered, np.minimum(at + size, first[owner] + n_words[owner]), -1)
                    for k in np.unique(owner).tolist():
                        found.setdefault(k, set()).add(item)
        hit = np.concatenate(([0], np.cumsum(np.cumsum(covered) > 0)))
        own = sorted(found)
        return pa.table({
            "segment": pa.array([key[0].as_py()] * len(own), pa.int64()), "first": pa.array(first[own], pa.int32()),
            "n_hit": pa.array(hit[first[own] + n_words[own]] - hit[first[own]], pa.int64()), "items": pa.array([sorted(found[k]) for k in own], pa.list_(pa.string())),
        })

    return search


def search(index: DataFrame, queries: DataFrame, item_id: str, text: str, window: int = 10, slop: int = 0) -> DataFrame:
    """Per indexed text: (doc, n_words, n_hit, items) with what the queries' windows hit.

    A window is `window` consecutive words of a query; a shorter query is one
    window, one without words none.  With `slop` 0 a window matches only as an exact
    phrase.  Otherwise each word may stand up to `slop` places before or after
    its place in the phrase.  `n_hit` counts the words inside any match, `items`
    lists the ids of the queries that match, sorted as strings.
    """
    if not 0 <= slop < GAP // 2:
        raise ValueError(f"slop must be from 0 to {GAP // 2 - 1}")
    chunks = stored(_query_rows(queries, item_id, text, window), "phrase-queries")
    wanted = stored(chunks.select(F.explode("words").alias("term")).distinct(), "phrase-terms")
    lists = stored(index.filter("term IS NOT NULL").select(*_TERM_ROWS.names).join(wanted, "term", "left_semi"), "phrase-lists")
    counts = lists.groupBy("term").agg(F.sum("n").alias("count"))
    ranked = (
        chunks.select("chunk", F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
        .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("w"))
        .withColumn("w", F.transform("w", lambda x: F.struct(x["count"].alias("count"), x["term"].alias("term"))))
    )
    rarest = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))), lambda k: F.array_min(F.slice("w", k, window)))
    anchors = ranked.select("chunk", F.explode(F.array_distinct(rarest)).alias("a")).filter("a.count > 0").select("chunk", F.col("a.term").alias("term"))
    meetings = anchors.join(lists.select("term", "segment"), "term").select("segment", "chunk").distinct().join(chunks, "chunk")
    docs = index.filter("term IS NULL").select("segment", "first", "n", "doc")
    rows = lists.unionByName(docs.select("segment", F.lit(None).cast("long").alias("term"), "first", "n", F.lit(None).cast("binary").alias("positions")))
    rows = rows.join(meetings.select("segment").distinct(), "segment", "left_semi")
    hits = rows.groupBy("segment").cogroup(meetings.groupBy("segment")).applyInArrow(_search_segment(window, slop), _HITS)
    return docs.join(hits, ["segment", "first"], "left").select(
        "doc", F.col("n").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", window: int = 10) -> DataFrame:
    """Per row of `docs`: its id, n_words, n_hit and the ids of the benchmark `items` with a window in it.

    Null and empty texts have no words and no hits; rows with one id are kept
    apart; other columns are not looked at.
    """
    return search(build_index(docs, doc_id, text), benchmark, item_id, "text", window).withColumnRenamed("doc", doc_id)
