"""Language identification by compression: which language's model codes a text in the fewest bits.

Each language has a tree of byte contexts of up to ORDER bytes with the counts
of the bytes that follow.  A byte is coded after the longest context the
language knows; a byte that is new there costs an escape and is coded after the
next shorter context, in the end with 8 bits.  After training the counts stay as
they are, so the code length of a text is a sum over its bytes of numbers that
depend only on the bytes before: these are worked out once for every known
sequence and looked up in a hash table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import text_slices

ORDER = 4
#: Bytes of training text for each language; a language with less gives all it has.
SAMPLE_BYTES = 3 << 20
UNKNOWN = "und"
_COUNTS = "lang string, size int, gram long, n long"


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """The `size` bytes that end at each byte as one number, from the byte at `size` - 1 on."""
    out = np.zeros(max(len(data) - size + 1, 0), np.int64)
    for k in range(size):
        out = out << 8 | data[k : len(data) - size + 1 + k]
    return out


def _count(key: tuple[pa.Scalar, ...], table: pa.Table, sample_bytes: int) -> pa.Table:
    """Counts of all byte sequences of up to ORDER + 1 bytes in the first `sample_bytes` bytes of one language's texts."""
    parts = []
    texts = table.sort_by([("place", "ascending"), ("text", "ascending")]).column("text")
    data = np.frombuffer(b"\n".join(x.as_py().encode() for x in texts)[:sample_bytes], np.uint8)
    for size in range(1, ORDER + 2):
        grams, n = np.unique(_grams(data, size), return_counts=True)
        parts.append(pa.table({"lang": pa.array([key[0].as_py()] * len(n), pa.string()), "size": pa.array(np.full(len(n), size, np.int32)), "gram": grams, "n": n}))
    return pa.concat_tables(parts)


class GramTable:
    """Rows of float32 numbers by byte sequence, found by open addressing."""

    STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, grams: np.ndarray, rows: np.ndarray):
        self.bits = max(4, int(len(grams) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rows = np.zeros((1 << self.bits, rows.shape[1]), np.float32)
        at, left = self._home(grams), np.arange(len(grams))
        while len(left):
            free = self.keys[at[left]] < 0
            self.keys[at[left[free]]] = grams[left[free]]
            placed = self.keys[at[left]] == grams[left]
            self.rows[at[left[placed]]] = rows[left[placed]]
            left = left[~placed]
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)

    def _home(self, grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * self.STEP >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Place of each sequence in `rows`, -1 where it isn't known."""
        at = self._home(grams)
        key = self.keys[at]
        left = np.flatnonzero((key != grams) & (key >= 0))
        while len(left):
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)
            key[left] = self.keys[at[left]]
            left = left[(key[left] != grams[left]) & (key[left] >= 0)]
        at[key != grams] = -1
        return at


class ContextTrees:
    """Frozen models of all languages.

    `bits[k]` has, for sequences of k + 1 bytes, the bits that each language takes
    for the last byte after the others, escapes included; `escapes[k]` has, for
    contexts of k bytes, the bits of an escape.
    """

    def __init__(self, counts: pa.Table):
        self.langs = sorted(set(counts.column("lang").to_pylist()))
        lang = np.searchsorted(np.array(self.langs), np.array(counts.column("lang").to_pylist()))
        size, gram, n = (counts.column(c).to_numpy() for c in ("size", "gram", "n"))
        self.bits: list[GramTable] = []
        self.escapes: list[GramTable] = []
        for k in range(ORDER + 1):
            own = size == k + 1
            grams, row = np.unique(gram[own], return_inverse=True)
            seen = np.zeros((len(grams), len(self.langs)))
            seen[row, lang[own]] = n[own]
            contexts, context = np.unique(grams >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                known = np.log2((total + kinds)[context] / seen)
            # A byte that a language has not seen here costs its escape and then what it costs after a shorter context.
            shorter = self._cost(grams & ((1 << 8 * k) - 1), k - 1)
            self.bits.append(GramTable(grams, np.where(seen > 0, known, escape[context] + shorter)))
            self.escapes.append(GramTable(contexts, escape))

    def _cost(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Bits for the last of k + 1 bytes after the others, by language."""
        if k < 0:
            return np.full((len(grams), len(self.langs)), 8, np.float32)
        at = self.bits[k].find(grams)
        out = self.bits[k].rows[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            context = self.escapes[k].find(grams[new] >> 8)
            out[new] = np.where((context >= 0)[:, None], self.escapes[k].rows[context], 0) + self._cost(grams[new] & ((1 << 8 * k) - 1), k - 1)
        return out

    def code_lengths(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Bits of each text of a run by language; a text is read as if it came after a line break."""
        n = len(offsets) - 1
        # A line break before each text; contexts that reach over it are as good as those of any line.
        joined = np.full(len(data) + n + ORDER, 10, np.int64)
        at = np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(offsets)) + ORDER - 1
        joined[at] = data
        total = np.zeros((len(data) + 1, len(self.langs)))
        step = 1 << 18
        for a in range(0, len(data), step):
            own = at[a : a + step]
            grams = np.zeros(len(own), np.int64)
            for k in range(ORDER, -1, -1):
                grams = grams << 8 | joined[own - k]
            np.cumsum(self._cost(grams, ORDER), axis=0, out=total[a + 1 : a + len(own) + 1])
            total[a + 1 : a + len(own) + 1] += total[a]
        return total[offsets[1:]] - total[offsets[:-1]]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> ContextTrees:
    """Context trees from rows with a text and a language.

    Of each language `sample_bytes` bytes are used, or all it has, in the order of a hash of
    the texts, so the models have a bounded size and are the same on each run.  Copies
    of a text count once; else one text with very many copies could fill a sample.
    """
    # A text longer than a sample can't give more than that.
    known = docs.select(F.col(lang).alias("lang"), F.substring(F.lower(text), 1, sample_bytes).alias("text")).filter("lang IS NOT NULL AND text != ''")
    placed = known.withColumn("place", F.xxhash64("text", F.lit(3)).bitwiseAND(F.lit((1 << 62) - 1)))
    # Steps grow with the hash, eight for each doubling: the one that fills a sample holds little more than is missing.
    step = F.floor(8 * F.log2(F.col("place") + 1)).alias("step")
    sizes = placed.groupBy("lang", "place").agg(F.max(F.octet_length("text")).alias("size")).groupBy("lang", step).agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("lang").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sizes.withColumn("before", before).filter(F.col("before") < sample_bytes).groupBy("lang").agg(F.max("step").alias("last"))
    drawn = placed.join(F.broadcast(last), "lang").filter(step <= F.col("last")).select("lang", "place", "text").distinct()

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _count(key, table, sample_bytes)

    counts = drawn.groupBy("lang").applyInArrow(count, _COUNTS).toArrow()
    return ContextTrees(counts)


def identify(docs: DataFrame, models: ContextTrees, text: str = "text") -> DataFrame:
    """`docs` with lang_pred, score and bits_per_byte.

    `lang_pred` is the language with the shortest code, the first by name of
    equals, and `score` its probability if all languages are as likely before
    reading.  A null text, a text without any letter, and every text when
    nothing was learned get `und` and 0.
    """
    if not models.langs:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_byte": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double, bits double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = sent.value
        names = np.array(trees.langs, object)
        for texts in batches:
            lengths, sizes = [np.zeros((0, len(names)))], [np.zeros(0)]
            for _, offsets, data in text_slices(texts):
                lengths.append(trees.code_lengths(offsets, data))
                sizes.append(np.maximum(np.diff(offsets), 1))
            lengths = np.concatenate(lengths)
            least = lengths.min(1)
            score = 1 / np.exp2(np.maximum(least[:, None] - lengths, -1000)).sum(1)
            yield pa.StructArray.from_arrays([pa.array(names[lengths.argmin(1)], pa.string()), pa.array(score), pa.array(least / np.concatenate(sizes))], ["lang", "score", "bits"])

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predict(F.when(readable, F.lower(text))))
    return found.withColumns({
        "lang_pred": F.when(readable, F.col("_found.lang")).otherwise(UNKNOWN), "score": F.when(readable, F.col("_found.score")).otherwise(0.0),
        "bits_per_byte": F.when(readable, F.col("_found.bits")).otherwise(0.0)}).drop("_found")
