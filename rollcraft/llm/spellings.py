"""Group spelling variants: words that are one inserted, deleted or replaced character apart.

One edit changes the counts of a word's letters by two in all at most, so words are
points in the space of letter counts and variants are close there.  The words of each length
are cut by a k-d tree into cells of bounded size, one task each.  A word visits only the cells
whose box of letter counts it can reach by one edit, in the tree of its own length
and in that of the next, and searches there in a finer tree of the same kind.  What is
left is compared letter by letter, so results are exact.

The tree that deals words to cells is fitted on a sample of bounded size; all words are dealt and searched.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Letters are counted in so many classes; a-z have one each.
CLASSES = 32
#: Words of a cell, and words that the cells are fitted on.
CELL_WORDS = 10_000
SAMPLE_WORDS = 200_000
LEAF_WORDS = 128
#: What one edit adds to and takes from the letter counts, by the change in length.
REACH = {0: (1, 1), 1: (1, 0)}


@dataclass
class Node:
    """A leaf, or a cut: words with fewer than `least` letters of the class go to `fewer`, others to `more`."""

    leaf: int = -1
    members: np.ndarray | None = None
    letter: int = 0
    least: int = 0
    fewer: Node | None = None
    more: Node | None = None


def letter_counts(chars: np.ndarray) -> np.ndarray:
    """Table of words by letter class; `chars` has the characters of words of one length."""
    classes = np.where((chars >= 97) & (chars < 123), chars - 97, 26 + chars % (CLASSES - 26))
    counts = np.zeros((len(chars), CLASSES), np.int16)
    for column in classes.T:
        counts[np.arange(len(chars)), column] += 1
    return counts


def build_tree(counts: np.ndarray, most: int, members: np.ndarray | None = None, leaves: list | None = None) -> Node:
    """Cut words by the most even letter count until a leaf has `most` of them or all have the same letters."""
    members = np.arange(len(counts)) if members is None else members
    leaves = [] if leaves is None else leaves
    if len(members) > most:
        own = counts[members]
        shares = np.stack([(own >= least).mean(0) for least in range(1, int(own.max()) + 1)])
        least, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        if 0 < shares[least, letter] < 1:
            more = own[:, letter] > least
            return Node(letter=int(letter), least=int(least) + 1, fewer=build_tree(counts, most, members[~more], leaves), more=build_tree(counts, most, members[more], leaves))
    leaves.append(None)
    return Node(leaf=len(leaves) - 1, members=members)


def reachable(node: Node, counts: np.ndarray, added: int, taken: int) -> Iterator[tuple[Node, np.ndarray]]:
    """(leaf, words) for each leaf whose box some words reach by adding and taking so many letters."""
    n = len(counts)
    work = [(node, np.arange(n), np.zeros(n, np.int16), np.zeros(n, np.int16), {})]
    while work:
        node, words, plus, minus, box = work.pop()
        if not len(words):
            continue
        if node.leaf >= 0:
            yield node, words
            continue
        low, high = box.get(node.letter, (0, 1 << 14))
        own = counts[words, node.letter]
        closer = minus + np.maximum(own - (node.least - 1), 0) - np.maximum(own - high, 0)
        further = plus + np.maximum(node.least - own, 0) - np.maximum(low - own, 0)
        stay, go = closer <= taken, further <= added
        work.append((node.fewer, words[stay], plus[stay], closer[stay], box | {node.letter: (low, node.least - 1)}))
        work.append((node.more, words[go], further[go], minus[go], box | {node.letter: (node.least, high)}))


def _chars(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length).astype(np.int64)


def _marks(counts: np.ndarray) -> np.ndarray:
    """64 bits a word, two for each class: whether it has the letter, and whether twice.  One edit changes two bits at most."""
    bits = np.concatenate([counts > 0, counts > 1], 1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by one edit; `long` has the same length or one more character."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= short.shape[1]


def _near_in_cell(table: pa.Table) -> pa.Table:
    """(word, near, near_n) of the words of a cell and their visitors."""
    indexed = table.filter(pc.invert(table["visitor"]))
    found: list[tuple[list[str], list[str], np.ndarray]] = []
    words, n = indexed["word"].to_pylist(), indexed["n"].to_numpy()
    if words:
        chars = _chars(words, len(words[0]))
        counts = letter_counts(chars)
        marks, tree = _marks(counts), build_tree(counts, LEAF_WORDS)
        visitors = table.filter(table["visitor"])
        lengths = pc.utf8_length(visitors["word"]).to_numpy()
        for longer in (0, 1):
            own = visitors.filter(pa.array(lengths == len(words[0]) - longer))
            asking, asking_n = own["word"].to_pylist(), own["n"].to_numpy()
            if not longer:
                asking, asking_n = words + asking, np.concatenate([n, asking_n])
            if not asking or not asking[0]:
                continue
            asking_chars = _chars(asking, len(asking[0]))
            asking_counts = letter_counts(asking_chars)
            asking_marks = _marks(asking_counts)
            for leaf, rows in reachable(tree, asking_counts, *REACH[longer]):
                a, b = np.nonzero(np.bitwise_count(asking_marks[rows][:, None] ^ marks[leaf.members][None, :]) <= 2)
                a, b = rows[a], leaf.members[b]
                near = one_edit_apart(asking_chars[a], chars[b])
                a, b = a[near].tolist(), b[near].tolist()
                found.append(([asking[k] for k in a], [words[k] for k in b], n[b]))
                if longer:
                    found.append(([words[k] for k in b], [asking[k] for k in a], asking_n[a]))
    return pa.table({"word": pa.array([w for f in found for w in f[0]], pa.string()), "near": pa.array([w for f in found for w in f[1]], pa.string()),
                     "near_n": pa.array(np.concatenate([np.zeros(0, np.int64), *[f[2] for f in found]]))})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of `words` (word, n) that are one edit apart, in both directions.  Words are distinct."""
    total = words.count()
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    most = max(1, CELL_WORDS * len(sample) // max(total, 1))
    trees = words.sparkSession.sparkContext.broadcast({n: build_tree(letter_counts(_chars(own, n)), most) for n, own in by_length.items() if n})

    @F.arrow_udf("array<struct<cell: string, visitor: boolean>>")
    def cells_of(column: pa.Array) -> pa.Array:
        texts = np.array(column.to_pylist(), object)
        lengths = np.array([len(t) for t in texts], int)
        rows, cells, visitor = [], [], []
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            counts = letter_counts(_chars(texts[own].tolist(), length))
            home = np.full(len(own), -1)
            for longer, reach in ((0, (0, 0)), (0, REACH[0]), (1, REACH[1])):
                # A length that isn't in the sample is one cell.
                for leaf, found in reachable(trees.value.get(length + longer, Node(leaf=0)), counts, *reach):
                    if reach == (0, 0):
                        home[found] = leaf.leaf
                    elif not longer:
                        found = found[home[found] != leaf.leaf]
                    rows.append(own[found])
                    cells += [f"{length + longer}/{leaf.leaf}"] * len(found)
                    visitor += [reach != (0, 0)] * len(found)
        row = np.concatenate([np.zeros(0, int), *rows])
        order = np.argsort(row, kind="stable")
        values = pa.StructArray.from_arrays([pa.array(cells, pa.string()), pa.array(visitor, pa.bool_())], ["cell", "visitor"]).take(pa.array(order))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(texts))))).astype(np.int32)), values)

    dealt = words.select("word", "n", F.explode(cells_of("word")).alias("to")).select("to.cell", "to.visitor", "word", "n")
    return dealt.groupBy("cell").applyInArrow(_near_in_cell, "word string, near string, near_n long")


def word_counts(docs: DataFrame, least_chars: int = 1, least: int = 1, text: str = "text") -> DataFrame:
    """(word, n) of the runs of Latin letters, with a-z for A-Z; a null text has none."""
    run = re.compile(f"[{LETTERS}]{{{least_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch[0]:
                found.update(run.findall((value.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def spelling_variants(docs: DataFrame, least_chars: int = 6, least: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word of `least_chars` characters and `least` occurrences.

    A word's form is its most frequent near word, the first of equals, if that occurs `times` as
    often or more.  The root is where the forms of forms lead.  Null texts have no
    words, repeated rows count each time, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variants")
    words = stored(word_counts(docs, least_chars, least, text), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("likely", -F.col("best.minus") >= times * F.col("n"))
    variants = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("likely"), F.col("best.near")).alias("form"),
                                   F.when(F.col("likely"), -F.col("best.minus")).alias("form_n")), "variants")
    # Each form occurs `times` as often as the word before it, which bounds the way to the root.
    steps = math.log(max(variants.agg(F.max("n")).first()[0] or 1, 1), max(times, 2)) + 1
    roots = variants.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
