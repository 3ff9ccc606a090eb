"""Find collocations: phrases of two or three words that stand together more often than their parts suggest.

Every word of a text starts a suffix, read up to the longest phrase.  Suffixes
are dealt to tasks by ranges of their leading words, so a very common word or
pair is spread over as many tasks as it needs.  Each task sorts pointers to its suffixes with a
three-way quicksort over words: those equal to the pivot form a group, whose size is
the count of a phrase, and go on with the next word; groups and remainders that are too
small to hold a frequent phrase are abandoned.  The groups at the two ends of a range may go on in the
next task, so their counts are always kept and added up.

Words are compared by 64-bit hashes; two different ones are taken for the same with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sentence_pieces import ragged
from .storage import stored
from .words import BASE, mixed, text_slices, words_of

#: Characters that end a piece; no phrase goes across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
IN_WORD = np.array([b not in b" \t" + PIECE_ENDS for b in range(256)])
PIECE_END = np.array([b in PIECE_ENDS for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LONGEST = 3
#: Bytes of text whose suffixes one task sorts; each takes about 20 bytes of memory.
TEXT_BYTES_PER_TASK = 8 << 20
KEYS = ("lang", "w1", "w2", "w3")
SUFFIX = "lang string, w1 long, w2 long, w3 long, n long, word string"
UNKNOWN_LANGUAGE = "und"
SALTS = 64


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes of runs of texts with their counts; 0 stands for no word.

    The first suffix of each word and language also has the word as text.
    """
    for batch in batches:
        langs, codes = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True) if len(batch) else ([], [])
        for first, offsets, data in text_slices(batch["text"]):
            row, start, end, words = words_of(offsets, data, IN_WORD)
            if not len(row):
                continue
            words = np.where(words == 0, np.uint64(1), words).view(np.int64)
            ended = np.concatenate(([0], np.cumsum(PIECE_END[data])))
            same_piece = (row[1:] == row[:-1]) & (ended[start[1:]] == ended[end[:-1]])
            second = np.zeros(len(words), np.int64)
            second[:-1] = np.where(same_piece, words[1:], 0)
            third = np.zeros(len(words), np.int64)
            third[:-1] = np.where(same_piece, second[1:], 0)
            lang = codes[row + first]
            # One sort puts equal suffixes together, but for rare ties of the shortened hashes, which only leave a count in two.
            lead, rest = (mixed(a.view(np.uint64) + b.view(np.uint64) * np.uint64(BASE)) for a, b in ((words, lang.astype(np.int64)), (second, third)))
            order = np.argsort(lead >> np.uint64(32) << np.uint64(32) | rest >> np.uint64(32))
            columns = [c[order] for c in (lang, words, second, third)]
            changed = [np.concatenate(([True], c[1:] != c[:-1])) for c in columns]
            new_word = changed[0] | changed[1]
            own = np.flatnonzero(new_word | changed[2] | changed[3])
            spelled, new_word = order[own], new_word[own]
            sizes = np.where(new_word, end[spelled] - start[spelled], 0)
            text = LOWER[data[ragged(start[spelled], sizes)]]
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            names = pa.StringArray.from_buffers(len(own), pa.py_buffer(ends), pa.py_buffer(text), pa.array(new_word).buffers()[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[columns[0][own]].tolist(), pa.string()), *(pa.array(c[own]) for c in columns[1:]),
                 pa.array(np.diff(own, append=len(order))), names], names=[*KEYS, "n", "word"])


def frequent_groups(columns: list[np.ndarray], weights: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(depth, a row of each group, its weight) of rows that agree in the first `depth` columns and weigh `least` or more.

    All parts of one depth are split in the same step, each around a pivot of
    its own.  A 0 ends a row: it agrees with nothing.
    """
    random = np.random.default_rng(1)
    rows, sizes = np.arange(len(weights), dtype=np.int32), np.array([len(weights)])
    for depth, column in enumerate(columns, 1):
        goes_on = column[rows] != 0 if depth > 1 else np.ones(len(rows), bool)
        part = np.repeat(np.arange(len(sizes)), sizes)[goes_on]
        rows, sizes = rows[goes_on], np.bincount(part, minlength=len(sizes))
        sizes = sizes[sizes > 0]
        equal_rows, equal_sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        while len(rows):
            starts = np.cumsum(sizes) - sizes
            keys, own = column[rows], weights[rows]
            pivots = np.repeat(keys[starts + random.integers(0, sizes)], sizes)
            others = []
            for at, side in enumerate((keys == pivots, keys < pivots, keys > pivots)):
                members = np.add.reduceat(side, starts, dtype=np.int64)
                total = np.add.reduceat(own * side, starts)
                stay = total >= least
                chosen = rows[side & np.repeat(stay, sizes)]
                members = members[stay]
                if at:
                    others.append((chosen, members))
                elif len(chosen):
                    yield depth, chosen[np.cumsum(members) - members], total[stay]
                    equal_rows.append(chosen)
                    equal_sizes.append(members)
            rows, sizes = (np.concatenate(x) for x in zip(*others, strict=True))
        rows, sizes = np.concatenate(equal_rows), np.concatenate(equal_sizes)


def _counter(least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the frequent phrases of a range of suffixes, and of what its first and last suffix begin with."""
        parts, words, n_langs = [], [], {}
        for batch in batches:
            lang = batch["lang"].dictionary_encode()
            own = np.array([n_langs.setdefault(x, len(n_langs)) for x in lang.dictionary.to_pylist()], np.int64)[lang.indices.to_numpy()]
            spelled = batch["word"].is_valid().to_numpy(zero_copy_only=False)
            words.append((own[spelled], batch["w1"].to_numpy()[spelled], batch["word"].filter(pa.array(spelled))))
            parts.append([own, *(batch[k].to_numpy().copy() for k in (*KEYS[1:], "n"))])
        if not sum(len(p[0]) for p in parts):
            return
        *columns, weights = (np.concatenate([p.pop(0) for p in parts]) for _ in range(len(KEYS) + 1))
        # Numbers of languages in the order of their names, as in the ranges.
        langs, order = np.unique(np.array(list(n_langs), object), return_inverse=True)
        columns[0] = order[columns[0]]

        def by_word(lang: np.ndarray, word: np.ndarray) -> np.ndarray:
            return word ^ (lang + 1) * (BASE >> 1)

        spelled = by_word(order[np.concatenate([w[0] for w in words])], np.concatenate([w[1] for w in words]))
        sorted_words = np.argsort(spelled)
        spelled, names = spelled[sorted_words], pa.concat_arrays([w[2] for w in words]).take(pa.array(sorted_words))
        found = list(frequent_groups(columns, weights, least))
        ends = {}
        for end in (np.min, np.max):
            same, prefix = np.ones(len(weights), bool), ()
            for depth, column in enumerate(columns, 1):
                value = end(column[same])
                same = same & (column == value)
                prefix += (int(value),)
                if depth > 1 and not value:
                    break
                if (total := int(weights[same].sum())) < least:
                    ends[prefix] = depth, np.flatnonzero(same)[:1], np.array([total])
        for depth, rows, totals in [*found, *ends.values()]:
            own = [c[rows] for c in columns[:depth]]
            text = pa.nulls(len(rows), pa.string())
            if depth == 2 and len(names):
                # The suffixes that have the word as text may all be in the task before.
                at = np.minimum(np.searchsorted(spelled, by_word(*own)), len(names) - 1)
                text = names.take(pa.array(at, mask=spelled[at] != by_word(*own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[own[0]].tolist(), pa.string()), *(pa.array(c) for c in own[1:]), *[pa.nulls(len(rows), pa.int64())] * (len(KEYS) - depth),
                 pa.array(totals), text], names=[*KEYS, "n", "word"])

    return count


def phrase_counts(docs: DataFrame, least: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, w1, w2, w3, n, word) of each language and each phrase of up to three words that occurs `least` times or more.

    Words are hashes, null beyond the phrase; the row of a single word also has
    it as text, and a row without words counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.mapInArrow(_suffixes, SUFFIX).repartitionByRange(size // TEXT_BYTES_PER_TASK + 1, *KEYS)
    return dealt.mapInArrow(_counter(least), SUFFIX).groupBy(*KEYS).agg(F.sum("n").alias("n"), F.max("word").alias("word")).filter(F.col("n") >= least)


def collocations(docs: DataFrame, most: int = 2000, least: int = 10, percent: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `most` strongest phrases of two or three words of each language, by rank.

    A phrase with `a` occurrences, cut into two parts with `l` and `r`, scores a million times
    a * a / (l * r); its weakest cut counts.  Phrases that stand in a longer one at
    least `percent` of the time are left out.  `n` is the number of words of the language.  A null
    text has no words, a null language counts as `und`, repeated rows count each time,
    and other columns are ignored.
    """
    counts = stored(phrase_counts(docs, least, text, lang), "phrase-counts")
    size = F.col("w1").isNotNull().cast("int") + F.col("w2").isNotNull().cast("int") + F.col("w3").isNotNull().cast("int")
    total, one, two, three = (counts.filter(size == k) for k in range(LONGEST + 1))
    words = one.select("lang", "w1", F.col("n").alias("f"), "word")
    pairs = two.select("lang", "w1", "w2", F.col("n").alias("f"))

    def word(k: int) -> DataFrame:
        return words.select("lang", F.col("w1").alias(f"w{k}"), F.col("f").alias(f"f{k}"), F.col("word").alias(f"word{k}"))

    def score(left: str, right: str, cut: int):
        value = F.expr(f"(1000000 * CAST(n AS DECIMAL(15)) * CAST(n AS DECIMAL(15))) DIV (CAST({left} AS DECIMAL(15)) * CAST({right} AS DECIMAL(15)))")
        return F.struct(value.alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))

    inside = three.select("lang", "w1", "w2", "n").unionByName(three.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))
    longer = inside.groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer"))
    of_two = (two.join(longer, ["lang", "w1", "w2"], "left").filter(F.coalesce(100 * F.col("longer") < percent * F.col("n"), F.lit(True)))
              .join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"])
              .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "n", score("f1", "f2", 1).alias("best")))
    of_three = (three.join(word(1), ["lang", "w1"]).join(word(2).drop("f2"), ["lang", "w2"]).join(word(3), ["lang", "w3"])
                .join(pairs.withColumnRenamed("f", "f12"), ["lang", "w1", "w2"])
                .join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23")), ["lang", "w2", "w3"])
                .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "n", F.least(score("f1", "f23", 1), score("f12", "f3", 2)).alias("best")))
    found = of_two.unionByName(of_three).select("lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The strongest of each of many parts of a language first, so that no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    strongest = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= most)
    ranked = strongest.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= most)
    return ranked.join(total.select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
