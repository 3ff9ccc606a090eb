"""Collocations, repeated lines and spelling variants against brute force (all texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollcraft.llm import collocations, repeated_lines, spellings


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_collocations(docs, most, least, percent):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and 100 * n >= percent * a and n >= least for p, n in f.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.fixture
def phrase_docs():
    pick = random.Random(5)
    words = ["the", "The", "new", "york", "city", "Élan", "ÉLAN", "a-b", "(x)", "hall", "of"]
    docs = [("".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for _ in range(pick.randint(0, 90))), pick.choice(["en", "en", "fr", None])) for _ in range(60)]
    return [*docs, *docs[:3], (None, "en"), ("", None), ("hot pair " * 400, "en"), ("one", "xx")]


@pytest.mark.parametrize("per_task", [1 << 24, 300])
def test_collocations_equal_brute_force(spark, phrase_docs, monkeypatch, per_task):
    monkeypatch.setattr(collocations, "TEXT_BYTES_PER_TASK", per_task)
    docs = spark.createDataFrame([(t, x, "a", 1) for t, x in phrase_docs], "text string, lang string, word string, n int")
    for most, least, percent in ((2000, 10, 50), (7, 3, 80)):
        got = collocations.collocations(docs, most, least, percent).collect()
        assert sorted(map(tuple, got)) == brute_collocations(phrase_docs, most, least, percent)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_frequent_groups_count_equal_prefixes():
    pick = np.random.default_rng(3)
    columns = [pick.integers(0 if k else 1, 4, 500) for k in range(4)]
    for least in (1, 7):
        got = {tuple(int(c[row]) for c in columns[:depth]): int(n) for depth, rows, totals in collocations.frequent_groups(columns, np.full(500, 2), least) for row, n in zip(rows, totals, strict=True)}
        want = Counter()
        for row in zip(*columns, strict=True):
            for depth in range(1, 5):
                if depth > 1 and row[depth - 1] == 0:
                    break
                want[tuple(map(int, row[:depth]))] += 2
        assert got == {k: n for k, n in want.items() if n >= least}


def brute_lines(docs, least, keep_first):
    """Text of each document after the lines went, and how many did."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if key := _lower(line.strip(" \t\n\x0b\x0c\r")):
                holders[key].add((doc_id is not None, doc_id, text))
    seen, out = set(), []
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0])):
        kept, gone = [], 0
        for line in (text or "").split("\n"):
            key = _lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(holders.get(key, ())) >= least and not (keep_first and key not in seen):
                gone += 1
            else:
                kept.append(line)
            seen.add(key)
        out += [(doc_id, "\n".join(kept) if gone else text, gone)] * docs.count((doc_id, text))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("least", "keep_first"), [(3, False), (10, False), (2, True), (1, True)])
def test_repeated_lines_equal_brute_force(spark, least, keep_first):
    pick = random.Random(least)
    lines = ["", "  ", "All rights reserved", " all RIGHTS reserved\t", "Ärger", "ärger", "x", *(f"line {k}" for k in range(40))]
    docs = [(k, "\n".join(pick.choice(lines) for _ in range(pick.randint(1, 12)))) for k in range(150)]
    docs += [*docs[:4], (None, "x\nline 1"), (200, None), (201, ""), (202, "common\n" * 50 + "rare"), *((k, "common") for k in range(300, 700))]
    table = spark.createDataFrame([(i, t, "k", 5) for i, t in docs], "doc_id long, text string, keep string, n_dropped int").repartition(5)
    bitmaps = repeated_lines.keep_bitmaps(table, least, keep_first)
    clean = repeated_lines.without_dropped_lines(table, bitmaps, count_into="gone")
    assert clean.columns == ["doc_id", "text", "keep", "n_dropped", "gone"]
    assert sorted(map(tuple, clean.select("doc_id", "text", "gone").collect()), key=repr) == brute_lines(docs, least, keep_first)
    assert {tuple(r) for r in clean.select("keep", "n_dropped").distinct().collect()} == {("k", 5)}


def test_line_report_of_odd_texts(spark):
    docs = spark.createDataFrame([*((k, "same\nown %d" % k) for k in range(10)), (10, None), (11, "Same \n\n")], "doc_id int, text string")
    got = {r.doc_id: r for r in repeated_lines.line_report(docs).collect()}
    assert [(got[k].n_lines, got[k].n_dropped) for k in (0, 10, 11)] == [(2, 1), (1, 0), (3, 1)]
    assert got[10].kept_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repeated_lines.line_report(docs.limit(0)).count() == 0


def brute_variants(texts, least_chars, least, times):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= least}
    near = defaultdict(set)
    for w in counts:
        for k in range(len(w)):
            near[w[:k] + "*" + w[k + 1 :]].add(w)
    out, forms = [], {}
    for w, n in counts.items():
        own = {v for k in range(len(w)) for v in near[w[:k] + "*" + w[k + 1 :]]} - {w}
        own |= {w[:k] + w[k + 1 :] for k in range(len(w))} & counts.keys()
        own |= {v for v in counts if len(v) == len(w) + 1 and w in {v[:k] + v[k + 1 :] for k in range(len(v))}}
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= times * n else None
        out.append((w, n, len(own)))
    def root(w):
        return root(forms[w]) if forms[w] else w
    return sorted((w, forms[w], root(w), n, near_n, counts.get(forms[w])) for w, n, near_n in out)


@pytest.mark.parametrize("cell_words", [10_000, 5])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spellings, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spellings, "LEAF_WORDS", 8)
    pick = random.Random(9)
    base = ["".join(pick.choice("abcdé") for _ in range(pick.randint(3, 7))) for _ in range(40)] + ["Straße", "aaaaaa", "aaaaaaa"]
    words = []
    for w in base:
        for times in (60, 10, 2):
            words += [w] * times
            k = pick.randrange(len(w))
            w = pick.choice([w[:k] + w[k + 1 :], w[:k] + "b" + w[k:], w[:k] + "c" + w[k + 1 :]])
    pick.shuffle(words)
    texts = [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", "123 ..."]
    docs = spark.createDataFrame([(t, "x", 3) for t in texts], "text string, word string, n int").repartition(4)
    got = spellings.spelling_variants(docs, 3, 2, 5)
    assert sorted(map(tuple, got.collect())) == brute_variants(texts, 3, 2, 5)
    assert spellings.spelling_variants(docs.limit(0)).count() == 0
