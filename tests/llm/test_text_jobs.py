"""Operators on documents against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from rollcraft.llm import jaccard_join, language, multiset_hash, phrase_index, sentence_pieces, shards

SCHEMA = "doc_id long, text string, region string, segment int"


def documents(spark, texts):
    """Rows with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)


def prose(seed: int, words: int, letters: str = "abcde") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty and one-word texts, copies, near copies, a shared passage and a very long text."""
    base = prose(1, 120)
    near = [base[:k] + ["new"] + base[k + 1 :] for k in (0, 40, 119)]
    passage = prose(9, 60)
    shared = [prose(s, 30) + passage + prose(s + 50, 30) for s in range(10, 30)]
    rest = [base, base, *near, *shared, prose(2, 20_000), base[:100] + prose(3, 4), prose(4, 3), prose(4, 3)]
    return [None, "", " \n", "one", "One", "é ß", *(" ".join(w) for w in rest)]


def test_phrase_search_equals_a_scan(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = [word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    items = {"7": " ".join(lower[20][25:60]), "12": "ONE", "3": None, "4": "", "5": " ".join(lower[6][50:62]).upper(), "6": "never seen here"}
    queries = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: r for r in phrase_index.contamination(documents(spark, texts), queries).collect()}
    assert len(got) == len(texts)
    for k, words in enumerate(lower):
        hit, found = set(), set()
        for item, t in items.items():
            q = word.findall((t or "").lower())
            n = min(10, len(q))
            for a in range(len(q) - n + 1 if q else 0):
                for b in range(len(words) - n + 1):
                    if words[b : b + n] == q[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(item)
        assert (got[k].n_words, got[k].n_hit, list(got[k]["items"])) == (len(words), len(hit), sorted(found)), k


def test_proximity_search_allows_words_off_their_place(spark):
    docs = documents(spark, ["a b c d e", "a x b c d", "a x x x b c", "d c b a"])
    queries = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    index = phrase_index.build_index(docs, "doc_id", "text")
    hits = [{r["doc"] for r in phrase_index.search(index, queries, "item_id", "text", slop=s).filter("n_hit > 0").collect()} for s in (0, 1)]
    assert hits == [{0}, {0, 1}]


def test_near_components_equal_all_pairs(spark, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = jaccard_join.near_components(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), c) for s, c in zip(sets, label, strict=True)]
    kept = jaccard_join.one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert kept.columns == ["doc_id", "text", "region", "segment"]


def test_many_unlinked_texts_of_one_template(spark, monkeypatch):
    """Texts that are 75 % alike share regions at every key length; the search ends and finds the linked ones among them."""
    monkeypatch.setattr(jaccard_join, "MOST_OUTSIDERS", 2)
    crowded, steps = jaccard_join._crowded, []

    def counted(regions):
        steps.append(1)
        assert len(steps) <= 1 + len(jaccard_join.FINER_KEYS)
        return crowded(regions)

    monkeypatch.setattr(jaccard_join, "_crowded", counted)
    template = prose(5, 244)
    filled = [template + prose(100 + k, 40) for k in range(60)]
    filled += [[*filled[k], "one", "more"] for k in (3, 30, 59)]
    got = jaccard_join.near_components(documents(spark, [" ".join(w) for w in filled])).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k for k in range(60)} | {60: 3, 61: 30, 62: 59}
    assert len(steps) > 1


def test_languages_of_held_out_texts(spark):
    def text(lang, seed):
        return " ".join(prose(seed, 40, {"north": "aeknst", "south": "aoilrm"}[lang]))

    labelled = [(text(lang, s), lang) for lang in ("north", "south") for s in range(30)]
    models = language.train(spark.createDataFrame([*labelled, (None, "north"), ("", "south"), ("kk", None)], "text string, lang string"))
    held = [(text(lang, s), lang) for lang in ("north", "south") for s in range(100, 130)]
    odd = [(None, "und"), ("", "und"), ("12 :-)", "und")]
    got = language.identify(spark.createDataFrame([*held, *odd], "text string, want string"), models).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    # Code lengths are a probability distribution: after any context all 256 bytes add up to at most 1.
    import numpy as np

    for context in (b"\n\n\n\nka", b"\n\n\n\nzq"):
        data = np.frombuffer(b"".join(context[4:] + bytes([b]) for b in range(256)), np.uint8)
        ends = np.arange(257) * 3
        both = models.code_lengths(ends, data)
        first = models.code_lengths(np.array([0, 2]), np.frombuffer(context[4:], np.uint8))
        assert (np.exp2(first - both).sum(0) < 1 + 1e-3).all()


def test_every_language_fills_its_sample(spark):
    """Neither many copies of one text nor a few very long texts leave a language without a model."""
    copies = [("copy " * 400, "copied")] * 500 + [(" ".join(prose(s, 10)), "copied") for s in range(5)]
    long = [(" ".join(prose(s, 40_000)), "long") for s in range(2)]
    models = language.train(spark.createDataFrame([*copies, *long], "text string, lang string"), sample_bytes=3000)
    assert models.langs == ["copied", "long"]
    # A language that has less than a sample gives all: each of its texts takes few bits.
    texts = sorted({t for t, lang in copies})
    got = language.identify(spark.createDataFrame([(t,) for t in texts], "text string"), models).collect()
    assert all(r.lang_pred == "copied" and r.bits_per_byte < 3 for r in got)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    got = language.identify(spark.createDataFrame([("abc",)], "text string"), language.train(empty)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]


def test_a_corpus_without_languages_keeps_its_texts(spark):
    rows = [(1, "some text", None), (2, "ж", None), (3, "12 :-)", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_edit_report(spark, texts):
    got = {r.doc_id: r for r in multiset_hash.edit_report(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for k, t in enumerate(plain):
        half, after = len(t) // 2, plain[k - 1]
        assert got[k].n_chars == len(t)
        assert got[k].edited_sha256 == hashlib.sha256((t[: len(t) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[k].near_next <= 1 and 0 <= got[k].near_edited <= 1
    same = {}
    for k, t in enumerate(plain):
        assert same.setdefault(t, got[k].fingerprint) == got[k].fingerprint
    assert multiset_hash.edit_report(documents(spark, [])).count() == 0


def test_fingerprints_add_up(spark):
    from pyspark.sql import functions as F

    def sums(text):
        return spark.createDataFrame([(text,)], "t string").select(F.explode(multiset_hash.passages(F.col("t"))).alias("p")).agg(multiset_hash.lane_sums(F.col("p")).alias("s"))

    whole, turned, a, b = (sums(t).withColumnRenamed("s", n) for t, n in (("x y.z\nw", "whole"), ("w\nz.x y", "turned"), ("x y.z", "a"), ("w", "b")))
    row = whole.join(turned).join(a).join(b)
    row = row.select("*", multiset_hash.combined("a", "b").alias("sum"), multiset_hash.combined("whole", "b", -1).alias("rest"))
    got = row.select(*[multiset_hash.fingerprint(c).alias(c) for c in ("whole", "turned", "sum", "a", "rest")]).first()
    assert got.whole == got.turned == got["sum"]
    assert got.a == got.rest != got.whole


def test_shards_keep_equal_texts_together(spark, texts):
    got = shards.into_shards(documents(spark, texts * 3), 4).collect()
    plain = [t or "" for t in texts * 3]
    size, groups = Counter(), {}
    for r in got:
        assert r.size == len(plain[r.doc_id].encode()) + 1
        assert groups.setdefault(plain[r.doc_id], r.shard) == r.shard
        size[r.shard] += r.size
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shards.into_shards(documents(spark, []), 4).count() == 0


def test_capacity_is_the_smallest(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 50) for _ in range(300)]
    keys = sorted(rng.sample(range(1 << shards.KEY_BITS), 300))
    cuts = shards.contiguous_cuts(spark.createDataFrame(list(zip(keys, sizes, strict=True)), "group long, size long"), 5)
    largest = max(sum(s for k, s in zip(keys, sizes, strict=True) if a <= k < b) for a, b in zip([0, *cuts], [*cuts, 1 << 62], strict=True))

    def fits(capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= 5

    assert largest == next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


def test_pieces_equal_the_library(spark, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    more = ["Hello  world", " a\nb\tc ", "a" * 3000, "==" * 200, "naïve 日本語 \U0001f600", " " * 40 + "if x:"]
    docs = documents(spark, texts + more)
    coded = sentence_pieces.encode(docs, model)
    got = sentence_pieces.decode(coded, model, into="again").orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [r.token_ids for r in got] == [library.encode(t or "") for t in texts + more]
    assert [r.again for r in got] == [t or "" for t in texts + more]


def test_texts_longer_than_a_slice_equal_the_library(spark, texts, monkeypatch):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model), sentence_pieces.Vocabulary(model)
    monkeypatch.setattr(sentence_pieces, "SLICE_CHARS", 50)
    given = [" ".join(t for t in texts if t)[:20_000], None, "a" * 300 + " b", "", "x"]
    ids, restored = sentence_pieces._encoded(vocabulary, pa.array(given), check=True)
    assert ids.to_pylist() == [library.encode(t or "") for t in given] and all(restored.to_pylist())
    other = sentence_pieces.Vocabulary(model)
    other.ranks = other.ranks.max() - other.ranks
    with pytest.raises(ValueError, match="merges"):
        sentence_pieces._encoded(other, pa.array(["x"]))
    got = sentence_pieces.encode_and_check(documents(spark, given), model).orderBy("doc_id").collect()
    assert [r.token_ids for r in got] == ids.to_pylist() and all(r.restored for r in got)


def test_pipeline_stages_leave_all_columns_as_they_are(spark, tmp_path):
    # The secret is invented for the test; further columns have names that the operators use.
    own = "text string, doc_id long, lang string, n_chars int, score double, lang_pred string, bits_per_byte double, secrets string, redacted_text string, row string, component_id string, n_hit int"
    plain = "the cat sat on the mat with a hat and then it ran far away from here "
    texts = {1: plain, 2: plain, 3: None, 4: "12345", 5: plain + "password=Tr0ub4dor-and-3", 6: "one two three four five six seven eight nine ten eleven"}
    docs = spark.createDataFrame([(t, k, "en" if k != 6 else None, len(t or ""), 0.25, "x", 7.0, "s", "r", "w", "c", 9) for k, t in texts.items()], own)
    spark.createDataFrame([("b", "two three four five six seven eight nine ten eleven")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rest = docs.columns[4:]
    kept = [{1, 2, 5, 6}, {1, 3, 4, 6}, {1, 2, 3, 4, 5}, {1, 2, 3, 4, 5, 6}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, kept, strict=False):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and dict(got.dtypes) == dict(docs.dtypes)
        found = {r.doc_id: r for r in got.collect()}
        assert set(found) == ids
        assert {tuple(r[c] for c in rest) for r in found.values()} == {(0.25, "x", 7.0, "s", "r", "w", "c", 9)}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert found[5].text == plain + "[SECRET]" and found[5].n_chars == len(found[5].text) and found[3].text is None
    coded = {r.doc_id: r.n_tokens for r in corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()}
    assert set(coded) == set(texts) and coded[3] == 0 and coded[1] > 0
