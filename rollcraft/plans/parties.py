"""Tell whether two names stand for the same party: people, couples and companies, however they are written.

Each pair of names is compared in a few ways, with a small number of outcomes each.  How often an
outcome occurs among pairs of the same party and among others is learned by expectation
maximisation: no pair has to be labelled.  Only counts of outcomes reach Spark's driver,
and there are 36 at most, the combinations of LEVELS, however many pairs there are.
"""

from __future__ import annotations

from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import WHITESPACE_CLASS
from ..session import materialize

#: A word in more than this share of all names, such as TRUST, tells no parties apart.  There can be only a few such words.
COMMON_SHARE = 0.02
#: Words of so many letters may differ by one letter, and those of twice as many by two.
LEAST_LETTERS = 4
#: Outcomes of each comparison, from unlike to alike.
LEVELS = {"covered": 4, "full_words": 3, "longest": 3}
ROUNDS = 100
HELD_OUT = 5


def held_out(key: str = "apn_normalized") -> Column:
    """About a fifth of the keys, which nothing is learned from."""
    return F.crc32(F.col(key).cast("binary")) % HELD_OUT == 0


def name_words(name: str) -> Column:
    """Distinct words of a name in upper case; signs such as & only separate."""
    return F.array_distinct(F.filter(F.split(F.upper(F.regexp_replace(name, rf"[^\p{{L}}\p{{N}}']+|[{WHITESPACE_CLASS}]+", " ")), " "), lambda w: w != ""))


def _alike(a: Column, b: Column) -> Column:
    shorter = F.least(F.length(a), F.length(b))
    return (a == b) | ((shorter >= LEAST_LETTERS) & (F.levenshtein(a, b) <= F.when(shorter >= 2 * LEAST_LETTERS, 2).otherwise(1)))


def _compared(pairs: DataFrame, common: list[str]) -> DataFrame:
    """`pairs` with a column for each comparison of their words `a` and `b`."""
    rare = [F.filter(c, lambda w: ~w.isin(common)) if common else F.col(c) for c in ("a", "b")]
    told = (F.size(rare[0]) > 0) & (F.size(rare[1]) > 0)
    words = pairs.withColumns({c: F.when(told, r).otherwise(F.col(c)) for c, r in zip(("a", "b"), rare, strict=True)})
    swap = F.size("a") > F.size("b")
    words = words.withColumns({"few": F.when(swap, F.col("b")).otherwise(F.col("a")), "many": F.when(swap, F.col("a")).otherwise(F.col("b"))})

    def initial(w: Column, v: Column) -> Column:
        return (F.least(F.length(w), F.length(v)) == 1) & (F.substring(w, 1, 1) == F.substring(v, 1, 1))

    def longest_found(one: str, other: str) -> Column:
        longest = F.array_max(F.transform(one, lambda w: F.struct(F.length(w), w.alias("w"))))["w"]
        return F.coalesce(F.exists(other, lambda v: _alike(longest, v)), F.lit(False)).cast("int")

    full = F.size(F.filter("few", lambda w: (F.length(w) > 1) & F.exists("many", lambda v: _alike(w, v))))
    covered = F.size(F.filter("few", lambda w: F.exists("many", lambda v: _alike(w, v) | initial(w, v)))) / F.greatest(F.size("few"), F.lit(1))
    return words.withColumns({
        "covered": F.when(covered == 0, 0).when(covered <= 0.5, 1).when(covered < 1, 2).otherwise(3),
        "full_words": F.least(full, F.lit(2)),
        "longest": longest_found("a", "b") + longest_found("b", "a"),
    }).drop("few", "many")


def learned_probabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The chance of being one party for each combination of outcomes, learned from how often each occurs."""
    sizes = list(LEVELS.values())
    total = sum(counts.values())
    # Relatives share a long surname, so a pair starts as one party only if all words of the shorter name are found.
    weights = {o: 0.9 if o[0] == sizes[0] - 1 else 0.1 for o in counts}

    def normal(rows: list[list[float]]) -> list[list[float]]:
        return [[w / sum(row) for w in row] for row in rows]

    for _ in range(ROUNDS):
        # One made-up pair on each side leans its way, so that outcomes that never occur have a chance too.
        same, other = normal([[2.0**k for k in range(n)] for n in sizes]), normal([[2.0**-k for k in range(n)] for n in sizes])
        for outcome, n in counts.items():
            for k, level in enumerate(outcome):
                same[k][level] += n * weights[outcome]
                other[k][level] += n * (1 - weights[outcome])
        share = (sum(n * weights[o] for o, n in counts.items()) + 1) / (total + 2)
        same, other = normal(same), normal(other)
        chances = {}
        for outcome in product(*map(range, sizes)):
            yes = share * prod(p[k] for p, k in zip(same, outcome, strict=True))
            no = (1 - share) * prod(p[k] for p, k in zip(other, outcome, strict=True))
            chances[outcome] = yes / (yes + no)
        weights = {o: chances[o] for o in counts}
    return chances


def match_parties(pairs: DataFrame, one: str, other: str, key: str = "apn_normalized") -> DataFrame:
    """`pairs` with `probability` that the names in `one` and `other` are one party, and `same_party` if it is 0.5 or more.

    Case, white space and the order of words make no difference.  A null name or one without letters and
    digits is nobody's: its probability is 0.  Nothing is learned from the pairs that `held_out` names.
    """
    words = materialize(pairs.select(F.struct("*").alias("pair"), held_out(key).alias("held_out"), name_words(one).alias("a"), name_words(other).alias("b")))
    known = words.filter(~F.coalesce("held_out", F.lit(False)))
    names = known.select(F.explode(F.array("a", "b")).alias("words")).filter(F.size("words") > 0)
    most = COMMON_SHARE * names.count()
    common = [r.word for r in names.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") > most).collect()] if most >= 1 else []
    named = (F.size("a") > 0) & (F.size("b") > 0)
    compared = materialize(_compared(words, common))
    counts = compared.filter(named & ~F.coalesce("held_out", F.lit(False))).groupBy(*LEVELS).count().collect()
    learned = learned_probabilities({tuple(r[c] for c in LEVELS): r["count"] for r in counts})
    table = F.create_map(*[F.lit(v) for outcome, p in learned.items() for v in (" ".join(map(str, outcome)), p)])
    probability = F.when(named, table[F.concat_ws(" ", *[F.col(c).cast("string") for c in LEVELS])]).otherwise(0.0)
    return compared.select("pair.*", probability.alias("probability")).withColumn("same_party", F.col("probability") >= 0.5)


def plain_equality(one: str, other: str) -> Column:
    """Whether two names are the same but for case and white space."""
    return F.upper(F.regexp_replace(one, f"[{WHITESPACE_CLASS}]+", "")) == F.upper(F.regexp_replace(other, f"[{WHITESPACE_CLASS}]+", ""))


def holdout_accuracy(matched: DataFrame, one: str, other: str, truth: str, key: str = "apn_normalized") -> DataFrame:
    """(holdout_pairs, accuracy, plain_accuracy): how often `same_party` and plain equality agree with `truth` on held-out pairs."""
    right = [F.avg(F.coalesce(said == F.col(truth), F.lit(False)).cast("double")) for said in (F.col("same_party"), plain_equality(one, other))]
    return matched.filter(held_out(key)).agg(F.count("*").alias("holdout_pairs"), right[0].alias("accuracy"), right[1].alias("plain_accuracy"))
