"""Fingerprints of texts that can be summed: one vector per passage, added up lane by lane.

A passage is a piece of text that ends at a line break or a full stop.  Its
vector has a 0 or 1 in each of LANES lanes, drawn from a hash of the passage.  The
fingerprint of a text is the sum of its passages' vectors, each lane modulo
2**31, and the number of passages.  So the order of passages doesn't matter, and a
passage is added to or taken from a fingerprint without the rest of the text.
Two texts that differ in one passage agree in all lanes with a chance of 2**-64.
As the sums keep the overlap of two multisets, two fingerprints also tell how
alike their texts are.

Only built-in column functions: two lanes are summed in each 64-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANE_BITS = 31
#: Sums of two lanes each.
PACKED = 32
LANES = 2 * PACKED
LANE_MASK = (1 << LANE_BITS) - 1


def passages(text: Column) -> Column:
    """The passages of a text in order; pieces without any character are empty strings."""
    return F.split(F.coalesce(text, F.lit("")), r"[.\n]\s*")


def lane_sums(passage: Column) -> Column:
    """Aggregate: the struct of sums over the rows' passages; null and empty passages add nothing."""
    known = F.coalesce(passage, F.lit("")) != ""
    draws = [F.xxhash64(passage, F.lit(k)) for k in range(1 + (PACKED - 1) // LANE_BITS)]
    # Bits k and k + 31 of a hash are the draws of the k-th pair of lanes.
    pair = [F.shiftrightunsigned(draws[k // LANE_BITS], k % LANE_BITS).bitwiseAND(1 | 1 << LANE_BITS) for k in range(PACKED)]
    return F.struct(*[F.sum(F.when(known, v).otherwise(0)).alias(f"s{k}") for k, v in enumerate(pair)], F.sum(known.cast("long")).alias("n"))


def _lane(sums: str, k: int, upper: int) -> Column:
    return F.shiftrightunsigned(F.col(f"{sums}.s{k}"), LANE_BITS * upper).bitwiseAND(LANE_MASK)


def combined(a: str, b: str, sign: int = 1) -> Column:
    """The struct of sums `a` with `b` added or, with `sign` -1, taken away, each lane modulo 2**31."""
    fields = []
    for k in range(PACKED):
        low, high = ((_lane(a, k, u) + sign * _lane(b, k, u)).bitwiseAND(LANE_MASK) for u in (0, 1))
        fields.append(low.bitwiseOR(F.shiftleft(high, LANE_BITS)).alias(f"s{k}"))
    return F.struct(*fields, (F.col(f"{a}.n") + sign * F.col(f"{b}.n")).alias("n"))


def fingerprint(sums: str) -> Column:
    """A struct of sums as text: 16 hexadecimal digits for each two lanes, then the number of passages."""
    return F.concat(*[F.lower(F.lpad(F.hex(f"{sums}.s{k}"), 16, "0")) for k in range(PACKED)], F.lit("-"), F.col(f"{sums}.n").cast("string"))


def signed_lanes(sums: str) -> Column:
    """The lanes with draws counted as -1 and 1, so that different passages cancel out on average."""
    return F.array(*[(2 * _lane(sums, k, u) - F.col(f"{sums}.n")).cast("double") for k in range(PACKED) for u in (0, 1)])


def likeness(a: str, b: str) -> Column:
    """0 to 1 for two columns of `signed_lanes`: the estimated share of passages in common, 1 for equal ones."""
    zero = F.lit(0.0)
    both = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), zero, lambda s, x: s + x)
    larger = F.greatest(*[F.aggregate(c, zero, lambda s, x: s + x * x) for c in (a, b)], F.lit(1.0))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(zero, F.least(both / larger, F.lit(1.0))))


def _block(value: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted `bounds` lie below a value, found in log(n) steps; 0 for null."""
    if not bounds:
        return F.lit(first)
    k = len(bounds) // 2
    return F.when(value > bounds[k], _block(value, bounds[k + 1 :], first + k + 1)).otherwise(_block(value, bounds[:k], first))


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(block, place, doc_id, text, next_text): each row with the text of the next one by descending id.

    The first row follows the last.  Rows are sorted within blocks of ids, which
    quantiles bound; each block also gets the first row of the block that follows.
    Block and place name a row.  Of rows with one id any may come first.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0] or []
    block = _block(F.col("doc_id"), sorted(set(bounds)))
    firsts = {r.block: r.first for r in docs.groupBy(block.alias("block")).agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(firsts, reverse=True)
    # The block whose last row is followed by the first row of each block.
    before = {firsts[b]: order[k - 1] for k, b in enumerate(order) if firsts[b] is not None}
    place = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")] if before else F.lit(None)
    guests = docs.filter(F.col("doc_id").isin(list(before))).dropDuplicates(["doc_id"]).select("*", place.cast("int").alias("block"), F.lit(True).alias("guest"))
    rows = docs.select("*", block.alias("block"), F.lit(False).alias("guest")).unionByName(guests)
    by = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"))
    return rows.select("block", F.row_number().over(by).alias("place"), "doc_id", "text", F.lead("text").over(by).alias("next_text"), "guest").filter("NOT guest").drop("guest")


def edit_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, the same text after an edit, and the next text, and compare them.

    The edit replaces the last floor(n/2) characters of a text of n by as many from
    the start of the next text (`with_next`), or by all of a shorter one.  Null counts as empty.  One row per
    row of `docs`: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness of the fingerprint to the other two.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = (
        with_next(docs, doc_id, text)
        .select("block", "place", "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("next_text", F.lit("")).alias("next_text"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    )
    key = ["block", "place", "doc_id", "n_chars", "edited_sha256"]
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("text")) for k, c in enumerate(("text", "edited", "next_text"))])
    sums = (
        texts.select("block", "place", "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), F.explode(kinds).alias("t"))
        .select(*key, F.col("t.kind").alias("kind"), F.explode(passages(F.col("t.text"))).alias("passage"))
        .groupBy(*key, "kind").agg(lane_sums(F.col("passage")).alias("sums"))
    )
    names = ("own", "edited", "next")
    wide = sums.groupBy(*key).agg(*[F.first(F.when(F.col("kind") == k, F.col("sums")), ignorenulls=True).alias(n) for k, n in enumerate(names)])
    lanes = wide.select("*", *[signed_lanes(n).alias(f"{n}_lanes") for n in names])
    return lanes.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
        likeness("own_lanes", "edited_lanes").alias("near_edited"), likeness("own_lanes", "next_lanes").alias("near_next"))
