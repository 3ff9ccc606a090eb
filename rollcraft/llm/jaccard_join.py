"""Link texts whose sets of word shingles are at most a Jaccard distance of 1 - SIMILARITY apart.

Jaccard distance is a metric, so texts can be split into regions around pivots
and only texts near the border of two regions need a look from both sides.  Texts
that share no shingle are all exactly 1 apart, though, and no text works as a
pivot for them.  So the first pivots are single shingles: each of ORDERS random
orders of all shingles puts a text into the region of its first KEY_SIZE
shingles.  Two linked texts are apart in all of them with a chance of under
1 in 10^10 at the threshold, and less the closer they are.  Inside a region a
text is the pivot: all others are measured against it, which links a group of
copies without looking at its pairs.  The few texts of a region that aren't linked to
the pivot yet are compared with the others, but for pairs whose distances to the
pivot differ by more than the threshold (the triangle inequality).  Texts of a region with
many such texts are dealt anew by longer keys of other orders, which texts that are only
somewhat alike seldom share.  What the longest keys leave together is compared in slices.

Equal sets count as one text until the end, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import linked_components
from .storage import stored
from .words import NOT_SPACE, mixed, shingles_of, text_slices, words_of

SHINGLE_WORDS = 5
#: Links need 100 * common >= 80 * all.
PERCENT = 80
ORDERS = 48
KEY_SIZE = 4
#: Regions with up to so many texts outside the pivot's component are finished by comparing these with all others.
MOST_OUTSIDERS = 1000
#: Texts of larger regions get new ones: (shingles of a key, keys of a text), picked from the first shingles of FINER_ORDERS other orders.
#: Two linked texts are apart in all of them with a chance of under 1 in 10^11 at the threshold.
FINER_KEYS = ((8, 192), (12, 640))
FINER_ORDERS = 960
#: A sketch rules out far pairs before their texts are read.  Its first 64-bit word is the size of the set.
#: Then come bits drawn from the first shingles, of which 90 % agree at 80 % similarity.
DRAWN_WORDS = 4
LEAST_EQUAL_BITS = 180
#: Last are the parities of the numbers of shingles by hash.  Two sets differ in at least as many shingles as parities.
PARITY_WORDS = 16

DRAWN_BITS = 64 * DRAWN_WORDS
_DRAWS = max(ORDERS * KEY_SIZE, DRAWN_BITS)


def _random_orders(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 31, (2, n), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


_MULTIPLIERS = _random_orders(8, _DRAWS)
_FINER_MULTIPLIERS = _random_orders(9, FINER_ORDERS)


def first_shingles(shingles: np.ndarray, orders: np.ndarray = _MULTIPLIERS) -> np.ndarray:
    """The smallest shingle of a set in each of the random `orders`, as its place there."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(orders.shape[1], np.uint32(0xFFFFFFFF))
    for k in range(0, len(short), 2048):
        np.minimum(least, (((short[k : k + 2048, None] ^ orders[1]) * orders[0])).min(0), out=least)
    return least


def _region_keys(parts: np.ndarray) -> np.ndarray:
    """One number for each column of first shingles; equal columns at different places get different numbers."""
    keys = np.arange(parts.shape[1], dtype=np.uint64)
    for part in parts:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + part)
    return keys.view(np.int64)


def _sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, same, sketch, regions); `same` is equal for equal sets and null for texts without words."""
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_shingles long, same binary, sketch array<long>, regions array<long>").fields])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                owner, _, _, words = words_of(offsets, data, NOT_SPACE)
                bounds = np.searchsorted(owner, np.arange(len(offsets)))
                counts, same, sketch, regions = [], [], [], []
                for a, b in zip(bounds, bounds[1:], strict=False):
                    shingles = shingles_of(words[a:b], SHINGLE_WORDS)
                    counts.append(len(shingles))
                    if not len(shingles):
                        same.append(None), sketch.append(None), regions.append(None)
                        continue
                    least = first_shingles(shingles)
                    same.append(np.array([shingles.sum(), mixed(shingles + np.uint64(1)).sum()]).tobytes())
                    drawn = np.packbits(mixed(least[:DRAWN_BITS].astype(np.uint64)) & np.uint64(1) > 0).view(np.int64)
                    parities = np.packbits(np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).view(np.int64), minlength=64 * PARITY_WORDS) & 1 > 0).view(np.int64)
                    sketch.append(np.concatenate(([len(shingles)], drawn, parities)))
                    regions.append(_region_keys(least[: ORDERS * KEY_SIZE].reshape(ORDERS, KEY_SIZE).T))
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(counts, pa.int64()), pa.array(same, pa.binary()), pa.array(sketch, pa.list_(pa.int64())), pa.array(regions, pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(rows, schema)


def _finer_regions(nodes: DataFrame, texts: DataFrame, size: int, count: int) -> DataFrame:
    """(node, region) with `count` regions for each text, by keys of `size` first shingles."""
    picked = np.random.default_rng(size).integers(0, FINER_ORDERS, (size, count))

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for _, offsets, data in text_slices(batch):
                owner, _, _, words = words_of(offsets, data, NOT_SPACE)
                bounds = np.searchsorted(owner, np.arange(len(offsets)))
                found += (_region_keys(first_shingles(shingles_of(words[a:b], SHINGLE_WORDS), _FINER_MULTIPLIERS)[picked]) for a, b in zip(bounds, bounds[1:], strict=False))
            yield pa.array(found, pa.list_(pa.int64()))

    found = stored(texts.join(nodes, "node", "left_semi").select("node", keys("text").alias("regions")), "jaccard-finer")
    return found.select("node", F.explode("regions").alias("region")).distinct()


def _measured(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, common, all): the exact sizes of the intersection and union of the shingles of both texts."""

    @F.arrow_udf("common long, all long")
    def sizes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, offsets, data in text_slices(texts):
                owner, _, _, words = words_of(offsets, data, NOT_SPACE)
                bounds = np.searchsorted(owner, np.arange(len(offsets)))
                yield from (shingles_of(words[a:b], SHINGLE_WORDS) for a, b in zip(bounds, bounds[1:], strict=False))

        for left, right in batches:
            common, every = [], []
            for x, y in zip(sets(left), sets(right), strict=True):
                both = np.concatenate((x, y))
                both.sort()
                common.append(int((both[1:] == both[:-1]).sum()))
                every.append(len(both) - common[-1])
            yield pa.StructArray.from_arrays([pa.array(common, pa.int64()), pa.array(every, pa.int64())], ["common", "all"])

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", sizes("text_a", "text_b").alias("s")).select("a", "b", "s.common", "s.all")


def _near(a: str, b: str) -> Column:
    """Whether a link is possible by two sketches; the parities never rule out a linked pair, the drawn bits 1 in 10^16."""
    differ = [F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(1, 1 + DRAWN_WORDS + PARITY_WORDS)]
    sizes = F.col(a)[0] + F.col(b)[0]
    return (sum(differ[:DRAWN_WORDS], F.lit(0)) <= DRAWN_BITS - LEAST_EQUAL_BITS) & ((100 + PERCENT) * sum(differ[DRAWN_WORDS:], F.lit(0)) <= (100 - PERCENT) * sizes)


def _crowded(regions: DataFrame) -> DataFrame:
    """(region, node, n, low, high) of regions with several nodes; the smallest and largest node are the pivots."""
    found = regions.groupBy("region").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    return stored(regions.join(found, "region"), "jaccard-regions")


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, common, all) for the pairs that can be linked at all, measured on the whole texts."""
    near = pairs.distinct().join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a").join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    near = stored(near.filter(_near("sketch_a", "sketch_b")).select("a", "b"), "jaccard-pairs")
    return stored(_measured(near, texts), "jaccard-measured")


def near_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs`, whose ids are whole numbers.

    The set of a text are its distinct runs of SHINGLE_WORDS words, or all its words if it has
    fewer.  `component_id` is the smallest id that links lead to.  A null or empty
    text has no shingles and no links.  Repeated rows each get a row.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(_sets(docs), "jaccard-sets")
    nodes = sets.filter("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    members = stored(sets.join(nodes, ["same", "doc_id"], "left_semi").select(F.col("doc_id").alias("node"), "sketch", "regions"), "jaccard-nodes")
    texts = docs.withColumnRenamed("doc_id", "node")
    regions = _crowded(members.select("node", F.explode("regions").alias("region")))
    links = None
    finer_keys = iter(FINER_KEYS)
    while not regions.isEmpty():
        finer = next(finer_keys, None)
        pivots = F.explode(F.array("low", "high")).alias("b")
        measured = _links(regions.select(F.col("node").alias("a"), pivots).filter("a != b"), members, texts)
        links = _with_linked(links, measured)
        # Regions that are one component by now are done.  In the others, `home` is the component of the pivot `low`.
        placed = regions.join(linked_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        homes = placed.groupBy("region").agg(F.min("component").alias("c"), F.max("component").alias("d"), F.min(F.when(F.col("node") == F.col("low"), F.col("component"))).alias("home"))
        left = stored(placed.join(homes.filter("c < d").select("region", "home"), "region"), "jaccard-left")
        outside = left.filter("component != home").groupBy("region").agg(F.count("*").alias("outsiders"))
        few = F.col("outsiders") <= MOST_OUTSIDERS if finer else F.lit(True)
        # Distances to `low`; without one the two are too far apart for a link, but no bound is known.
        distance = measured.select(F.col("a").alias("node"), F.col("b").alias("low"), (1 - F.col("common") / F.col("all")).alias("distance"))
        slices = F.ceil(F.col("outsiders") / MOST_OUTSIDERS).cast("int").alias("slices")
        small = left.join(outside.filter(few).select("region", slices), "region").filter("node != low AND node != high").join(distance, ["node", "low"], "left").join(members.select("node", "sketch"), "node")
        columns = ["node", "component", "distance", "sketch"]
        outsiders = small.filter("component != home").select("region", F.pmod(F.hash("node"), "slices").alias("slice"), *[F.col(c).alias(f"{c}_a") for c in columns])
        others = small.select("region", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), *[F.col(c).alias(f"{c}_b") for c in columns])
        window = F.coalesce(F.abs(F.col("distance_a") - F.col("distance_b")) <= 1 - PERCENT / 100 + 1e-9, F.lit(True))
        direct = outsiders.join(others, ["region", "slice"]).filter((F.col("component_a") != F.col("component_b")) & window & _near("sketch_a", "sketch_b"))
        links = _with_linked(links, _links(direct.select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")), members, texts))
        if not finer:
            break
        large = stored(left.join(outside.filter(~few), "region").select("node").distinct(), "jaccard-large")
        if large.isEmpty():
            break
        regions = _crowded(_finer_regions(large, texts, *finer))
    result = sets.select("doc_id", "n_shingles", "same").join(nodes.withColumnRenamed("doc_id", "node"), "same", "left")
    if links is None:
        return result.select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id"))
    return result.join(linked_components(links), "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))


def _with_linked(links: DataFrame | None, measured: DataFrame) -> DataFrame:
    more = measured.filter(100 * F.col("common") >= PERCENT * F.col("all")).select("a", "b")
    return more if links is None else links.unionByName(more)


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the texts that are linked to one with a smaller id; texts without words stay."""
    found = near_components(docs, doc_id, text).filter("component_id < doc_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(found, doc_id, "left_anti")
