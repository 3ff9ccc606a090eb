"""Cut an ordered run of groups into shards so that the largest shard is as small as it can be.

Groups are atomic: the rows of one text stay together.  They are ordered by a
64-bit hash of the text.  The smallest feasible capacity is found by binary
search; a capacity is feasible if filling shards greedily in this order needs no
more shards than asked for.  The driver never sees the groups: it works on sums
over ranges of the hash and asks for finer sums only of the ranges in which a cut
can fall, until these ranges are single groups and the answer is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Each look at the groups splits a range into 2**STEP_BITS.
STEP_BITS = 12
KEY_BITS = 62
SLOT_ROWS = 200_000


@dataclass
class Ranges:
    """Ranges of the group key in order: first key, width in bits, size and number of groups."""

    start: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    groups: np.ndarray


def _ranges(groups: DataFrame, within: list[tuple[int, int]], bits: int) -> Ranges:
    """Sums over the parts of 2**bits keys of the ranges `within`."""
    part = F.shiftright("group", bits)
    inside = F.lit(False)
    for first, last in within:
        inside = inside | F.col("group").between(first, last)
    rows = groups.filter(inside).groupBy(part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas().sort_values("part")
    return Ranges(rows["part"].to_numpy(np.int64) << bits, np.full(len(rows), bits), rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))


def _fill(ends: np.ndarray, capacity: int, shards: int, whole: np.ndarray | None = None) -> list[int]:
    """Sums before each cut when every shard takes all it can; with `whole`, cuts fall only between ranges."""
    cuts, at = [], 0
    for _ in range(shards):
        limit = at + capacity
        k = int(np.searchsorted(ends, limit, "right"))
        below = int(ends[k - 1]) if k else 0
        # A range of one group can't be cut; a range of several may have a group that ends at the limit.
        at = max(at, below if k == len(ends) or whole is None or whole[k] else limit)
        cuts.append(at)
    return cuts


def _smallest(ends: np.ndarray, shards: int, low: int, whole: np.ndarray | None = None) -> int:
    high = int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards, whole)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First group key of the second shard, the third and so on, for rows of (group, size) with one row per group."""
    found = _ranges(groups, [(0, (1 << KEY_BITS) - 1)], KEY_BITS - STEP_BITS)
    if not len(found.size):
        return []
    while True:
        ends, whole = np.cumsum(found.size), found.groups == 1
        # Cuts inside ranges at best and at ranges' bounds at worst enclose the smallest capacity.
        low = _smallest(ends, shards, 1, whole)
        high = _smallest(ends, shards, low)
        earliest, latest = _fill(ends, low, shards), _fill(ends, high, shards, whole)
        begins = ends - found.size
        open_ranges = np.zeros(len(ends), bool)
        for a, b in zip(earliest, latest, strict=True):
            open_ranges |= (begins < b) & (ends > a) & ~whole
        if not open_ranges.any():
            cuts = np.searchsorted(begins, _evened(ends, high, shards))
            return [int(found.start[k]) for k in cuts if k < len(ends)]
        bits = int(found.bits[open_ranges].max())
        chosen = open_ranges & (found.bits == bits)
        finer = max(0, bits - STEP_BITS)
        runs = _runs(found.start[chosen], bits)
        more = _ranges(groups, runs, finer)
        order = np.argsort(np.concatenate((found.start[~chosen], more.start)), kind="stable")
        found = Ranges(*(np.concatenate((getattr(found, k)[~chosen], getattr(more, k)))[order] for k in ("start", "bits", "size", "groups")))


def _evened(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Sums before each cut that come closest to equal shards and keep to the capacity.

    Greedy filling leaves what it can't use to the last shard; each cut may come
    earlier as long as the rest still fits.
    """
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        latest = int(np.searchsorted(ends, at + capacity, "right")) - 1
        target = at + (int(ends[-1]) - at) / left
        k = min(int(np.searchsorted(ends, target)), latest)
        if k and ends[k - 1] > at and target - ends[k - 1] < ends[k] - target:
            k -= 1
        while k < latest and _fill(ends[k + 1 :] - ends[k], capacity, left - 1)[-1] < ends[-1] - ends[k]:
            k += 1
        at = int(ends[k]) if latest >= 0 else at
        cuts.append(at)
    return cuts


def _runs(starts: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """First and last keys of neighbouring ranges taken together."""
    breaks = np.flatnonzero(np.diff(starts) != (1 << bits)) + 1
    return [(int(part[0]), int(part[-1]) + (1 << bits) - 1) for part in np.split(starts, breaks)]


def group_key(text: Column) -> Column:
    """Place of a text in the order of groups; null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS)


def into_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of `docs`.

    `size` is the bytes of the text plus 1, which stands for a separator; null has no bytes.
    Shards have 0 to `shards` - 1 as numbers and nearly equal sizes: the largest
    is the smallest that cuts of the ordered groups of equal texts allow.  A group
    larger than an equal share has a shard to itself, and with fewer groups than
    shards some stay empty.  `slot` numbers the rows of a shard from 0 without gaps.  Rows that
    repeat are kept; an empty table gives an empty result.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(plain) + 1).cast("long").alias("size"), F.crc32(plain.cast("binary")).alias("text_crc32"), group_key(F.col(text)).alias("group")), "shard-rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    # A group larger than an equal share of the rest has a shard to itself; there are fewer of them than shards.
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    alone = []
    for group, size in groups.orderBy(F.desc("size"), "group").limit(shards - 1).collect():
        if size * (shards - len(alone)) <= total:
            break
        alone.append(group)
        total -= size
    shard = F.lit(len(alone))
    for first in contiguous_cuts(groups.filter(~F.col("group").isin(alone)), shards - len(alone)):
        shard = shard + (F.col("group") >= first).cast("int")
    for k, group in enumerate(alone):
        shard = F.when(F.col("group") == group, k).otherwise(shard)
    placed = rows.withColumn("shard", shard)
    # Rows are numbered in blocks of about SLOT_ROWS; a block's first slot is the count of the blocks before it.
    blocks = max(1, rows.count() // SLOT_ROWS)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first_slot = placed.groupBy("shard", "block").count().withColumn("first_slot", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "group"))
    return placed.withColumn("number", number).join(first_slot, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot"))
