"""Distributed operators against brute-force versions on small, skewed inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from rollcraft.operators.graph import connected_components
from rollcraft.plans import sales as sale_jobs
from rollcraft.plans.sacramento import priced_transfers

from .fixtures import transfers


def _skewed(n=600, seed=3):
    rnd = random.Random(seed)
    # One group holds most rows, one key is null, values repeat.
    return [(("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None, "c"])), float(rnd.randint(0, 40))) for _ in range(n)]


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    members = [(f"n{rnd.randint(0, 80):03d}", f"g{rnd.randint(0, 60)}") for _ in range(150)] + [(f"n{i:03d}", "giant") for i in range(0, 30, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(members, "node string, grp string"), "node", "grp").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for n, g in members:
        by_group.setdefault(g, []).append(n)
    for ns in by_group.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n, _ in members:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ns) for ns in comps.values() for n in ns}
    assert got == want


def test_as_of_sale_matches_brute_force(spark):
    recs = []
    for d in range(1, 28, 3):
        recs.append({"PARCEL_NUMBER": "A", "EVENT_DT": f"2501{d:02d}", "STAMP_CONV": str(100 + d), "TAX_CODE": "FULL",
                     "MULTI_PARCEL": "2" if d % 2 else "0", "EVENT_PG": "1"})
    recs.append({"PARCEL_NUMBER": "A", "EVENT_DT": "250110", "STAMP_CONV": "5000", "TAX_CODE": "FULL"})
    priced = priced_transfers(transfers(spark, recs), cutoff=None)
    reqs = [("A", dt.date(2025, 1, d)) for d in range(1, 31)] + [("Z", dt.date(2025, 1, 5))]
    got = {(r.apn_normalized, r.as_of_date): (r.last_sale_date, r.last_sale_price)
           for r in sale_jobs.sale_as_of_date(priced, spark.createDataFrame(reqs, "apn_normalized string, as_of_date date")).collect()}
    rows = [r for r in priced.collect()]
    want = {}
    for apn, t in reqs:
        cand = [r for r in rows if r.apn_normalized == apn and r.last_sale_date < t]
        if cand:
            best = min(cand, key=lambda r: (r.is_group_sale, -r.last_sale_date.toordinal(), -r.last_sale_price, r._src_row))
            want[(apn, t)] = (best.last_sale_date, best.last_sale_price)
    assert got == want


def test_consecutive_sales_with_hot_parcel(spark):
    recs = [{"PARCEL_NUMBER": "H", "EVENT_DT": f"25{m:02d}01", "STAMP_CONV": str(1000 * m), "TAX_CODE": "FULL"} for m in range(1, 13)] * 3
    recs += [{"PARCEL_NUMBER": "Q", "EVENT_DT": "250101", "STAMP_CONV": "100", "TAX_CODE": "FULL"},
             {"PARCEL_NUMBER": "Q", "EVENT_DT": "250101", "STAMP_CONV": "200", "TAX_CODE": "FULL"},
             {"PARCEL_NUMBER": "Q", "EVENT_DT": "260301", "STAMP_CONV": "300", "TAX_CODE": "FULL"}]
    out = sale_jobs.quick_resales(priced_transfers(transfers(spark, recs), cutoff=None)).collect()
    hot = sorted((r.first_date, r.second_date, r.price_change) for r in out if r.apn_normalized == "H")
    assert len(hot) == 11 and all(p == 1000 for *_, p in hot)
    assert [r for r in out if r.apn_normalized == "Q"] == []
