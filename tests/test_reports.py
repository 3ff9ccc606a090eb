"""Reports on the odd tables (nulls, repeats, repeated keys) against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rollcraft import jobs
from rollcraft.functions.cells import upper_key
from rollcraft.plans import analytics


@pytest.fixture(scope="module")
def roll(spark, odd):
    return jobs.secured(spark, odd).cache()


def test_enrichments_keep_row_count(spark, odd, roll):
    n = roll.count()
    assert jobs.enrich_last_sale(spark, odd).count() == n
    assert jobs.enrich_tax_rates(spark, odd).count() == n
    assert jobs.enrich_parcel_geometry(spark, odd).count() == n


def test_side_tables_one_row_per_key(spark, odd):
    for df in (jobs.clean_transfer_list(spark, odd), jobs.clean_characteristics(spark, odd)):
        assert df.count() == df.select("apn_normalized").distinct().count()
        assert df.filter(F.col("apn_normalized").isNull()).count() == 0


def test_distinct_owner_estimates_within_bounds(spark, roll):
    est = {r.tax_rate_area: r.owners_estimate for r in analytics.approx_distinct_owners_by_rate_area(roll).collect()}
    exact = {r.tax_rate_area: r.n for r in roll.filter(F.col("owner_name").isNotNull()).groupBy("tax_rate_area")
             .agg(F.count_distinct(analytics.owner_key()).alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, roll):
    got = analytics.approx_value_quantiles_by_approach(roll).collect()
    values = {}
    for r in roll.filter(F.col("total_assessed_value").isNotNull()).select("valuation_approach", "total_assessed_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        vs = sorted(values[r.valuation_approach])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_counts_and_reproducibility(spark, roll):
    a = analytics.stratified_audit_sample(roll, seed=7)
    b = analytics.stratified_audit_sample(roll, seed=7)
    assert sorted(r.apn_normalized for r in a.collect()) == sorted(r.apn_normalized for r in b.collect())
    sizes = {r.valuation_approach: r.n for r in roll.filter(F.col("apn_normalized").isNotNull()).groupBy("valuation_approach")
             .agg(F.count_distinct("apn_normalized").alias("n")).collect()}
    got = {r.valuation_approach: r.n for r in a.groupBy("valuation_approach").agg(F.count("*").alias("n")).collect()}
    assert got == {k: max(1, math.ceil(0.01 * n)) for k, n in sizes.items()}
    assert a.select("apn_normalized").distinct().count() == a.count()


def test_frequent_grantees_bounds(spark, odd):
    priced = jobs.priced(spark, odd)
    got = {r.grantee_key: r.transfers_estimate for r in analytics.frequent_grantees(priced).collect()}
    keys = priced.select(upper_key(F.col("_grantee_raw")).alias("k")).filter(F.col("k").isNotNull())
    total = keys.count()
    exact = {r.k: r.n for r in keys.groupBy("k").agg(F.count("*").alias("n")).collect()}
    margin = 0.001 * total
    assert len(got) == min(20, len(exact))
    for k, e in got.items():
        assert abs(e - exact[k]) <= margin
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert {k for k, n in exact.items() if n > twentieth + margin} <= set(got)
