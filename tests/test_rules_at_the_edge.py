"""Cases at the edges of the rules: exact tolerances, missing ids, odd names, empty and uneven deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rollcraft.operators.graph import connected_components
from rollcraft.plans import analytics, links, quality, rates

from .conftest import rows


def test_long_chain_is_one_component(spark):
    """A thousand nodes, each sharing a group with the next only, in shuffled order."""
    name = F.format_string("%04d", (F.col("id") * 389) % 1000)
    chain = spark.range(1000).select(name.alias("node"), F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("group"))
    got = connected_components(chain.unionByName(spark.createDataFrame([("x", 5000)], "node string, group long")))
    assert rows(got.groupBy("component").count()) == [("0000", 1000), ("x", 1)]


def test_levies_off_by_exactly_the_tolerance(spark):
    cases = [(str(k), 1 + k / 10_000, [("A", 1 + (k + d) / 10_000)]) for k in range(2900, 2950) for d in (0, 1)]
    table = spark.createDataFrame(cases, "tax_rate_area string, total_tax_rate_pct double, levies array<struct<name: string, rate_pct: double>>")
    assert rates.reconcile_levies(table).filter("off").count() == 0
    further = table.withColumn("total_tax_rate_pct", F.col("total_tax_rate_pct") - 0.00011)
    assert rates.reconcile_levies(further).filter("off").count() == len(cases)


def test_group_sale_without_id_keeps_its_parcel(spark):
    priced = spark.createDataFrame([("a", True, "g"), ("b", True, "g"), ("c", True, None), ("d", False, None)],
                                   "apn_normalized string, is_group_sale boolean, sale_group_id string")
    assert rows(links.group_sale_parcel_clusters(priced)) == [("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 0)]


def test_owner_called_none_is_an_owner(spark):
    roll = spark.createDataFrame([("a", "None", 5, "1"), ("b", "none ", 7, "2"), ("c", None, 9, "2")],
                                 "apn_normalized string, owner_name string, total_assessed_value long, tax_rate_area string")
    roll = roll.select("*", F.lit("").alias("_src_file"), F.monotonically_increasing_id().alias("_src_row"))
    assert [r[1:] for r in rows(analytics.owner_portfolios(roll))] == [(2, 12, 2)]


def test_nothing_to_set_aside(spark, tmp_path):
    table = spark.createDataFrame([("001-0001-001-0000",)], "PARCEL_NUMBER string")
    assert quality.quarantine_unkeyed_rows({"transfer_list": table}, f"{tmp_path}/aside").count() == 0
