"""Roll history, yearly changes, reassessments and value reviews on small rolls made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcraft.plans import  sales
from rollcraft.plans.sacramento import SECURED_COLUMNS
from rollcraft.sources.tables import with_given_order

from .conftest import rows


def _raw(spark, parcels, year_column=False):
    """Raw roll rows from (year, PCL, rate area, LAND, land-use code, recording date)."""
    names = ["n", "ROLL_YEAR", "PCL", "TAX_RATE_AREA", "LAND", "LAND_USE_CODE", "RECORDING_DATE"]
    df = spark.createDataFrame([(n, *p) for n, p in enumerate(parcels)], ", ".join(f"{c} {'int' if c == 'n' else 'string'}" for c in names))
    fixed = {"MAPB": "1", "PG": "1", "PSUB": "0"}
    cells = [F.col(c) if c in names else F.lit(fixed.get(c)).cast("string").alias(c) for c in SECURED_COLUMNS]
    return with_given_order(df.select("n", *(["ROLL_YEAR"] if year_column else []), *cells), "n")


def _rates(spark, areas):
    df = spark.createDataFrame([(n, "Sacramento", year, tra, rate, "N", f"*ALL={rate}") for n, (year, tra, rate) in enumerate(areas)],
                               "n int, county string, fiscal_year string, tra string, total_rate_pct string, is_unitary string, components string")
    return with_given_order(df, "n")


def test_pending_reassessments(spark):
    priced = with_given_order(spark.createDataFrame(
        [(0, "a", dt.date(2026, 1, 14), 10, False), (1, "a", dt.date(2026, 1, 15), 500, False), (2, "a", dt.date(2026, 3, 1), 900, True),
         (3, "b", dt.date(2026, 2, 1), 300, True), (4, "gone", dt.date(2026, 2, 1), 300, False)],
        "n int, apn_normalized string, last_sale_date date, last_sale_price long, is_group_sale boolean"), "n").withColumns(
        {c: F.lit(None).cast("string") for c in ("last_sale_grantor", "last_sale_grantee", "sale_group_id")})
    roll = with_given_order(spark.createDataFrame([(0, "a", 300, 2.0), (1, "a", 1, 2.0), (2, "b", 100, 2.0)],
                                                  "n int, apn_normalized string, total_assessed_value long, total_tax_rate_pct double"), "n")
    assert rows(sales.pending_reassessments(priced, roll, dt.date(2026, 1, 15))) == [
        ("a", dt.date(2026, 1, 15), 500, False, 300, 200, 4.0), ("b", dt.date(2026, 2, 1), 300, True, 100, None, None)]
