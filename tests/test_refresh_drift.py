"""Refreshing a written roll file by file, and drift between years, on small tables made for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rollcraft.plans import drift
from rollcraft.sources.tables import with_given_order

from .conftest import rows

COLUMNS = "apn_normalized string, land long, note string, pos long"


def _roll(spark, records):
    return with_given_order(spark.createDataFrame([(*r, k) for k, r in enumerate(records)], COLUMNS), "pos")


def _names(files):
    return {f.rsplit("/", 1)[-1] for f in files}


def test_drift_of_shifted_and_unchanged_columns(spark, tmp_path):
    pick = random.Random(6)
    amounts = {2024: [pick.randint(0, 10**6) for _ in range(3000)], 2025: [pick.randint(0, 10**6) for _ in range(2000)]}
    amounts[2026] = [x * 13 // 10 for x in amounts[2025]]
    records = [(year, x, 7000 if k % (3 if year == 2026 else 2) else 0, x if year == 2024 else None) for year, values in amounts.items() for k, x in enumerate(values)] + [(None, 1, 1, 1)]
    rolls = spark.createDataFrame(records, "roll_year long, land_value long, homeowner_exemption long, fixture_value long")
    rolls = rolls.withColumns({c: F.lit(None).cast("long") for c in drift.VALUE_COLUMNS if c not in rolls.columns})
    path = str(tmp_path / "summaries")
    for years in ([2024, 2025], [2026], [2026]):
        drift.write_summaries(drift.summarize_years(rolls.filter(F.col("roll_year").isin(years))), path)
    got = {(r.roll_year, r.column_name): r for r in drift.drift_report(spark, path).collect()}
    assert len(got) == 2 * len(drift.VALUE_COLUMNS)

    def gap(a, b):
        return max(abs(sum(x <= y for x in a) / len(a) - sum(x <= y for x in b) / len(b)) for y in [*a[::5], *b[::5]])

    assert abs(got[2026, "land_value"].drift - gap(amounts[2025], amounts[2026])) < 0.02 and got[2026, "land_value"].shifted
    assert got[2025, "land_value"].drift < 0.06 and not got[2025, "land_value"].shifted
    assert abs(got[2026, "homeowner_exemption"].drift - 1 / 6) < 0.02
    fixture = got[2025, "fixture_value"]
    assert (fixture.null_share, fixture.previous_null_share, fixture.drift, fixture.shifted) == (1.0, 0.0, None, None)
