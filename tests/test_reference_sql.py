"""Jobs against independently written DuckDB statements over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from rollcraft import jobs
from rollcraft.plans.reference_sql import REFERENCE_SQL

TABLES = ("secured_roll", "unsecured_roll", "transfer_list", "characteristics_roll", "parcel_shapes", "asmt_master", "certified_values", "rate_areas", "code_lists", "prop_chars")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    con = duckdb.connect()
    folder = os.path.join(data_dir, request.param)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con, folder
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    got = getattr(jobs, name)(spark, folder)
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    have = [tuple(r) for r in got.collect()]
    assert len(have) == len(want)
    assert _canon(have) == _canon(want)
