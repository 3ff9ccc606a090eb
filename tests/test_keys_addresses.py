"""Parcel keys, rate-area keys and standard addresses."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rollcraft.functions.keys import SECURED_APN_WIDTHS, digits_key, match_key, parcel_id


def test_parcel_id_pads_never_truncates(spark):
    df = spark.createDataFrame([("1", "11", "1", "0"), ("1", None, "1", "0"), ("12", "3", "12345", "7")], "a string, b string, c string, d string")
    apn = parcel_id([F.col(x) for x in "abcd"], SECURED_APN_WIDTHS)
    got = [tuple(r) for r in df.select(apn, match_key(apn)).collect()]
    assert got == [("001-0011-001-0000", "00100110010000"), (None, None), ("012-0003-12345-0007", "0120003123450007")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789", min_size=1, max_size=6), min_size=4, max_size=4))
def test_parcel_id_matches_zfill(spark, parts):
    df = spark.createDataFrame([tuple(parts)], "a string, b string, c string, d string")
    got = df.select(parcel_id([F.col(x) for x in "abcd"], SECURED_APN_WIDTHS)).first()[0]
    assert got == "-".join(p.zfill(w) for p, w in zip(parts, SECURED_APN_WIDTHS))


def test_match_and_digit_keys(spark):
    df = spark.createDataFrame([("001-0011-001-0000",), ("  ",), ("54-319",), ("ab c",)], "v string")
    got = [tuple(r) for r in df.select(match_key("v"), digits_key("v")).collect()]
    assert got == [("00100110010000", "00100110010000"), (None, None), ("54319", "54319"), ("ABC", None)]
