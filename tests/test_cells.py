"""Cell typing rules, against Python's own string functions where they agree."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcraft.functions import cells as c


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_strips_any_whitespace_and_null_words(spark):
    got = _one(spark, c.text, ["03169", "  x\t", "", "   ", "\xa0y　", "NA", "n/a", "None", "<NA>", "#N/A", "-", None, "a  b"])
    assert got == ["03169", "x", None, None, "y", None, None, None, None, None, "-", None, "a  b"]


def test_blank_adds_lower_case_words(spark):
    assert _one(spark, c.blank, ["nat", "NaT", "NONE", "<na>", "ok"]) == [None, None, None, None, "ok"]


def test_integer_rule(spark):
    got = _one(spark, c.integer, ["", "1,234", "462.0", "abc", "0", "2.5", "3.5", "-7", "12O5", "(500)", " 1,234,500 ", "+4", None])
    assert got == [None, 1234, 462, None, 0, 2, 4, -7, None, None, 1234500, 4, None]


def test_integer_is_idempotent(spark):
    df = spark.createDataFrame([("1,234.5",), ("2.5",)], "v string")
    once = df.select(c.integer("v").alias("v"))
    twice = once.select(c.integer(F.col("v").cast("string")).alias("v"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


def test_real_rule(spark):
    assert _one(spark, c.real, ["2.5", "0.14", "1,000.5", "1d", "NaN", "inf", ".5", "x"]) == [2.5, 0.14, 1000.5, None, None, None, 0.5, None]


def test_date_formats(spark):
    got = _one(spark, c.date_value, ["2014-05-15", "2014-05-15 00:00:00", "20140515", "5/15/2014", "2014-02-30", "junk", None])
    d = dt.date(2014, 5, 15)
    assert got == [d, d, d, d, None, None, None]


def test_yymmdd_century_and_padding(spark):
    got = _one(spark, c.yymmdd_date, ["251101", "80510", "990101", "680101", "abc"])
    assert got == [dt.date(2025, 11, 1), dt.date(2008, 5, 10), dt.date(1999, 1, 1), dt.date(2068, 1, 1), None]


def test_title_case_matches_python(spark):
    vals = ["JIBBOOM ST", "cross roads inn", "o'brien-smith 42nd", "PEÑA  luis", "mcdonald's 1/2"]
    assert _one(spark, c.title_case, vals) == [v.strip().title() for v in vals]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ é'-12 \t", max_size=12), min_size=1, max_size=8))
def test_title_and_strip_agree_with_python(spark, values):
    got = _one(spark, c.title_case, values)
    want = []
    for v in values:
        s = v.strip()
        want.append(None if s == "" or s in c.NULL_WORDS else s.title())
    assert got == want


def test_plain_numbers(spark):
    given = ["221.0", "20.00", "12A", "1.5", None, "007", "007.0", "000", "0.0", "100", "+5", "-05", "7 1/2", ""]
    assert _one(spark, c.plain_number_of, given) == ["221", "20", "12A", "1.5", None, "7", "7", "0", "0", "100", "5", "-5", "7 1/2", ""]


def test_sum_present(spark):
    df = spark.createDataFrame([(1, None), (None, None), (2, 3)], "a long, b long")
    assert [r[0] for r in df.select(c.sum_present(F.col("a"), F.col("b"))).collect()] == [1, None, 5]
