"""Renumbered parcels and matched names on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rollcraft.plans import parties

from .conftest import rows

_HISTORY = "apn_normalized string, roll_year long, address string, owner_name string, neighborhood string, land_use_code string, last_ownership_transfer_date string"


def _pairs_one_by_one(parcels, year):
    """The rule as it reads: list all pairs, sort them, take each whose parcels are both free."""
    years = {}
    for p in parcels:
        years.setdefault(p[0], []).append(p)
    single = [v[0] for v in years.values() if len(v) == 1]
    pairs = []
    for old in (p for p in single if p[1] == year - 1):
        for new in (p for p in single if p[1] == year):
            same = [a is not None and a == b for a, b in zip(old[2:], new[2:], strict=True)]
            if same[0] or (same[1] and same[2]):
                pairs.append((-sum(same), old[0], new[0]))
    taken, out = set(), []
    for score, old, new in sorted(pairs):
        if not {(0, old), (1, new)} & taken:
            taken |= {(0, old), (1, new)}
            out.append((old, new, -score))
    return sorted(out)


def _names(spark):
    first, last = ["ANNA", "BRUNO", "CARLA", "DMITRI", "ELENA", "FELIX", "GRETA", "HUGO"], ["ABERNATHY", "BOLLINGER", "CASTELLANO", "DRUMMOND", "EISENBERG", "FONTAINE", "GALLAGHER"]
    people = [f"{b} {a}" for a in first for b in last]
    data = []
    for n in range(600):
        owner, other = people[n % 56], people[(n * 5 + 11) % 56]
        same = n % 2 == 0
        buyer = " ".join(reversed(owner.split())) if same else other
        data.append((f"{n:05}", buyer, owner, same or sorted(buyer.split()) == sorted(owner.split())))
    return spark.createDataFrame(data, "apn_normalized string, buyer string, owner_name string, truth boolean")


def test_names_are_matched_without_labels(spark):
    matched = parties.match_parties(_names(spark), "buyer", "owner_name")
    report = parties.holdout_accuracy(matched, "buyer", "owner_name", "truth").first()
    assert report.holdout_pairs > 80
    assert report.accuracy >= 0.95 > report.plain_accuracy


def test_case_and_white_space_of_names_do_not_matter(spark):
    names = _names(spark)
    spaced = names.withColumns({"buyer": F.concat(F.lit("  "), F.lower(F.replace("buyer", F.lit(" "), F.lit(" \t"))))})
    assert rows(parties.match_parties(names, "buyer", "owner_name"), "apn_normalized", "probability") == rows(parties.match_parties(spaced, "buyer", "owner_name"), "apn_normalized", "probability")


def test_nothing_is_learned_from_held_out_pairs(spark):
    names = _names(spark)
    changed = names.withColumn("buyer", F.when(parties.held_out(), "SOMEBODY ELSE").otherwise(F.col("buyer")))
    kept = [parties.match_parties(n, "buyer", "owner_name").filter(~parties.held_out()) for n in (names, changed)]
    assert rows(kept[0]) == rows(kept[1])


def test_missing_names_match_nobody(spark):
    odd = spark.createDataFrame([("1", None, "ANN LEE"), ("2", "&", "&"), ("3", "", None), (None, "ANN LEE", "LEE ANN")], "apn_normalized string, buyer string, owner_name string")
    got = {r.apn_normalized: r for r in parties.match_parties(odd, "buyer", "owner_name").collect()}
    assert [got[k].probability for k in "123"] == [0, 0, 0]
    assert 0 <= got[None].probability <= 1
    assert parties.match_parties(odd.limit(0), "buyer", "owner_name").count() == 0
