"""Placer multi-file build and rate tables: golden cases and validators."""

from __future__ import annotations

import datetime as dt
import json
from rollcraft.plans import rates

from .fixtures import CODE_LIST, RATES, raw

LISTS = [
    {"list_name": "LandUseCodeList", "Code": "01", "Descr": "SINGLE FAMILY", "UseCategory": "4", "line_no": 1},
    {"list_name": "LandUseCodeList", "Code": " 02 ", "Descr": "DUPLEX OLD", "UseCategory": "4", "line_no": 2},
    {"list_name": "LandUseCodeList", "Code": "02", "Descr": "DUPLEX", "UseCategory": "4", "line_no": 3},
    {"list_name": "LandUseCodeList", "Code": "41", "Descr": "OFFICE", "UseCategory": "2", "line_no": 4},
    {"list_name": "TaxabilityCodeList", "Code": "000", "Descr": "Taxable", "TransferToTxRoll": "1", "line_no": 1},
    {"list_name": "AsrCodeList", "ResourceID": "Heating", "Code": "c", "Descr": "Central", "line_no": 1},
    {"list_name": "AsrCodeList", "ResourceID": "Heating", "Code": "1", "Descr": "Heating", "line_no": 2},
    {"list_name": "AsrCodeList", "ResourceID": "Heating", "Code": "99", "Descr": "- Structure -", "line_no": 3},
    {"list_name": "AsrCodeList", "ResourceID": "ViewCode", "Code": "V", "Descr": "Valley", "line_no": 4},
]


def _rates(spark, recs):
    return rates.rate_table(raw(spark, RATES, [{"county": "placer", **r} for r in recs]), "placer")


def test_rate_keys_levies_and_first_row_wins(spark):
    t = _rates(spark, [
        {"tra": "54-319", "total_rate_pct": "1.005316", "components": "*COUNTY WIDE 1%=1.000000; SIERRA COLL SFID 4 GOB=0.005316"},
        {"tra": "005-001", "total_rate_pct": "1,0", "components": "A=1; junk; B=x; C=D=0.5"},
        {"tra": "54319", "total_rate_pct": "2.0", "components": "X=2"},
        {"tra": " - ", "total_rate_pct": "1.0", "components": "X=1"},
    ])
    got = {r.tax_rate_area: (r.total_tax_rate_pct, json.loads(r.tax_rate_components) if r.tax_rate_components else None) for r in t.collect()}
    assert set(got) == {"54319", "005001"}
    assert got["54319"] == (1.005316, [{"name": "COUNTY WIDE 1%", "rate_pct": 1.0}, {"name": "SIERRA COLL SFID 4 GOB", "rate_pct": 0.005316}])
    assert got["005001"] == (10.0, [{"name": "A", "rate_pct": 1.0}, {"name": "C=D", "rate_pct": 0.5}])


def test_reconcile_levies_threshold(spark):
    t = _rates(spark, [{"tra": "1", "total_rate_pct": "1.0302", "components": "A=1.0"},
                       {"tra": "2", "total_rate_pct": "1.0001", "components": "A=1.0"}])
    off = {r.tax_rate_area: r.off for r in rates.reconcile_levies(t).collect()}
    assert off["1"] is True
    rep = {r.rule: r.violations for r in rates.validate_rates(t).collect()}
    assert rep["levies_off"] == 1 and rep["null_rate"] == 0
