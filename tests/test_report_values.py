"""Reports and joins recomputed row by row in plain Python from their inputs, on tables with nulls and repeats."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from statistics import median

import pytest

from rollcraft import jobs
from rollcraft.sources.tables import ORDER_COLS


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _near(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def _same(got, want, key):
    got, want = {tuple(r[k] for k in key): r for r in got}, {tuple(r[k] for k in key): r for r in want}
    assert set(got) == set(want)
    for k, row in want.items():
        assert all(_near(got[k][c], v) for c, v in row.items()), (got[k], row)


def _joined(value):
    return " ".join(value.upper().split())


def _net(row):
    value = row["total_assessed_value"]
    return None if value is None else max(0, value - (row["homeowner_exemption"] or 0) - (row["other_exemption"] or 0))


@pytest.fixture(scope="module")
def roll(spark, odd):
    found = _dicts(jobs.secured(spark, odd))
    return sorted(found, key=lambda r: tuple(r[c] for c in ORDER_COLS))


@pytest.fixture(scope="module")
def sales(spark, odd):
    return {r["apn_normalized"]: r for r in _dicts(jobs.clean_transfer_list(spark, odd))}


@pytest.fixture(scope="module")
def rates(spark, odd):
    return {r["tax_rate_area"]: r for r in _dicts(jobs.clean_tax_rates(spark, odd))}


@pytest.fixture(scope="module")
def sold(roll, sales):
    single = [(r, sales[r["apn_normalized"]]) for r in roll if r["apn_normalized"] in sales]
    return [(r, s) for r, s in single if s["is_group_sale"] is False and s["last_sale_price"] > 0]


def _counted(rows, columns):
    return Counter(tuple(json.dumps(r[c], default=str) for c in columns) for r in rows)


def test_last_sales_join_by_parcel(spark, odd, roll, sales):
    columns = ["last_sale_date", "last_sale_price", "last_sale_grantor", "last_sale_grantee", "is_group_sale", "sale_group_id"]
    want = [{**r, **{c: sales.get(r["apn_normalized"], {}).get(c) for c in columns}} for r in roll]
    kept = [c for c in roll[0] if c not in ORDER_COLS] + columns
    assert _counted(_dicts(jobs.enrich_last_sale(spark, odd)), kept) == _counted(want, kept)
    assert any(r["apn_normalized"] is None for r in roll) and any(r["last_sale_price"] for r in want)


def test_tax_rates_join_by_exact_area(spark, odd, roll, rates):
    columns = ["apn_normalized", "tax_rate_area", "total_tax_rate_pct", "tax_rate_components"]
    want = [{**r, **{c: rates.get(r["tax_rate_area"], {}).get(c) for c in columns[2:]}} for r in roll]
    assert _counted(_dicts(jobs.enrich_tax_rates(spark, odd)), columns) == _counted(want, columns)


def test_enrichment_coverage(spark, odd, roll, sales, rates):
    want = {
        "roll_rows": len(roll), "characteristic_parcels": jobs.clean_characteristics(spark, odd).count(), "sale_rows": len(sales),
        "parcels_with_sale": sum(r["apn_normalized"] in sales for r in roll), "rate_areas": len(rates),
        "parcels_with_rate": sum(rates.get(r["tax_rate_area"], {}).get("total_tax_rate_pct") is not None for r in roll)}
    assert _dicts(jobs.enrichment_coverage(spark, odd)) == [want]


def test_parcel_tax_estimate(spark, odd, roll, rates):
    def estimate(r):
        net, rate = _net(r), rates.get(r["tax_rate_area"], {}).get("total_tax_rate_pct")
        return r["apn_normalized"], r["tax_rate_area"], net, rate, None if net is None or rate is None else net * rate / 100

    def key(row):
        return repr(row[:4])

    got = sorted((tuple(r) for r in jobs.parcel_tax_estimate(spark, odd).collect()), key=key)
    want = sorted(map(estimate, roll), key=key)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(g[4] is None if w[4] is None else abs(g[4] - w[4]) <= 0.005 + 1e-6 for g, w in zip(got, want, strict=True))


def test_levy_revenue(spark, odd, roll, rates):
    areas, parcels, revenue = defaultdict(set), Counter(), defaultdict(float)
    for area, r in rates.items():
        for levy in json.loads(r["tax_rate_components"] or "[]"):
            areas[levy["name"]].add(area)
    for r in roll:
        net = _net(r)
        for levy in json.loads(rates.get(r["tax_rate_area"], {}).get("tax_rate_components") or "[]") if net is not None else []:
            parcels[levy["name"]] += 1
            revenue[levy["name"]] += net * (levy["rate_pct"] or 0) / 100
    got = [r for r in _dicts(jobs.levy_revenue_by_levy(spark, odd)) if r["parcels"]]
    assert got
    _same(got, [{"levy_name": n, "parcels": parcels[n], "revenue": revenue[n]} for n in parcels], ["levy_name"])
    assert all(r["areas"] <= len(areas[r["levy_name"]]) for r in got)


def test_sales_ratio_study(spark, odd, sold):
    groups = defaultdict(list)
    for r, s in sold:
        if r["total_assessed_value"] is not None:
            groups[r["neighborhood"]].append((r["total_assessed_value"], s["last_sale_price"]))
    want = []
    for name, pairs in groups.items():
        ratios = [v / p for v, p in pairs]
        mid, mean = median(ratios), sum(ratios) / len(ratios)
        total = sum(v for v, _ in pairs) / sum(p for _, p in pairs)
        if mid and total:
            want.append({"neighborhood": name, "sales": len(pairs), "median_ratio": mid, "cod": 100 * sum(abs(x - mid) for x in ratios) / len(ratios) / mid, "prd": mean / total})
    got = _dicts(jobs.sales_ratio_study(spark, odd))
    assert len(got) == len(groups)
    _same([r for r in got if r["median_ratio"]], want, ["neighborhood"])


def test_price_per_square_foot(spark, odd, sold):
    sizes = {r["apn_normalized"]: r["living_area_sqft"] for r in _dicts(jobs.clean_characteristics(spark, odd))}
    groups = defaultdict(list)
    for r, s in sold:
        if (sizes.get(r["apn_normalized"]) or 0) > 0:
            groups[r["neighborhood"]].append(s["last_sale_price"] / sizes[r["apn_normalized"]])
    want = [{"neighborhood": n, "sales": len(v), "median_ppsf": median(v), "min_ppsf": min(v), "max_ppsf": max(v)} for n, v in groups.items()]
    _same(_dicts(jobs.price_per_sqft_by_neighborhood(spark, odd)), want, ["neighborhood"])


def test_top_owners(spark, odd, roll):
    firsts = {}
    for r in roll:
        if r["owner_name"] is not None and r["apn_normalized"] is not None:
            firsts.setdefault((_joined(r["owner_name"]), r["apn_normalized"]), r["total_assessed_value"])
    owners = defaultdict(list)
    for (owner, _), value in firsts.items():
        owners[owner].append(value)
    totals = [(o, len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for o, v in owners.items()]
    totals.sort(key=lambda t: (t[2] is None, -(t[2] or 0), t[0].encode()))
    got = jobs.top_owners_by_value(spark, odd).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(k + 1, *t) for k, t in enumerate(totals[:100])]


def test_absentee_owners(spark, odd, roll):
    def zip5(value):
        return "".join(c for c in value or "" if c.isdigit())[:5] or None

    def away(r):
        situs = _joined(" ".join(x for x in (r["situs_number"], r["situs_street"]) if x is not None))
        return _joined(r["mail_address"]) != situs or zip5(r["mail_zip"]) is None or zip5(r["mail_zip"]) != zip5(r["situs_zip"])

    columns = ["apn_normalized", "owner_name", "mail_address", "mail_city", "mail_state"]
    want = [r for r in roll if r["mail_address"] is not None and away(r)]
    assert _counted(_dicts(jobs.absentee_owner_parcels(spark, odd)), columns) == _counted(want, columns)


def test_duplicate_parcels(spark, odd, roll):
    groups = defaultdict(list)
    for r in roll:
        groups[r["apn_normalized"]].append(tuple(v for c, v in r.items() if c not in ORDER_COLS))
    want = [{"apn_normalized": k, "rows": len(v), "distinct_rows": len(set(v)), "conflicting": len(set(v)) > 1} for k, v in groups.items() if k is not None and len(v) > 1]
    assert want
    _same(_dicts(jobs.duplicate_parcel_report(spark, odd)), want, ["apn_normalized"])


def test_value_outliers(spark, odd, roll):
    firsts = {}
    for r in roll:
        if r["apn_normalized"] is not None and (r["total_assessed_value"] or 0) > 0:
            firsts.setdefault(r["apn_normalized"], r)
    groups = defaultdict(list)
    for r in firsts.values():
        groups[r["neighborhood"]].append(r)
    want = []
    for parcels in groups.values():
        logs = [math.log(r["total_assessed_value"]) for r in parcels]
        mid = median(logs)
        spread = median([abs(x - mid) for x in logs])
        if len(parcels) >= 10 and spread:
            scored = [(r, (x - mid) / (1.4826 * spread)) for r, x in zip(parcels, logs, strict=True)]
            want += [{"apn_normalized": r["apn_normalized"], "z": z} for r, z in scored if abs(z) > 3.5]
    _same(_dicts(jobs.value_outliers_by_neighborhood(spark, odd)), want, ["apn_normalized"])


def test_both_counties(spark, odd, roll):
    placer = _dicts(jobs.build_multifile_roll(spark, odd))
    stacked = _dicts(jobs.combine_county_rolls(spark, odd))
    assert _counted(stacked, stacked[0]) == _counted(roll + placer, stacked[0])
    want = []
    for rows in (roll, placer):
        for approach in {r["valuation_approach"] for r in rows}:
            values = [r["total_assessed_value"] for r in rows if r["valuation_approach"] == approach]
            known = [v for v in values if v is not None]
            want.append({"county": rows[0]["county"], "valuation_approach": approach, "rows": len(values), "total_assessed_value": sum(known) if known else None, "share_of_rows": len(values) / len(rows)})
    _same(_dicts(jobs.roll_composition_summary(spark, odd)), want, ["county", "valuation_approach"])


def test_sale_rules_count_violations(spark):
    import datetime as dt

    from rollcraft.plans import quality

    cutoff = dt.date(2026, 1, 15)
    table = spark.createDataFrame([
        ("1", dt.date(2025, 1, 1), 10, False, None), ("1", None, 0, False, "g"), (None, cutoff, -5, None, "g"), (None, dt.date(2025, 1, 1), None, True, "g")],
        "apn_normalized string, last_sale_date date, last_sale_price long, is_group_sale boolean, sale_group_id string")
    got = {r.rule: r.violations for r in quality.validate_sales(table, cutoff).collect()}
    assert {k: got[k] for k in ("null_apn", "null_sale_date", "nonpositive_price", "sale_on_or_after_cutoff", "group_id_on_single_sale")} == {
        "null_apn": 2, "null_sale_date": 1, "nonpositive_price": 2, "sale_on_or_after_cutoff": 1, "group_id_on_single_sale": 2}
