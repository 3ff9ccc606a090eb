"""Sacramento cleaning jobs: golden rows, header contracts, sale choice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcraft.jobs import secured as secured_of
from rollcraft.operators.contracts import HeaderError
from rollcraft.plans import sacramento as sac

from .fixtures import secured, transfers, unsecured, raw


def test_secured_golden_row(spark):
    df = secured(spark, [{
        "MAPB": "1", "PG": "11", "PCL": "1", "PSUB": "0", "TAX_RATE_AREA": "03169", "SITUS_NUMBER": "221",
        "SITUS_STREET": "JIBBOOM ST", "SITUS_CITY": "SACRAMENTO", "SITUS_ZIP": "95811.0", "LAND": "490,338",
        "IM": "612928", "VALUE_DT": "2014-05-15", "LAND_USE_CODE": "ad002a", "OWNER": "o'brien-smith trust",
        "NGH": " 02290 ", "HO_EX": "7000",
    }])
    r = sac.clean_secured_roll(df).first()
    assert r.apn == "001-0011-001-0000" and r.apn_normalized == "00100110010000"
    assert r.total_assessed_value == 1103266 and r.tax_rate_area == "03169"
    assert r.value_date == dt.date(2014, 5, 15)
    assert r.address == "221 JIBBOOM ST, SACRAMENTO, CA 95811"
    assert (r.valuation_approach, r.units, r.land_use_desc) == ("cma", 2, "Rented units")
    assert r.owner_name == "O'Brien-Smith Trust" and r.neighborhood == "02290"
    assert r.county == "sacramento" and r.roll_type == "secured" and r.roll_year == 2026
    assert len(sac.clean_secured_roll(df).columns) - 2 == 40


def test_filter_by_parcel_key_does_not_work_it_out_again(spark, small):
    keyed = secured_of(spark, small).filter("apn_normalized IS NOT NULL")
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]


def test_secured_header_drift(spark):
    df = secured(spark, [{}]).withColumnRenamed("NGH", "NEIGHBORHOOD")
    with pytest.raises(HeaderError, match="header drift"):
        sac.clean_secured_roll(df)


@pytest.mark.parametrize("code,approach", [("AD002A", "cma"), ("AD004A", "cma"), ("AD005A", "income"), ("AD014A", "income"),
                                            ("A1A00A", "cma"), ("I00000", "land"), ("AQ0000", "special"), ("E10000", "special"),
                                            ("B20000", "income"), ("Z", "special"), (None, None)])
def test_secured_routing(spark, code, approach):
    r = sac.clean_secured_roll(secured(spark, [{"LAND_USE_CODE": code}])).first()
    assert r.valuation_approach == approach


def test_secured_keeps_repeats_and_all_null_values(spark):
    out = sac.clean_secured_roll(secured(spark, [{"MAPB": "1"}, {"MAPB": "1"}]))
    assert out.count() == 2
    assert out.first().total_assessed_value is None


def test_each_secured_cell_is_stripped_once(spark, capsys):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        sac.clean_secured_roll(secured(spark, [{"MAPB": "1"}]).filter(F.rand(1) >= 0)).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert 0 < capsys.readouterr().out.count("trim(") < 2 * len(sac.SECURED_COLUMNS)


def test_unsecured_golden_row_ignores_unnamed_column(spark):
    df = unsecured(spark, [{
        "MAPB": "900", "PG": "1", "PCL": "1", "PSUB": "0", "PARSU": "0002", "CLASS_CODE": "20.0",
        "SITUS_ST_NUMB": "221.0", "SITUS_STREET": "jibboom", "SITUS_SUFFIX": "st", "SITUS_CITY": "Sacramento",
        "SITUS_STATE": "ca", "SITUS_ZIP": "95811", "PPROP_VALUE": "462", "MAIL_STREET": "nan", "MAIL_ST_NUMB": "<NA>",
    }], extra=["Unnamed: 45"])
    r = sac.clean_unsecured_roll(df).first()
    assert len(r.apn_normalized) == 18 and r.apn == "900-0001-001-0000-0002"
    assert (r.situs_number, r.class_code, r.total_assessed_value) == ("221", "20", 462)
    assert r.situs_street == "Jibboom St" and r.address == "221 JIBBOOM ST, SACRAMENTO, CA 95811"
    assert r.mail_address is None and r.assessment_year == 2026


def test_unsecured_names_numbers_and_addresses(spark):
    rows = sac.clean_unsecured_roll(unsecured(spark, [
        {"DBA_NAME": "O'BRIEN 2ND MARINE", "CARE_OF": "jo PEÑA", "SITUS_CITY": "RANCHO cordova", "MAIL_CITY": "ELK GROVE",
         "CLASS_CODE": "20.0", "SITUS_ST_NUMB": "007.0", "SITUS_ZIP": "95811.0", "MAIL_ZIP": "95814-1234", "MAIL_PO_BOX": "12.00",
         "IS_SECURED": "0.0", "TRA": "03005.0", "SITUS_STREET": "k", "SITUS_SUFFIX": "street", "SITUS_PRE_DIR": "nat",
         "SITUS_STATE": "ca", "MAIL_ST_NUMB": "84.0", "MAIL_STREET": "OAK", "MAIL_UNIT_IND": "NONE", "MAIL_UNIT_NUMB": "3",
         "SITUS_UNIT_IND": "APT", "SITUS_UNIT_NUMB": "<NA>", "BOAT_VALUE": "1,000", "HO_EX": "7000"},
        # Words for a blank count as blank only where texts are put together.
        {"SITUS_ST_NUMB": "None", "SITUS_STREET": "J", "MAIL_ST_NUMB": "NAT", "MAIL_STREET": "none", "BOAT_NUM": "none",
         "MAPB": "NAN", "PG": "1", "PCL": "1", "PSUB": "1", "PARSU": "1"},
        {"SITUS_ST_NUMB": "nat", "SITUS_STREET": "nat"},
    ])).collect()
    r, blank, none = rows
    assert (r.dba_name, r.care_of, r.situs_city, r.mail_city) == ("O'Brien 2Nd Marine", "Jo Peña", "Rancho Cordova", "Elk Grove")
    assert (r.class_code, r.situs_number, r.situs_zip, r.mail_zip, r.mail_po_box, r.is_secured) == ("20", "007", "95811", "95814-1234", "12.00", "0")
    assert (r.tax_rate_area, r.situs_state, r.situs_street, r.situs_unit) == ("03005.0", "ca", "K Street", "APT")
    assert r.address == "7 K ST, RANCHO CORDOVA, CA 95811" and r.mail_address == "84 Oak 3"
    assert r.total_assessed_value == 1000 and r.apn is None
    assert blank.address == "J" and blank.mail_address is None and blank.boat_number == "none"
    assert blank.situs_number is None and blank.apn == "NAN-0001-001-0001-0001"
    assert none.address is None and none.situs_street is None and none.situs_number == "nat"


def test_characteristics_first_row_per_key(spark):
    cols = ["PARCEL_NUMBER", *sac.CHARACTERISTICS_TEXT.values(), *sac.CHARACTERISTICS_REAL.values(), *sac.CHARACTERISTICS_INTEGER.values()]
    df = raw(spark, cols, [
        {"PARCEL_NUMBER": "001-0011-001-0000", "NUMBER_OF_BEDROOMS": "3", "NUMBER_OF_BATHROOMS": "2.5", "ACRES": "0.14", "AREA_4_MODIFICATION": "1,104"},
        {"PARCEL_NUMBER": "00100110010000", "NUMBER_OF_BEDROOMS": "9"},
        {"PARCEL_NUMBER": "  "},
    ])
    out = sac.clean_characteristics(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.bedrooms, r.bathrooms, r.lot_acres, r.living_area_sqft) == (3, 2.5, 0.14, 1104)


def test_characteristics_missing_columns(spark):
    with pytest.raises(HeaderError, match="missing columns"):
        sac.clean_characteristics(raw(spark, ["PARCEL_NUMBER"], [{"PARCEL_NUMBER": "1"}]))


def _sales(spark, recs):
    return {r.apn_normalized: r for r in sac.clean_transfer_list(transfers(spark, recs)).collect()}


def test_transfers_cutoff_and_codes(spark):
    got = _sales(spark, [
        {"PARCEL_NUMBER": "A1", "EVENT_DT": "251101", "STAMP_CONV": "300000", "TAX_CODE": "FULL"},
        {"PARCEL_NUMBER": "A1", "EVENT_DT": "260201", "STAMP_CONV": "900000", "TAX_CODE": "FULL"},
        {"PARCEL_NUMBER": "B2", "EVENT_DT": "260201", "STAMP_CONV": "900000", "TAX_CODE": "FULL"},
        {"PARCEL_NUMBER": "C3", "EVENT_DT": "260115", "STAMP_CONV": "900000", "TAX_CODE": "full "},
        {"PARCEL_NUMBER": "D4", "EVENT_DT": "250101", "STAMP_CONV": "500000", "TAX_CODE": "NONE"},
        {"PARCEL_NUMBER": "D4", "EVENT_DT": "250102", "STAMP_CONV": "9", "TAX_CODE": "UNKN"},
        {"PARCEL_NUMBER": "D4", "EVENT_DT": "250103", "STAMP_CONV": "450,000", "TAX_CODE": " part"},
    ])
    assert set(got) == {"A1", "D4"}
    assert got["A1"].last_sale_price == 300000
    assert got["D4"].last_sale_price == 450000 and got["D4"].last_sale_date == dt.date(2025, 1, 3)


def test_transfers_prefer_individual_then_latest_then_price_then_order(spark):
    got = _sales(spark, [
        {"PARCEL_NUMBER": "A1", "EVENT_DT": "250601", "EVENT_PG": "1", "STAMP_CONV": "400000", "TAX_CODE": "FULL", "MULTI_PARCEL": "0"},
        {"PARCEL_NUMBER": "A1", "EVENT_DT": "251201", "EVENT_PG": "2", "STAMP_CONV": "9000000", "TAX_CODE": "FULL", "MULTI_PARCEL": "3"},
        {"PARCEL_NUMBER": "B2", "EVENT_DT": "250601", "STAMP_CONV": "100", "TAX_CODE": "FULL", "GRANTEE": "first"},
        {"PARCEL_NUMBER": "B2", "EVENT_DT": "250601", "STAMP_CONV": "100", "TAX_CODE": "FULL", "GRANTEE": "second"},
        {"PARCEL_NUMBER": "B2", "EVENT_DT": "250601", "STAMP_CONV": "90", "TAX_CODE": "FULL", "GRANTEE": "cheaper"},
        {"PARCEL_NUMBER": "C3", "EVENT_DT": "250307", "EVENT_PG": " 0416", "STAMP_CONV": "100", "TAX_CODE": "FULL", "MULTI_PARCEL": "3"},
    ])
    assert got["A1"].last_sale_price == 400000 and got["A1"].is_group_sale is False and got["A1"].sale_group_id is None
    assert got["B2"].last_sale_grantee == "First"
    assert got["C3"].sale_group_id == "2503070416" and got["C3"].is_group_sale is True


def test_transfers_hot_parcel_does_not_change_result(spark):
    recs = [{"PARCEL_NUMBER": "HOT", "EVENT_DT": f"2501{d:02d}", "STAMP_CONV": str(1000 + d), "TAX_CODE": "FULL"} for d in range(1, 29)] * 20
    got = _sales(spark, recs)
    assert got["HOT"].last_sale_date == dt.date(2025, 1, 28) and got["HOT"].last_sale_price == 1028
