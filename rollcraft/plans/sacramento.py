"""Sacramento deliveries: secured and unsecured rolls, characteristics, transfers.

Each cleaner is a projection of the raw all-text table, so it runs in the same
stage as the scan with no shuffle.  The two side tables (characteristics and
transfers) are reduced to one row per parcel key with one aggregation each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells as c
from ..functions.addresses import assemble_address, map_street_tokens, street_text
from ..functions.codes import land_use_description_of, route_sacramento_of, unit_count_of
from ..functions.keys import SECURED_APN_WIDTHS, UNSECURED_APN_WIDTHS, match_key, parcel_id
from ..operators.contracts import drop_unnamed, require_columns, require_exact, trim_headers
from ..operators.ordering import best_per_key, first_per_key
from ..sources.tables import ORDER_FILE, ORDER_ROW, carry_order

COUNTY = "sacramento"
LIEN_CUTOFF = dt.date(2026, 1, 15)

SECURED_COLUMNS = (
    "MAPB", "PG", "PCL", "PSUB", "TAX_RATE_AREA",
    "SITUS_NUMBER", "SITUS_CITY", "SITUS_STREET", "SITUS_ZIP",
    "OWNER_CODE", "OWNER", "MAIL_ADDRESS", "MAIL_CITY", "MAIL_STATE",
    "MAIL_ZIP", "CARE_OF", "ZONING", "LAND_USE_CODE", "RECORDING_DATE",
    "RECORDING_PAGE", "DEED_TYPE", "LAND", "IM", "FIXTURE", "PP",
    "HO_EX", "EX", "VALUE_DT", "NGH", "ACTION_CODE",
)

UNSECURED_COLUMNS = (
    "MAPB", "PG", "PCL", "PSUB", "PARSU", "CLASS_CODE", "TRA",
    "SITUS_ST_NUMB", "SITUS_PRE_DIR", "SITUS_STREET", "SITUS_SUFFIX",
    "SITUS_POST_DIR", "SITUS_UNIT_IND", "SITUS_UNIT_NUMB", "SITUS_CITY",
    "SITUS_STATE", "SITUS_ZIP", "DBA_NAME", "CARE_OF", "MAIL_ST_NUMB",
    "MAIL_PRE_DIR", "MAIL_STREET", "MAIL_POST_DIR", "MAIL_SUFFIX",
    "MAIL_UNIT_IND", "MAIL_UNIT_NUMB", "MAIL_CITY", "MAIL_STATE", "MAIL_ZIP",
    "MAIL_PO_BOX", "FOREIGN_ADD1", "FOREIGN_ADD2", "FOREIGN_ADD3",
    "CHURCH_EX", "VET_EX", "HO_EX", "LAND_VALUE", "IMP_VALUE", "FIXT_VALUE",
    "PPROP_VALUE", "BOAT_VALUE", "ACFT_VALUE", "BOAT_NUM", "ACFT_NUM",
    "IS_SECURED",
)

CHARACTERISTICS_TEXT = {
    "quality_class": "QUALITY_CLASS", "condition": "CONDITION",
    "roof_cover": "ROOF_COVER", "slab": "SLAB_FLOOR",
    "heating_cooling": "CENTRAL_AIR_CONDITIONING", "transfer_tax_code": "IRS_STAMP_CODE",
}
CHARACTERISTICS_REAL = {"bathrooms": "NUMBER_OF_BATHROOMS", "total_rooms": "TOTAL_NUMBER_OF_ROOMS", "lot_acres": "ACRES"}
CHARACTERISTICS_INTEGER = {
    "year_built": "EFFECTIVE_YEAR", "stories": "NUMBER_OF_STORIES",
    "bedrooms": "NUMBER_OF_BEDROOMS", "dining_rooms": "DINING_ROOM",
    "utility_rooms": "UTILITY_ROOM", "supplemental_rooms": "SUPPLEMENTAL_ROOMS",
    "lot_sqft": "SQUARE_FOOTAGE", "first_floor_sqft": "FIRST_FLOOR_AREA",
    "second_floor_sqft": "SECOND_FLOOR_AREA", "basement_sqft": "FINISH_BASEMENT_AREA",
    "garage_sqft": "GARAGE_AREA", "converted_garage_sqft": "CONVERTED_GARAGE_AREA",
    "total_addition_sqft": "TOTAL_ADDITION_AREA", "living_area_sqft": "AREA_4_MODIFICATION",
    "garage": "NUMBER_OF_PARKING_STALLS", "pool_year": "POOL_DATE",
    "transfer_tax_amount": "IRS_STAMP_AMOUNT",
}
CHARACTERISTICS_OUTPUT = (
    "apn_normalized", "quality_class", "condition", "year_built", "stories", "roof_cover",
    "slab", "heating_cooling", "bedrooms", "bathrooms", "dining_rooms", "utility_rooms",
    "supplemental_rooms", "total_rooms", "lot_sqft", "lot_acres", "first_floor_sqft",
    "second_floor_sqft", "basement_sqft", "garage_sqft", "converted_garage_sqft",
    "total_addition_sqft", "living_area_sqft", "garage", "pool_year", "transfer_tax_amount",
    "transfer_tax_code",
)
TRANSFER_COLUMNS = (
    "PARCEL_NUMBER", "EVENT_DT", "EVENT_PG", "MULTI_PARCEL", "STAMP_CONV", "TAX_CODE",
    "ZONING", "USE_CODE", "NBR", "GRANTEE", "GRANTOR", "SITUS",
)
SALE_COLUMNS = (
    "apn_normalized", "last_sale_date", "last_sale_price", "last_sale_grantor",
    "last_sale_grantee", "is_group_sale", "sale_group_id",
)
PRICED_TAX_CODES = ("FULL", "PART", "UNKN")
PLACEHOLDER_PRICE = 9

SECURED_OUTPUT = (
    "county", "roll_year", "roll_type", "apn", "apn_normalized", "mapb", "pg", "pcl", "psub",
    "address", "situs_number", "situs_street", "situs_city", "situs_zip", "land_value",
    "improvement_value", "fixture_value", "personal_property_value", "total_assessed_value",
    "value_date", "homeowner_exemption", "other_exemption", "tax_rate_area", "zoning",
    "land_use_code", "land_use_desc", "valuation_approach", "units", "neighborhood",
    "owner_name", "owner_code", "care_of", "mail_address", "mail_city", "mail_state",
    "mail_zip", "last_ownership_transfer_date", "recording_page", "deed_type", "action_code",
)
SECURED_MONEY = (
    "land_value", "improvement_value", "total_assessed_value", "fixture_value",
    "personal_property_value", "homeowner_exemption", "other_exemption",
)
UNSECURED_OUTPUT = (
    "tax_rate_area", "class_code", "land_value", "improvement_value", "fixture_value",
    "personal_property_value", "boat_value", "aircraft_value", "homeowner_exemption",
    "church_exemption", "vet_exemption", "dba_name", "care_of", "situs_number", "situs_city",
    "situs_state", "situs_zip", "mail_city", "mail_state", "mail_zip", "mail_po_box",
    "boat_number", "aircraft_number", "is_secured", "parsu", "mapb", "pg", "pcl", "psub",
    "county", "roll_type", "roll_year", "assessment_year", "apn", "apn_normalized",
    "situs_street", "situs_unit", "address", "mail_address", "total_assessed_value",
)
UNSECURED_MONEY = (
    "land_value", "improvement_value", "fixture_value", "personal_property_value",
    "boat_value", "aircraft_value", "total_assessed_value", "homeowner_exemption",
    "church_exemption", "vet_exemption",
)


def _a(col: Column, name: str) -> Column:
    return col.alias(name)


def secured_parcel_ids(mapb: Column, pg: Column, pcl: Column, psub: Column) -> tuple[Column, Column]:
    apn = parcel_id([c.text(mapb), c.text(pg), c.text(pcl), c.text(psub)], SECURED_APN_WIDTHS)
    return apn, match_key(apn)


def secured_cells(raw: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """The raw secured roll with trimmed headers; it must have the 30 columns and `others`, and no more."""
    checked = trim_headers(raw)
    require_exact(checked.drop(*others), SECURED_COLUMNS, "secured roll")
    return checked


def clean_secured_roll(raw: DataFrame, roll_year: int = 2026, year_column: str | None = None) -> DataFrame:
    """Raw 30-column secured roll -> typed 40-column roll, one row per raw row.

    With `year_column`, that further column holds the roll year of each row, as text or as a number.
    """
    own_year = [year_column] if year_column else []
    checked = secured_cells(raw, own_year)
    if year_column:
        year = F.col(year_column) if dict(checked.dtypes)[year_column] == "bigint" else c.integer(year_column)
    else:
        year = F.lit(roll_year).cast("long")
    # Clean every cell once by the TEXT rule; the typed projection then reads
    # the clean cells by name, which keeps the generated code compact.
    df = c.text_columns(checked, SECURED_COLUMNS, [*own_year, *carry_order(checked)])
    df = df.select("*", street_text(F.col("SITUS_NUMBER"), F.col("SITUS_STREET")).alias("_street"), F.upper("LAND_USE_CODE").alias("_use"))
    r = F.col
    apn = parcel_id([r(p) for p in ("MAPB", "PG", "PCL", "PSUB")], SECURED_APN_WIDTHS)
    land, im, fx, pp = (c.integer_of(r(x)) for x in ("LAND", "IM", "FIXTURE", "PP"))
    typed = df.select(
        *carry_order(df),
        _a(F.lit(COUNTY), "county"),
        _a(year, "roll_year"),
        _a(F.lit("secured"), "roll_type"),
        _a(apn, "apn"),
        _a(r("MAPB"), "mapb"), _a(r("PG"), "pg"),
        _a(r("PCL"), "pcl"), _a(r("PSUB"), "psub"),
        _a(assemble_address(map_street_tokens(r("_street")), r("SITUS_CITY"), "CA", r("SITUS_ZIP")), "address"),
        _a(r("SITUS_NUMBER"), "situs_number"),
        _a(c.title_of(r("SITUS_STREET")), "situs_street"),
        _a(c.title_of(r("SITUS_CITY")), "situs_city"),
        _a(r("SITUS_ZIP"), "situs_zip"),
        _a(land, "land_value"), _a(im, "improvement_value"),
        _a(fx, "fixture_value"), _a(pp, "personal_property_value"),
        _a(c.date_of(r("VALUE_DT")), "value_date"),
        _a(c.integer_of(r("HO_EX")), "homeowner_exemption"),
        _a(c.integer_of(r("EX")), "other_exemption"),
        _a(r("TAX_RATE_AREA"), "tax_rate_area"),
        _a(r("ZONING"), "zoning"),
        _a(r("LAND_USE_CODE"), "land_use_code"),
        _a(land_use_description_of(r("_use")), "land_use_desc"),
        _a(route_sacramento_of(r("_use")), "valuation_approach"),
        _a(unit_count_of(r("_use")), "units"),
        _a(r("NGH"), "neighborhood"),
        _a(c.title_of(r("OWNER")), "owner_name"),
        _a(r("OWNER_CODE"), "owner_code"),
        _a(c.title_of(r("CARE_OF")), "care_of"),
        _a(c.title_of(r("MAIL_ADDRESS")), "mail_address"),
        _a(c.title_of(r("MAIL_CITY")), "mail_city"),
        _a(r("MAIL_STATE"), "mail_state"),
        _a(r("MAIL_ZIP"), "mail_zip"),
        _a(c.date_of(r("RECORDING_DATE")), "last_ownership_transfer_date"),
        _a(r("RECORDING_PAGE"), "recording_page"),
        _a(r("DEED_TYPE"), "deed_type"),
        _a(r("ACTION_CODE"), "action_code"),
    )
    out = typed.select(
        "*",
        # Most jobs filter by the key or join on it, which would work it out again from the raw cells.
        c.once(apn_normalized=match_key(F.col("apn"))),
        c.sum_present(*[F.col(x) for x in ("land_value", "improvement_value", "fixture_value", "personal_property_value")]).alias("total_assessed_value"),
    )
    return out.select(*SECURED_OUTPUT, *carry_order(out))


def clean_unsecured_roll(raw: DataFrame, roll_year: int = 2026) -> DataFrame:
    """Raw unsecured roll (45 named columns) -> typed 40-column roll of accounts.

    Numbers that a spreadsheet turned into floats lose their '.0' (codes, ZIPs, PO
    boxes).  Streets, units and addresses are put together from their parts, without
    parts that say nan, none, <na> or nat; house numbers are plain there ('007.0' is '7').
    """
    checked = require_exact(drop_unnamed(trim_headers(raw)), UNSECURED_COLUMNS, "unsecured roll")
    # Every cell cleaned once by the TEXT rule, then typed by name.
    df = c.text_columns(checked, UNSECURED_COLUMNS, carry_order(checked))
    r = F.col

    def words(*names: str, number: str | None = None) -> Column:
        parts = [c.plain_number_of(c.blank_of(r(number)))] if number else []
        return F.concat_ws(" ", *parts, *[c.blank_of(r(x)) for x in names])

    street = words("SITUS_PRE_DIR", "SITUS_STREET", "SITUS_SUFFIX", "SITUS_POST_DIR")
    df = df.select("*", street_text(c.plain_number_of(c.blank_of(r("SITUS_ST_NUMB"))), street).alias("_street"))
    money = {
        "land_value": "LAND_VALUE", "improvement_value": "IMP_VALUE", "fixture_value": "FIXT_VALUE",
        "personal_property_value": "PPROP_VALUE", "boat_value": "BOAT_VALUE", "aircraft_value": "ACFT_VALUE",
        "homeowner_exemption": "HO_EX", "church_exemption": "CHURCH_EX", "vet_exemption": "VET_EX",
    }
    texts = {
        "tax_rate_area": "TRA", "situs_state": "SITUS_STATE", "mail_state": "MAIL_STATE",
        "boat_number": "BOAT_NUM", "aircraft_number": "ACFT_NUM",
        "parsu": "PARSU", "mapb": "MAPB", "pg": "PG", "pcl": "PCL", "psub": "PSUB",
    }
    names = {"dba_name": "DBA_NAME", "care_of": "CARE_OF", "situs_city": "SITUS_CITY", "mail_city": "MAIL_CITY"}
    numbers = {
        "class_code": "CLASS_CODE", "situs_number": "SITUS_ST_NUMB", "situs_zip": "SITUS_ZIP",
        "mail_zip": "MAIL_ZIP", "mail_po_box": "MAIL_PO_BOX", "is_secured": "IS_SECURED",
    }
    unit = words("SITUS_UNIT_IND", "SITUS_UNIT_NUMB")
    mail = words("MAIL_PRE_DIR", "MAIL_STREET", "MAIL_POST_DIR", "MAIL_SUFFIX", "MAIL_UNIT_IND", "MAIL_UNIT_NUMB", number="MAIL_ST_NUMB")
    typed = df.select(
        *carry_order(df),
        *[_a(c.integer_of(r(src)), name) for name, src in money.items()],
        *[_a(r(src), name) for name, src in texts.items()],
        *[_a(c.title_of(r(src)), name) for name, src in names.items()],
        *[_a(F.regexp_replace(r(src), r"\.0$", ""), name) for name, src in numbers.items()],
        _a(F.lit(COUNTY), "county"),
        _a(F.lit("unsecured"), "roll_type"),
        _a(F.lit(roll_year).cast("long"), "roll_year"),
        _a(F.lit(roll_year).cast("long"), "assessment_year"),
        _a(parcel_id([r(p) for p in ("MAPB", "PG", "PCL", "PSUB", "PARSU")], UNSECURED_APN_WIDTHS), "apn"),
        _a(c.title_of(F.when(street != "", street)), "situs_street"),
        _a(F.when(unit != "", unit), "situs_unit"),
        _a(assemble_address(map_street_tokens(r("_street")), r("SITUS_CITY"), r("SITUS_STATE"), r("SITUS_ZIP")), "address"),
        _a(c.title_of(F.when(mail != "", mail)), "mail_address"),
    )
    out = typed.select(
        "*",
        match_key(F.col("apn")).alias("apn_normalized"),
        c.sum_present(*[F.col(x) for x in (
            "land_value", "improvement_value", "fixture_value", "personal_property_value",
            "boat_value", "aircraft_value")]).alias("total_assessed_value"),
    )
    return out.select(*UNSECURED_OUTPUT, *carry_order(out))


def characteristics_rows(raw: DataFrame) -> DataFrame:
    """Typed characteristics rows with their key, before the one-per-key reduction."""
    df = require_columns(trim_headers(raw), ("PARCEL_NUMBER", *CHARACTERISTICS_TEXT.values(),
                                            *CHARACTERISTICS_REAL.values(), *CHARACTERISTICS_INTEGER.values()),
                         "characteristics")
    cells = [*CHARACTERISTICS_TEXT.values(), *CHARACTERISTICS_REAL.values(), *CHARACTERISTICS_INTEGER.values()]
    df = c.text_columns(df, cells, ["PARCEL_NUMBER", *carry_order(df)])
    r = F.col
    typed = df.select(
        c.once(apn_normalized=match_key(r("PARCEL_NUMBER"))),
        *[r(s).alias(n) for n, s in CHARACTERISTICS_TEXT.items()],
        *[c.real_of(r(s)).alias(n) for n, s in CHARACTERISTICS_REAL.items()],
        *[c.integer_of(r(s)).alias(n) for n, s in CHARACTERISTICS_INTEGER.items()],
        *carry_order(df),
    )
    return typed.select(*CHARACTERISTICS_OUTPUT, *carry_order(typed))


def clean_characteristics(raw: DataFrame) -> DataFrame:
    """One typed row per parcel key: the first delivered row of each key."""
    rows = characteristics_rows(raw).filter(F.col("apn_normalized").isNotNull())
    return first_per_key(rows, "apn_normalized").select(*CHARACTERISTICS_OUTPUT)


def priced_transfers(raw: DataFrame, cutoff: dt.date | None = LIEN_CUTOFF) -> DataFrame:
    """Transfer rows that are priced sales, typed, before any per-parcel reduction.

    Keeps tax codes FULL, PART and UNKN with a key, a date and a price above the
    placeholder 9; with a cutoff, only sales before it.  Delivery order is kept.
    """
    df = require_columns(trim_headers(raw), TRANSFER_COLUMNS, "transfer list")
    r = F.col
    df = df.filter(F.upper(c.strip(r("TAX_CODE"))).isin(*PRICED_TAX_CODES)).withColumn("_grantee_raw", r("GRANTEE"))
    df = c.text_columns(df, ("MULTI_PARCEL", "STAMP_CONV", "GRANTOR", "GRANTEE"), ["PARCEL_NUMBER", "EVENT_DT", "EVENT_PG", "_grantee_raw", *carry_order(df)])
    group = F.coalesce(c.real_of(r("MULTI_PARCEL")) > 0, F.lit(False))
    typed = df.select(
        match_key(r("PARCEL_NUMBER")).alias("apn_normalized"),
        c.yymmdd_date(r("EVENT_DT")).alias("last_sale_date"),
        c.integer_of(r("STAMP_CONV")).alias("last_sale_price"),
        c.title_of(r("GRANTOR")).alias("last_sale_grantor"),
        c.title_of(r("GRANTEE")).alias("last_sale_grantee"),
        group.alias("is_group_sale"),
        F.when(group, F.concat(c.strip(r("EVENT_DT")), c.strip(r("EVENT_PG")))).alias("sale_group_id"),
        "_grantee_raw",
        *carry_order(df),
    )
    keep = (
        r("apn_normalized").isNotNull()
        & (r("last_sale_price") > PLACEHOLDER_PRICE)
        & r("last_sale_date").isNotNull()
    )
    if cutoff is not None:
        keep = keep & (r("last_sale_date") < F.lit(cutoff))
    return typed.filter(keep)


def sale_preference() -> Column:
    """Ranking of a parcel's sales: individual first, then latest, then highest price, then delivery order."""
    return F.struct(
        F.col("is_group_sale").cast("int"),
        -F.unix_date(F.col("last_sale_date")),
        -F.col("last_sale_price"),
        F.col(ORDER_FILE),
        F.col(ORDER_ROW),
    )


def best_sales(priced: DataFrame) -> DataFrame:
    """One preferred sale per parcel from priced transfer rows."""
    return best_per_key(priced.select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW), "apn_normalized", sale_preference()).select(*SALE_COLUMNS)


def clean_transfer_list(raw: DataFrame, cutoff: dt.date = LIEN_CUTOFF) -> DataFrame:
    """Each parcel's preferred priced sale before the lien cutoff."""
    return best_sales(priced_transfers(raw, cutoff))
