"""Runnable jobs over a folder of delivered tables.

Each function takes a Spark session and the folder holding the raw tables as
`<name>.parquet`, reads what it needs (projected at the scan) and returns the
job's result as a lazy DataFrame.  Jobs that write (curation, quarantine,
streams) put their files in fresh folders under the session's checkpoint
folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import cells
from .functions.addresses import standard_address
from .functions.cells import text
from .functions.codes import land_use_description, route_sacramento, unit_count
from .functions.keys import SECURED_APN_WIDTHS, match_key, parcel_id
from .plans import analytics, curate, drift, enrich, history, links, lookup, models, placer, proximity, quality, sacramento, sales
from .plans import rates as rate_plans
from .session import materialize, scratch_path, stored
from .sources.tables import data_columns, raw_table, table_path
from .streaming.jobs import best_sale_stream, roll_upsert_stream, unposted_sale_stream, validation_count_stream, weekly_sales_stream

log = logging.getLogger(__name__)

ROLL_YEAR = 2026
LIEN_CUTOFF = dt.date(2026, 1, 15)
PLACER_FILES = ("asmt_master", "certified_values", "transfer_history", "prop_chars", "code_lists")


# ------------------------------------------------------------------ inputs

def secured(spark: SparkSession, tables: str, roll_year: int = ROLL_YEAR) -> DataFrame:
    """Cleaned Sacramento secured roll, delivery order attached."""
    return sacramento.clean_secured_roll(raw_table(spark, tables, "secured_roll"), roll_year)


def stored_roll(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned secured roll, worked out once, for jobs that read it several times: a sorted write alone does so twice."""
    return stored(secured(spark, tables), "cleaned-roll")


def unsecured(spark: SparkSession, tables: str, roll_year: int = ROLL_YEAR) -> DataFrame:
    return sacramento.clean_unsecured_roll(raw_table(spark, tables, "unsecured_roll"), roll_year)


def characteristics(spark: SparkSession, tables: str) -> DataFrame:
    return sacramento.clean_characteristics(raw_table(spark, tables, "characteristics_roll"))


def priced(spark: SparkSession, tables: str, cutoff: dt.date | None = LIEN_CUTOFF) -> DataFrame:
    return sacramento.priced_transfers(raw_table(spark, tables, "transfer_list"), cutoff)


def sale_table(spark: SparkSession, tables: str, cutoff: dt.date = LIEN_CUTOFF) -> DataFrame:
    return sacramento.clean_transfer_list(raw_table(spark, tables, "transfer_list"), cutoff)


def rate_rows(spark: SparkSession, tables: str, county: str) -> DataFrame:
    return rate_plans.rate_table(raw_table(spark, tables, "rate_areas"), county)


def shapes(spark: SparkSession, tables: str) -> DataFrame:
    return raw_table(spark, tables, "parcel_shapes", columns=enrich.SHAPE_COLUMNS)


def multifile_roll(spark: SparkSession, tables: str, roll_year: int = ROLL_YEAR) -> DataFrame:
    return placer.build_multifile_roll(*[raw_table(spark, tables, n) for n in PLACER_FILES], roll_year=roll_year)


def _public(df: DataFrame) -> DataFrame:
    return df.select(*data_columns(df))


# ----------------------------------------------------------------- cleaning

def type_raw_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Secured-roll cells typed by the shared TEXT, INTEGER and DATE rules."""
    c = cells
    raw = raw_table(spark, tables, "secured_roll")
    return raw.select(
        c.integer("LAND").alias("land_value"), c.integer("IM").alias("improvement_value"),
        c.integer("FIXTURE").alias("fixture_value"), c.integer("PP").alias("personal_property_value"),
        c.integer("HO_EX").alias("homeowner_exemption"), c.integer("EX").alias("other_exemption"),
        c.date_value("VALUE_DT").alias("value_date"), c.date_value("RECORDING_DATE").alias("last_ownership_transfer_date"),
        c.text("ZONING").alias("zoning"), c.text("OWNER_CODE").alias("owner_code"),
    )


def clean_secured_roll(spark: SparkSession, tables: str) -> DataFrame:
    return _public(secured(spark, tables))


def clean_unsecured_roll(spark: SparkSession, tables: str) -> DataFrame:
    return _public(unsecured(spark, tables))


def clean_characteristics(spark: SparkSession, tables: str) -> DataFrame:
    return characteristics(spark, tables)


def clean_transfer_list(spark: SparkSession, tables: str) -> DataFrame:
    return sale_table(spark, tables)


def clean_tax_rates(spark: SparkSession, tables: str, county: str = "sacramento") -> DataFrame:
    return rate_plans.clean_tax_rates(raw_table(spark, tables, "rate_areas"), county)


def build_multifile_roll(spark: SparkSession, tables: str) -> DataFrame:
    return multifile_roll(spark, tables)


def standardize_situs_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Parcel key and standard situs address of every secured-roll row."""
    raw = raw_table(spark, tables, "secured_roll", columns=("MAPB", "PG", "PCL", "PSUB", "SITUS_NUMBER", "SITUS_STREET", "SITUS_CITY", "SITUS_ZIP"))
    apn = parcel_id([text(F.col(p)) for p in ("MAPB", "PG", "PCL", "PSUB")], SECURED_APN_WIDTHS)
    return raw.select(
        match_key(apn).alias("apn_normalized"),
        standard_address(F.col("SITUS_NUMBER"), F.col("SITUS_STREET"), F.col("SITUS_CITY"), "CA", F.col("SITUS_ZIP")).alias("address"),
    )


def route_valuation_approach(spark: SparkSession, tables: str) -> DataFrame:
    """Unit count and valuation approach from each secured parcel's land-use code."""
    raw = raw_table(spark, tables, "secured_roll", columns=("MAPB", "PG", "PCL", "PSUB", "LAND_USE_CODE"))
    apn = parcel_id([text(F.col(p)) for p in ("MAPB", "PG", "PCL", "PSUB")], SECURED_APN_WIDTHS)
    code = F.col("LAND_USE_CODE")
    return raw.select(match_key(apn).alias("apn_normalized"), text(code).alias("land_use_code"),
                      unit_count(code).alias("units"), route_sacramento(code).alias("valuation_approach"))


def decode_land_use_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Land-use description of each secured parcel by longest matching code prefix."""
    raw = raw_table(spark, tables, "secured_roll", columns=("MAPB", "PG", "PCL", "PSUB", "LAND_USE_CODE"))
    apn = parcel_id([text(F.col(p)) for p in ("MAPB", "PG", "PCL", "PSUB")], SECURED_APN_WIDTHS)
    return raw.select(match_key(apn).alias("apn_normalized"), text(F.col("LAND_USE_CODE")).alias("land_use_code"),
                      land_use_description(F.col("LAND_USE_CODE")).alias("land_use_desc"))


def classify_property_type(spark: SparkSession, tables: str) -> DataFrame:
    return placer.classify_property_type(raw_table(spark, tables, "asmt_master"), raw_table(spark, tables, "code_lists"))


def select_main_structure(spark: SparkSession, tables: str) -> DataFrame:
    return placer.select_main_structure(raw_table(spark, tables, "prop_chars"), raw_table(spark, tables, "code_lists"))


def decode_building_codes(spark: SparkSession, tables: str) -> DataFrame:
    return placer.decode_building_codes(raw_table(spark, tables, "prop_chars"), raw_table(spark, tables, "code_lists"))


def select_best_multifile_sale(spark: SparkSession, tables: str) -> DataFrame:
    return placer.select_best_multifile_sale(raw_table(spark, tables, "transfer_history"))


def total_certified_values(spark: SparkSession, tables: str) -> DataFrame:
    return placer.total_certified_values(raw_table(spark, tables, "certified_values"))


def resolve_community_city(spark: SparkSession, tables: str) -> DataFrame:
    return placer.resolve_community_city(raw_table(spark, tables, "asmt_master"))


# -------------------------------------------------------------- enrichment

def enrich_parcel_geometry(spark: SparkSession, tables: str) -> DataFrame:
    return _public(enrich.enrich_geometry(secured(spark, tables), shapes(spark, tables)))


def enrich_last_sale(spark: SparkSession, tables: str) -> DataFrame:
    return _public(enrich.enrich_last_sale(secured(spark, tables), sale_table(spark, tables)))


def enrich_tax_rates(spark: SparkSession, tables: str) -> DataFrame:
    return _public(enrich.enrich_tax_rates(secured(spark, tables), rate_rows(spark, tables, "sacramento")))


# ----------------------------------------------------------------- quality

def validate_secured_roll(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_secured_roll(secured(spark, tables))


def validate_unsecured_roll(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_unsecured_roll(unsecured(spark, tables))


def validate_multifile_roll(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_multifile_roll(multifile_roll(spark, tables))


def validate_sales(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_sales(sale_table(spark, tables))


def validate_characteristics(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_characteristics(characteristics(spark, tables))


def validate_rates(spark: SparkSession, tables: str, county: str = "sacramento") -> DataFrame:
    return rate_plans.validate_rates(rate_rows(spark, tables, county))


def reconcile_levies(spark: SparkSession, tables: str, county: str = "sacramento") -> DataFrame:
    return rate_plans.reconcile_levies(rate_rows(spark, tables, county))


def enrichment_coverage(spark: SparkSession, tables: str) -> DataFrame:
    roll = materialize(secured(spark, tables).select("apn_normalized", "tax_rate_area"))
    sales_ = sale_table(spark, tables)
    rates_ = rate_rows(spark, tables, "sacramento")
    return quality.enrichment_coverage(
        roll, characteristics(spark, tables), sales_, rates_,
        enrich.enrich_last_sale(roll, sales_), enrich.enrich_tax_rates(roll, rates_),
    )


def quarantine_unkeyed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Count unkeyed side-table rows per raw key; the rows themselves are written aside."""
    sources = {n: raw_table(spark, tables, n) for n in ("characteristics_roll", "transfer_list", "rate_areas")}
    sources = {n: df.select(*data_columns(df)) for n, df in sources.items()}
    return quality.quarantine_unkeyed_rows(sources, scratch_path(spark, "quarantine"))


def duplicate_parcel_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_parcel_report(_public(secured(spark, tables)))


def unmatched_side_keys(spark: SparkSession, tables: str) -> DataFrame:
    return quality.unmatched_side_keys(secured(spark, tables), characteristics(spark, tables),
                                       sale_table(spark, tables), shapes(spark, tables))


def orphan_rate_areas(spark: SparkSession, tables: str) -> DataFrame:
    return quality.orphan_rate_areas(
        {"sacramento": secured(spark, tables), "placer": multifile_roll(spark, tables)},
        {"sacramento": rate_rows(spark, tables, "sacramento"), "placer": rate_rows(spark, tables, "placer")},
    )


def geometry_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.geometry_quality_report(shapes(spark, tables))


# ----------------------------------------------------------------- reports

def assessed_value_by_rate_area(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.assessed_value_by_rate_area(secured(spark, tables))


def parcel_tax_estimate(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.parcel_tax_estimate(enrich.enrich_tax_rates(secured(spark, tables), rate_rows(spark, tables, "sacramento")))


def levy_revenue_by_levy(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.levy_revenue_by_levy(secured(spark, tables), rate_rows(spark, tables, "sacramento"))


def sales_ratio_study(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sales_ratio_study(enrich.enrich_last_sale(secured(spark, tables), sale_table(spark, tables)))


def price_per_sqft_by_neighborhood(spark: SparkSession, tables: str) -> DataFrame:
    roll = enrich.enrich_last_sale(secured(spark, tables), sale_table(spark, tables))
    return analytics.price_per_sqft_by_neighborhood(enrich.enrich_characteristics(roll, characteristics(spark, tables)))


def owner_portfolios(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.owner_portfolios(secured(spark, tables))


def top_owners_by_value(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.top_owners_by_value(secured(spark, tables))


def absentee_owner_parcels(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.absentee_owner_parcels(secured(spark, tables))


def approx_distinct_owners_by_rate_area(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_distinct_owners_by_rate_area(secured(spark, tables))


def approx_value_quantiles_by_approach(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_value_quantiles_by_approach(secured(spark, tables))


def stratified_audit_sample(spark: SparkSession, tables: str, seed: int = 20260115) -> DataFrame:
    return analytics.stratified_audit_sample(secured(spark, tables), seed)


def value_outliers_by_neighborhood(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.value_outliers_by_neighborhood(secured(spark, tables))


def roll_composition_summary(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.roll_composition_summary({"sacramento": secured(spark, tables), "placer": multifile_roll(spark, tables)})


def combine_county_rolls(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.combine_county_rolls(secured(spark, tables), multifile_roll(spark, tables))


def parcel_density_grid(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.parcel_density_grid(enrich.enrich_geometry(secured(spark, tables), shapes(spark, tables)))


def unsecured_at_secured_address(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.unsecured_at_secured_address(unsecured(spark, tables), standardize_situs_addresses(spark, tables))


def frequent_grantees(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.frequent_grantees(priced(spark, tables))


def group_sale_deals(spark: SparkSession, tables: str) -> DataFrame:
    return sales.group_sale_deals(priced(spark, tables))


def quick_resales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.quick_resales(priced(spark, tables))


def pending_reassessments(spark: SparkSession, tables: str, cutoff: dt.date = LIEN_CUTOFF) -> DataFrame:
    """Parcels sold since the lien cutoff and what a reassessment at the sale price would add."""
    roll = enrich.enrich_tax_rates(secured(spark, tables), rate_rows(spark, tables, "sacramento"))
    return sales.pending_reassessments(priced(spark, tables, cutoff=None), roll, cutoff)


def repeat_sales_price_index(spark: SparkSession, tables: str) -> DataFrame:
    return sales.repeat_sales_price_index(priced(spark, tables))


def group_sale_parcel_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return links.group_sale_parcel_clusters(priced(spark, tables))


def owner_entity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return links.owner_entity_clusters(secured(spark, tables))


def nearest_comparable_sales(spark: SparkSession, tables: str) -> DataFrame:
    return proximity.nearest_comparable_sales(secured(spark, tables), shapes(spark, tables), sale_table(spark, tables))


def over_assessed_parcels(spark: SparkSession, tables: str) -> DataFrame:
    """Homes assessed above what the nearest comparable sales suggest."""
    return proximity.over_assessed_parcels(secured(spark, tables), characteristics(spark, tables), nearest_comparable_sales(spark, tables))


# ------------------------------------------------------------ roll history

def parcel_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every parcel's curated row of each roll year, written by year and read back."""
    return history_with(spark, tables, raw_table(spark, tables, "secured_roll"))


def history_with(spark: SparkSession, tables: str, current: DataFrame) -> DataFrame:
    """The history whose last year is the raw roll `current`."""
    root = scratch_path(spark, "history")
    rates = history.yearly_rates([raw_table(spark, tables, "prior_rate_areas"), raw_table(spark, tables, "rate_areas")], "sacramento")
    history.write_history(
        history.versions(raw_table(spark, tables, "prior_rolls"), current, ROLL_YEAR, rates), root)
    return history.read_history(spark, root)


def yearly_roll_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Why the roll's assessed value changed from year to year."""
    return history.yearly_roll_changes(parcel_history(spark, tables))


def yearly_tax_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each parcel's tax change came from its value and how much from its rate."""
    return history.yearly_tax_changes(parcel_history(spark, tables))


# ---------------------------------------------------------------- learning

def automated_valuation_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted value of every secured parcel; the hold-out error is logged."""
    predicted, report = _valuation_model(spark, tables)
    log.info("valuation model hold-out: %s", report.first())
    return predicted


def valuation_model_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Hold-out error of the valuation model next to the neighbourhood-median baseline."""
    return _valuation_model(spark, tables)[1]


def _valuation_model(spark: SparkSession, tables: str):
    roll = secured(spark, tables)
    return models.automated_valuation_model(
        roll, sale_table(spark, tables), characteristics(spark, tables), proximity.parcel_points(shapes(spark, tables)))


def valuation_approach_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted approach for parcels without a land-use approach; hold-out accuracy is logged."""
    predicted, report = models.valuation_approach_classifier(secured(spark, tables), characteristics(spark, tables))
    log.info("approach classifier hold-out: %s", report.first())
    return predicted


def approach_classifier_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Hold-out accuracy of the approach classifier next to always predicting the most common approach."""
    return models.valuation_approach_classifier(secured(spark, tables), characteristics(spark, tables))[1]


# ---------------------------------------------------------------- curation

def write_curated_roll(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned secured roll as a curated partition and read it back."""
    return curate.write_curated_roll(stored_roll(spark, tables), scratch_path(spark, "curated"), "sacramento", ROLL_YEAR, "sacramento")


def curate_unsecured_roll(spark: SparkSession, tables: str) -> DataFrame:
    return curate.curate_unsecured_roll(unsecured(spark, tables), scratch_path(spark, "curated"))


def curate_multifile_roll(spark: SparkSession, tables: str) -> DataFrame:
    return curate.curate_multifile_roll(multifile_roll(spark, tables), shapes(spark, tables),
                                        rate_rows(spark, tables, "placer"), scratch_path(spark, "curated"))


def curate_secured_roll(spark: SparkSession, tables: str) -> DataFrame:
    """Clean, validate, enrich with geometry, characteristics, last sale and rates, and write."""
    return curate.curate_secured_roll(
        secured(spark, tables), scratch_path(spark, "curated"), shapes=shapes(spark, tables),
        characteristics=characteristics(spark, tables), sales=sale_table(spark, tables),
        rates=rate_rows(spark, tables, "sacramento"),
    )


def curate_all_sources(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Rebuild the curated rolls of all sources under `root`; a source that fails is reported and skipped."""
    root = root or scratch_path(spark, "curated")
    return curate.curate_all(spark, {
        "sacramento": lambda: curate.curate_secured_roll(
            secured(spark, tables), root, shapes=shapes(spark, tables), characteristics=characteristics(spark, tables),
            sales=sale_table(spark, tables), rates=rate_rows(spark, tables, "sacramento")),
        "sacramento_2026_unsecured": lambda: curate.curate_unsecured_roll(unsecured(spark, tables), root, source="sacramento_2026_unsecured"),
        "placer": lambda: curate.curate_multifile_roll(multifile_roll(spark, tables), shapes(spark, tables), rate_rows(spark, tables, "placer"), root),
    })


# --------------------------------------------------------------- streaming

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/checkpoint", f"{base}/table"


def stream_best_sale_per_parcel(spark: SparkSession, tables: str) -> DataFrame:
    """The transfer list streamed; each parcel's preferred sale kept current."""
    return best_sale_stream(spark, table_path(tables, "transfer_list"), *_stream_folders(spark, "best-sale"))


def stream_weekly_sales_volume(spark: SparkSession, tables: str) -> DataFrame:
    return weekly_sales_stream(spark, table_path(tables, "transfer_list"), *_stream_folders(spark, "weekly-sales"))


def stream_roll_upsert(spark: SparkSession, tables: str) -> DataFrame:
    return roll_upsert_stream(spark, table_path(tables, "secured_roll"), *_stream_folders(spark, "roll-upsert"))


def stream_validation_counts(spark: SparkSession, tables: str) -> DataFrame:
    return validation_count_stream(spark, table_path(tables, "secured_roll"), *_stream_folders(spark, "validation-counts"))


def stream_unposted_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded sales that never reached the roll; recordings and roll rows are streamed."""
    return unposted_sale_stream(spark, table_path(tables, "transfer_list"), table_path(tables, "secured_roll"), *_stream_folders(spark, "unposted-sales"))


def delivery_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Value columns of the secured roll that shifted since the year before, from one stored summary a year."""
    path = scratch_path(spark, "roll-summaries")
    closed = sacramento.clean_secured_roll(raw_table(spark, tables, "prior_rolls"), year_column=history.YEAR_COLUMN)
    for roll in (closed, secured(spark, tables)):
        drift.write_summaries(drift.summarize_years(roll), path)
    return drift.drift_report(spark, path)
