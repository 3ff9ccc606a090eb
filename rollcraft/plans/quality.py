"""Data-quality reports: rule gates, coverage, unkeyed rows, duplicates, orphans, shapes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import digits_key, match_key
from ..operators.geometry import wkb_summary
from ..operators.validation import duplicates, rule_report
from . import sacramento as sac

LIEN_CUTOFF = dt.date(2026, 1, 15)


def _negatives(columns) -> dict:
    return {f"negative_{c}": F.col(c) < 0 for c in columns}


def validate_secured_roll(roll: DataFrame) -> DataFrame:
    """Null key, null county and negative money on the cleaned secured roll."""
    rules = {"null_apn": F.col("apn").isNull(), "null_county": F.col("county").isNull(), **_negatives(sac.SECURED_MONEY)}
    return rule_report(roll, rules)


def validate_unsecured_roll(roll: DataFrame) -> DataFrame:
    """Null key, null county and negative money on the cleaned unsecured roll."""
    rules = {"null_apn": F.col("apn").isNull(), "null_county": F.col("county").isNull(), **_negatives(sac.UNSECURED_MONEY)}
    return rule_report(roll, rules)


def _sale_rules(cutoff: dt.date) -> dict:
    return {
        "sale_on_or_after_cutoff": F.col("last_sale_date") >= F.lit(cutoff),
        "group_id_on_single_sale": F.col("sale_group_id").isNotNull() & ~F.coalesce(F.col("is_group_sale"), F.lit(False)),
    }


def validate_multifile_roll(roll: DataFrame, county: str = "placer", cutoff: dt.date = LIEN_CUTOFF) -> DataFrame:
    """Key, county, duplicates, sale price, cutoff and group-id rules of the built roll."""
    rules = {
        "null_apn_normalized": F.col("apn_normalized").isNull(),
        "wrong_county": F.col("county").isNull() | (F.col("county") != county),
    }
    tail = {
        "nonpositive_sale_price": F.col("last_sale_price") <= 0,
        **_sale_rules(cutoff),
    }
    report = rule_report(roll, {**rules, **tail}, {"duplicate_apn": duplicates(F.col("apn"))})
    order = ["null_apn_normalized", "wrong_county", "duplicate_apn", *tail]
    return _ordered(report, order)


def validate_sales(sales: DataFrame, cutoff: dt.date = LIEN_CUTOFF) -> DataFrame:
    """Rules of the per-parcel sale table before it enriches a roll."""
    rules = {
        "null_apn": F.col("apn_normalized").isNull(),
        "null_sale_date": F.col("last_sale_date").isNull(),
        "nonpositive_price": F.col("last_sale_price") <= 0,
        **_sale_rules(cutoff),
    }
    report = rule_report(sales, rules, {"duplicate_apn": F.count("*") - F.count_distinct("apn_normalized")})
    return _ordered(report, ["null_apn", "duplicate_apn", "null_sale_date", "nonpositive_price",
                             "sale_on_or_after_cutoff", "group_id_on_single_sale"])


def _ordered(report: DataFrame, order) -> DataFrame:
    pos = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r), F.lit(i))])
    return report.orderBy(F.try_element_at(pos, F.col("rule")))


def validate_characteristics(characteristics: DataFrame) -> DataFrame:
    """Row count, keyed rows, and whether any key is usable (an empty table fails)."""
    return characteristics.agg(
        F.count("*").alias("rows"),
        F.count("apn_normalized").alias("keyed_rows"),
    ).withColumn("passed", F.col("keyed_rows") > 0)


def enrichment_coverage(roll: DataFrame, characteristics: DataFrame, sales: DataFrame, rates: DataFrame,
                        with_sale: DataFrame, with_rate: DataFrame) -> DataFrame:
    """One row of counts showing how much of the roll each enrichment covers.

    Each count is one small aggregation; the one-row results are stacked and
    folded together, so no join is needed.
    """
    names = ["roll_rows", "characteristic_parcels", "sale_rows", "parcels_with_sale", "rate_areas", "parcels_with_rate"]

    def one(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(*[(expr if n == name else F.lit(None).cast("long")).alias(n) for n in names])

    parts = [
        one("roll_rows", roll, F.count("*")),
        one("characteristic_parcels", characteristics, F.count_distinct("apn_normalized")),
        one("sale_rows", sales, F.count("*")),
        one("parcels_with_sale", with_sale, F.count("last_sale_price")),
        one("rate_areas", rates, F.count("*")),
        one("parcels_with_rate", with_rate, F.count("total_tax_rate_pct")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(n).cast("long").alias(n) for n in names])


def unkeyed_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw side-table rows whose join key is null after normalization.

    `tables` maps a source name to its raw frame: characteristics_roll and
    transfer_list are keyed by PARCEL_NUMBER, rate_areas by the digits of tra.
    """
    parts = []
    for name, df in tables.items():
        if name == "rate_areas":
            bad = digits_key(F.col("tra")).isNull()
            raw_key = F.col("tra")
        else:
            bad = match_key(F.col("PARCEL_NUMBER")).isNull()
            raw_key = F.col("PARCEL_NUMBER")
        parts.append(df.filter(bad).select(F.lit(name).alias("source_table"), raw_key.alias("raw_key"),
                                           F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("raw_row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_unkeyed_rows(tables: Mapping[str, DataFrame], quarantine_path: str | None = None) -> DataFrame:
    """Write unkeyed raw rows aside (when a path is given) and count them per raw key."""
    rows = unkeyed_rows(tables)
    if quarantine_path is not None:
        rows.write.mode("overwrite").partitionBy("source_table").parquet(quarantine_path)
        rows = rows.sparkSession.read.schema(rows.schema).parquet(quarantine_path)
    return rows.groupBy("source_table", "raw_key").agg(F.count("*").alias("row_count"))


def duplicate_parcel_report(roll: DataFrame) -> DataFrame:
    """Keys on more than one roll row, telling exact repeats from conflicting rows."""
    cols = [c for c in roll.columns if not c.startswith("_src_")]
    keyed = roll.filter(F.col("apn_normalized").isNotNull())
    out = keyed.groupBy("apn_normalized").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("distinct_rows"),
    ).filter(F.col("rows") > 1)
    return out.withColumn("conflicting", F.col("distinct_rows") > 1)


def unmatched_side_keys(roll: DataFrame, characteristics: DataFrame, sales: DataFrame, shapes: DataFrame) -> DataFrame:
    """Side-table parcel keys that match no key of the cleaned roll."""
    keys = roll.select("apn_normalized").filter(F.col("apn_normalized").isNotNull())
    sides = (
        characteristics.select(F.lit("characteristics").alias("source"), "apn_normalized")
        .unionByName(sales.select(F.lit("sales").alias("source"), "apn_normalized"))
        .unionByName(shapes.filter(F.length("apn") == 14).select(F.lit("shapes").alias("source"), F.col("apn").alias("apn_normalized")))
        .filter(F.col("apn_normalized").isNotNull())
        .distinct()
    )
    return sides.join(keys.distinct(), "apn_normalized", "left_anti").select("source", "apn_normalized")


def orphan_rate_areas(rolls: Mapping[str, DataFrame], rates: Mapping[str, DataFrame]) -> DataFrame:
    """Per county, roll rate areas that have no row in that county's rate table."""
    out = None
    for county, roll in rolls.items():
        used = roll.filter(F.col("tax_rate_area").isNotNull()).groupBy("tax_rate_area").agg(F.count("*").alias("rows"))
        known = rates[county].select("tax_rate_area")
        part = used.join(known, "tax_rate_area", "left_anti").select(F.lit(county).alias("county"), "tax_rate_area", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def geometry_quality_report(shapes: DataFrame) -> DataFrame:
    """Shape problems per (issue, apn) with the number of affected rows."""
    s = shapes.select("apn", "longitude", "latitude", wkb_summary(F.col("geometry")).alias("g"), F.col("geometry").isNull().alias("_null"))
    poly = F.col("g.geometry_type").isin("Polygon", "MultiPolygon")
    inside = (
        (F.col("longitude") >= F.col("g.min_x")) & (F.col("longitude") <= F.col("g.max_x"))
        & (F.col("latitude") >= F.col("g.min_y")) & (F.col("latitude") <= F.col("g.max_y"))
    )
    issues = F.array_compact(F.array(
        F.when(F.col("_null"), F.lit("null_geometry")),
        F.when(~F.col("_null") & F.col("g.decodable") & ~poly, F.lit("not_polygon")),
        F.when(~F.col("_null") & ~F.col("g.decodable"), F.lit("undecodable")),
        F.when(F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit("null_coordinate")),
        F.when(poly & F.col("g.min_x").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & ~inside,
               F.lit("point_outside")),
    ))
    per_row = s.select("apn", F.explode(issues).alias("issue")).groupBy("issue", "apn").agg(F.count("*").alias("rows"))
    repeated = (shapes.groupBy("apn").agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
                .select(F.lit("repeated_apn").alias("issue"), "apn", "rows"))
    return per_row.unionByName(repeated)
