"""Assessment reports over cleaned and enriched rolls.

All are aggregations with map-side combining.  Medians are exact and come from
`rank_within_groups`, so a neighbourhood holding a large share of the roll is
spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import collapse_spaces, upper_key
from ..operators.ordering import first_per_key
from ..operators.ranks import GROUP_SIZE, RANK, group_medians, rank_within_groups
from ..session import materialize
from ..sources.tables import carry_order


def _join_null_safe(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def net_value() -> Column:
    """Assessed value less both exemptions (missing exemptions count 0), floored at 0."""
    net = F.col("total_assessed_value") - F.coalesce(F.col("homeowner_exemption"), F.lit(0)) - F.coalesce(F.col("other_exemption"), F.lit(0))
    return F.when(F.col("total_assessed_value").isNotNull(), F.greatest(net, F.lit(0)))


def assessed_value_by_rate_area(roll: DataFrame) -> DataFrame:
    """Rows, parcels, assessed value and homeowner exemptions per rate area."""
    return roll.groupBy("tax_rate_area").agg(
        F.count("*").alias("rows"),
        F.count_distinct("apn_normalized").alias("parcels"),
        F.sum("total_assessed_value").alias("total_assessed_value"),
        F.count_if(F.col("homeowner_exemption") > 0).alias("exempt_homes"),
    )


def parcel_tax_estimate(with_rates: DataFrame) -> DataFrame:
    """Each parcel's net value and estimated ad valorem tax (rounded half even to cents)."""
    net = net_value()
    return with_rates.select(
        "apn_normalized", "tax_rate_area", net.alias("net_value"), "total_tax_rate_pct",
        F.bround(net * F.col("total_tax_rate_pct") / 100, 2).alias("estimated_tax"),
    )


def levy_revenue_by_levy(roll: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue per named levy: net values are summed per area before meeting the levies.

    The roll is reduced to one row per rate area first, so the join with the
    exploded levy lists is as small as the rate table.
    """
    per_area = roll.filter(net_value().isNotNull()).groupBy("tax_rate_area").agg(
        F.count("*").alias("_rows"), F.sum(net_value().cast("double")).alias("_net"))
    levies = rates.select("tax_rate_area", F.explode("levies").alias("levy")).select(
        "tax_rate_area", F.col("levy.name").alias("levy_name"), F.col("levy.rate_pct").alias("rate_pct"))
    j = per_area.join(levies, "tax_rate_area")
    return j.groupBy("levy_name").agg(
        F.count_distinct("tax_rate_area").alias("areas"),
        F.sum("_rows").cast("long").alias("parcels"),
        F.sum(F.col("_net") * F.col("rate_pct") / 100).alias("revenue"),
    )


def sales_ratio_study(with_sales: DataFrame) -> DataFrame:
    """Median assessment ratio, coefficient of dispersion and price-related differential per neighbourhood."""
    rows = with_sales.filter(
        (F.col("is_group_sale") == F.lit(False)) & (F.col("last_sale_price") > 0) & F.col("total_assessed_value").isNotNull()
    ).select("neighborhood", "total_assessed_value", "last_sale_price",
             (F.col("total_assessed_value") / F.col("last_sale_price")).alias("ratio"))
    rows = materialize(rows)
    med = group_medians(rows, ["neighborhood"], "ratio", "median_ratio").drop("_n")
    j = _join_null_safe(rows, med, ["neighborhood"])
    return j.groupBy("neighborhood").agg(
        F.count("*").alias("sales"),
        F.first("median_ratio").alias("median_ratio"),
        F.try_divide(100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))), F.first("median_ratio")).alias("cod"),
        F.try_divide(F.avg("ratio"), F.try_divide(F.sum("total_assessed_value"), F.sum("last_sale_price"))).alias("prd"),
    )


def price_per_sqft_by_neighborhood(with_sales_and_buildings: DataFrame) -> DataFrame:
    """Median, minimum and maximum sale price per living square foot per neighbourhood."""
    rows = with_sales_and_buildings.filter(
        (F.col("is_group_sale") == F.lit(False)) & (F.col("last_sale_price") > 0) & (F.col("living_area_sqft") > 0)
    ).select("neighborhood", (F.col("last_sale_price") / F.col("living_area_sqft")).alias("ppsf"))
    rows = materialize(rows)
    med = group_medians(rows, ["neighborhood"], "ppsf", "median_ppsf").drop("_n")
    agg = rows.groupBy("neighborhood").agg(F.count("*").alias("sales"), F.min("ppsf").alias("min_ppsf"), F.max("ppsf").alias("max_ppsf"))
    j = _join_null_safe(agg, med, ["neighborhood"])
    return j.select("neighborhood", "sales", "median_ppsf", "min_ppsf", "max_ppsf")


def owner_key() -> Column:
    """Owner names are clean text by now, so an owner called None or NA stays an owner."""
    return collapse_spaces(F.upper(F.col("owner_name")))


def owner_totals(roll: DataFrame) -> DataFrame:
    """Per owner key: distinct parcels, their value (each parcel's first row) and rate areas."""
    owned = materialize(roll.filter(F.col("owner_name").isNotNull()).select(
        owner_key().alias("owner_key"), "apn_normalized", "total_assessed_value", "tax_rate_area", *carry_order(roll)))
    firsts = first_per_key(owned.filter(F.col("apn_normalized").isNotNull()).drop("tax_rate_area"), ["owner_key", "apn_normalized"])
    values = firsts.groupBy("owner_key").agg(
        F.count("*").alias("parcels"), F.sum("total_assessed_value").alias("total_assessed_value"))
    areas = owned.groupBy("owner_key").agg(F.count_distinct("tax_rate_area").alias("rate_areas"))
    return values.join(areas, "owner_key")


def owner_portfolios(roll: DataFrame) -> DataFrame:
    """Owners of two or more distinct parcels with parcel count, value and rate areas."""
    return owner_totals(roll).filter(F.col("parcels") >= 2).select("owner_key", "parcels", "total_assessed_value", "rate_areas")


def top_owners_by_value(roll: DataFrame, n: int = 100) -> DataFrame:
    """The `n` owners with the largest total assessed value (a top-n report)."""
    top = owner_totals(roll).orderBy(F.col("total_assessed_value").desc_nulls_last(), F.col("owner_key").asc()).limit(n)
    w = Window.orderBy(F.col("total_assessed_value").desc_nulls_last(), F.col("owner_key").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "owner_key", "parcels", "total_assessed_value")


def absentee_owner_parcels(roll: DataFrame) -> DataFrame:
    """Parcels whose mailing address (street or ZIP) is not the property itself."""
    m = collapse_spaces(F.upper(F.col("mail_address")))
    s = collapse_spaces(F.upper(F.concat_ws(" ", F.col("situs_number"), F.col("situs_street"))))
    mz = F.regexp_replace(F.col("mail_zip"), "[^0-9]", "").substr(1, 5)
    sz = F.regexp_replace(F.col("situs_zip"), "[^0-9]", "").substr(1, 5)
    mz, sz = F.when(mz != "", mz), F.when(sz != "", sz)
    same = F.coalesce(m == s, F.lit(False)) & F.coalesce(mz == sz, F.lit(False))
    return roll.filter(F.col("mail_address").isNotNull() & ~same).select(
        "apn_normalized", "owner_name", "mail_address", "mail_city", "mail_state")


def approx_distinct_owners_by_rate_area(roll: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct owners per rate area from a theta sketch: exact below 2^lg_entries, ~1/sqrt(2^lg) error above."""
    owned = roll.select("tax_rate_area", owner_key().alias("owner_key")).filter(F.col("owner_key").isNotNull())
    return owned.groupBy("tax_rate_area").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("owner_key", lg_entries)).cast("long").alias("owners_estimate"))


def approx_value_quantiles_by_approach(roll: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of assessed value per approach (bounded-memory sketch)."""
    rows = roll.filter(F.col("total_assessed_value").isNotNull())
    q = F.percentile_approx("total_assessed_value", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("valuation_approach").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("valuation_approach", "n", *[F.col("_q")[i].cast("long").alias(f"p{p}") for i, p in enumerate((10, 50, 90))])


def stratified_audit_sample(roll: DataFrame, seed: int = 20260115, fraction: float = 0.01) -> DataFrame:
    """ceil(fraction x stratum) distinct parcels per approach (at least one), chosen by seeded hash.

    Ranking uses `rank_within_groups`, so a stratum holding most parcels is
    still spread over many tasks.
    """
    parcels = first_per_key(
        roll.filter(F.col("apn_normalized").isNotNull()).select("apn_normalized", "valuation_approach", "total_assessed_value", *carry_order(roll)),
        "apn_normalized",
    ).select("apn_normalized", "valuation_approach", "total_assessed_value",
             F.xxhash64("apn_normalized", F.lit(seed)).alias("_h"))
    ranked = rank_within_groups(parcels, ["valuation_approach"], [F.col("_h"), F.col("apn_normalized")])
    quota = F.greatest(F.lit(1), F.ceil(F.col(GROUP_SIZE) * F.lit(fraction)))
    return ranked.filter(F.col(RANK) <= quota).select("valuation_approach", "apn_normalized", "total_assessed_value")


def frequent_grantees(priced: DataFrame, n: int = 20, tracked: int = 10000) -> DataFrame:
    """The `n` buyers on the most priced transfers, from a frequent-items sketch."""
    keys = priced.select(upper_key(F.col("_grantee_raw")).alias("grantee_key")).filter(F.col("grantee_key").isNotNull())
    top = keys.agg(F.expr(f"approx_top_k(grantee_key, {int(n)}, {int(tracked)})").alias("_top"))
    return top.select(F.explode("_top").alias("t")).select(
        F.col("t.item").alias("grantee_key"), F.col("t.count").cast("long").alias("transfers_estimate"))


def value_outliers_by_neighborhood(roll: DataFrame, min_parcels: int = 10, threshold: float = 3.5) -> DataFrame:
    """Parcels with |robust z| of log value above `threshold` in neighbourhoods of `min_parcels` or more."""
    parcels = first_per_key(
        roll.filter((F.col("total_assessed_value") > 0) & F.col("apn_normalized").isNotNull())
        .select("apn_normalized", "neighborhood", "total_assessed_value", *carry_order(roll)),
        "apn_normalized",
    ).select("apn_normalized", "neighborhood", "total_assessed_value", F.ln("total_assessed_value").alias("x"))
    parcels = materialize(parcels)
    med = group_medians(parcels, ["neighborhood"], "x", "med").filter(F.col("_n") >= min_parcels).drop("_n")
    dev = materialize(_join_null_safe(parcels, med, ["neighborhood"]).withColumn("dev", F.abs(F.col("x") - F.col("med"))))
    mad = group_medians(dev, ["neighborhood"], "dev", "mad").drop("_n")
    j = _join_null_safe(dev, mad, ["neighborhood"])
    z = F.when(F.col("mad") != 0, (F.col("x") - F.col("med")) / (F.lit(1.4826) * F.col("mad")))
    return j.select("apn_normalized", "neighborhood", "total_assessed_value", z.alias("z")).filter(F.abs(F.col("z")) > threshold)


def roll_composition_summary(rolls: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, value and share of rows per (county, valuation approach)."""
    stacked = None
    for county, roll in rolls.items():
        part = roll.select(F.lit(county).alias("county"), "valuation_approach", "total_assessed_value")
        stacked = part if stacked is None else stacked.unionByName(part)
    agg = stacked.groupBy("county", "valuation_approach").agg(
        F.count("*").alias("rows"), F.sum("total_assessed_value").alias("total_assessed_value"))
    return agg.withColumn("share_of_rows", F.col("rows") / F.sum("rows").over(Window.partitionBy("county")))


COMBINED_COLUMNS = (
    "county", "roll_type", "roll_year", "apn", "apn_normalized", "address", "tax_rate_area",
    "land_use_code", "valuation_approach", "land_value", "improvement_value", "total_assessed_value", "owner_name",
)


def combine_county_rolls(*rolls: DataFrame) -> DataFrame:
    """Stack rolls by column name into one table of the shared columns."""
    out = None
    for r in rolls:
        part = r.select(*COMBINED_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def parcel_density_grid(with_geometry: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Parcels and assessed value per grid cell of `cell_deg` degrees."""
    pts = with_geometry.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("apn_normalized").isNotNull())
    first = first_per_key(pts.select("apn_normalized", "longitude", "latitude", "total_assessed_value", *carry_order(with_geometry)), "apn_normalized")
    cells = first.select(
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("cell_x"),
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("cell_y"),
        "total_assessed_value",
    )
    return cells.groupBy("cell_x", "cell_y").agg(F.count("*").alias("parcels"), F.sum("total_assessed_value").alias("total_assessed_value"))

