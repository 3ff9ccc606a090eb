"""Sale-history reports: group deals, quick resales, price index, as-of lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import best_per_key, first_per_key
from ..operators.ranks import RANK, rank_within_groups
from ..sources.tables import ORDER_FILE, ORDER_ROW, carry_order
from .sacramento import SALE_COLUMNS, best_sales, sale_preference


def group_sale_deals(priced: DataFrame) -> DataFrame:
    """One row per multi-parcel deal: date, parcels, rows, whole-deal price, price per parcel."""
    deals = priced.filter(F.col("is_group_sale")).groupBy("sale_group_id").agg(
        F.min("last_sale_date").alias("sale_date"),
        F.count_distinct("apn_normalized").alias("parcels"),
        F.count("*").alias("rows"),
        F.max("last_sale_price").alias("deal_price"),
    )
    return deals.withColumn("price_per_parcel", F.col("deal_price") / F.col("parcels"))


def consecutive_sales(priced: DataFrame) -> DataFrame:
    """Pairs of a parcel's consecutive individual sales (distinct by date and price).

    Sales are ranked per parcel with `rank_within_groups` and each rank is
    joined to the next on (parcel, rank), so a parcel with very many sales is
    spread over many tasks.
    """
    sales = priced.filter(~F.col("is_group_sale")).select("apn_normalized", "last_sale_date", "last_sale_price").distinct()
    ranked = rank_within_groups(sales, ["apn_normalized"], [F.col("last_sale_date"), F.col("last_sale_price")])
    a = ranked.select("apn_normalized", F.col(RANK).alias("_r"), F.col("last_sale_date").alias("first_date"),
                      F.col("last_sale_price").alias("first_price"))
    b = ranked.select("apn_normalized", (F.col(RANK) - 1).alias("_r"), F.col("last_sale_date").alias("second_date"),
                      F.col("last_sale_price").alias("second_price"))
    pairs = a.join(b, ["apn_normalized", "_r"]).drop("_r")
    return pairs.withColumn("days", F.datediff("second_date", "first_date").cast("long"))


def pending_reassessments(priced: DataFrame, roll: DataFrame, cutoff: dt.date) -> DataFrame:
    """Parcels sold since the lien cutoff, with the value and tax that a reassessment at the price adds.

    `priced` are priced sales of any date; `roll` has tax rates, and its first row per parcel counts.
    A group sale's price is for the whole deal, so it adds no value to a single parcel.
    """
    sold = best_sales(priced.filter(F.col("last_sale_date") >= F.lit(cutoff)))
    parcels = first_per_key(
        roll.filter(F.col("apn_normalized").isNotNull()).select("apn_normalized", "total_assessed_value", "total_tax_rate_pct", *carry_order(roll)),
        "apn_normalized")
    added = F.when(~F.col("is_group_sale"), F.col("last_sale_price") - F.col("total_assessed_value"))
    return sold.join(parcels, "apn_normalized").select(
        "apn_normalized", F.col("last_sale_date").alias("sale_date"), F.col("last_sale_price").alias("sale_price"), "is_group_sale",
        "total_assessed_value", added.alias("added_value"), (added * F.col("total_tax_rate_pct") / 100).alias("added_tax"))


def quick_resales(priced: DataFrame, max_days: int = 365) -> DataFrame:
    """Consecutive individual sales of a parcel 1 to `max_days` days apart."""
    pairs = consecutive_sales(priced).filter(F.col("days").between(1, max_days))
    return pairs.select("apn_normalized", "first_date", "first_price", "second_date", "second_price", "days",
                        (F.col("second_price") - F.col("first_price")).alias("price_change"))


def repeat_sales_price_index(priced: DataFrame) -> DataFrame:
    """Monthly index exp(L[month]) by least squares over repeat-sale pairs.

    The pairs are reduced on the executors to the normal equations, one entry
    per pair of months, so what reaches the driver is bounded by the number of
    months squared, not by the number of sales.
    """
    import numpy as np

    spark = priced.sparkSession
    pairs = consecutive_sales(priced).filter(F.col("days") > 0).select(
        F.trunc("first_date", "month").alias("m1"), F.trunc("second_date", "month").alias("m2"),
        F.ln(F.col("second_price") / F.col("first_price")).alias("y"),
    ).filter(F.col("m1") != F.col("m2"))
    entries = pairs.select(F.explode(F.array(
        F.struct(F.col("m2").alias("i"), F.col("m2").alias("j"), F.lit(1.0).alias("a"), F.col("y").alias("b")),
        F.struct(F.col("m1").alias("i"), F.col("m1").alias("j"), F.lit(1.0).alias("a"), (-F.col("y")).alias("b")),
        F.struct(F.col("m1").alias("i"), F.col("m2").alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("b")),
        F.struct(F.col("m2").alias("i"), F.col("m1").alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("b")),
    )).alias("e")).groupBy(F.col("e.i").alias("i"), F.col("e.j").alias("j")).agg(
        F.sum("e.a").alias("a"), F.sum("e.b").alias("b"), F.count("*").alias("n"))
    rows = entries.collect()
    schema = "month date, pairs_touching bigint, index double"
    if not rows:
        return spark.createDataFrame([], schema)
    months = sorted({r["i"] for r in rows} | {r["j"] for r in rows})
    pos = {m: k for k, m in enumerate(months)}
    # Months reachable from the earliest month through pairs.
    parent = list(range(len(months)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["i"] != r["j"]:
            parent[find(pos[r["i"]])] = find(pos[r["j"]])
    base = 0
    linked = [k for k in range(len(months)) if find(k) == find(base)]
    idx = {k: t for t, k in enumerate(linked)}
    size = len(linked)
    a = np.zeros((size, size))
    b = np.zeros(size)
    touching = np.zeros(size, dtype=np.int64)
    for r in rows:
        i, j = pos[r["i"]], pos[r["j"]]
        if i in idx and j in idx:
            a[idx[i], idx[j]] += r["a"]
            if i == j:
                b[idx[i]] += r["b"]
                touching[idx[i]] += r["n"]
    levels = np.zeros(size)
    if size > 1:
        sol, *_ = np.linalg.lstsq(a[1:, 1:], b[1:], rcond=None)
        levels[1:] = sol
    out = [(months[k], int(touching[idx[k]]), float(np.exp(levels[idx[k]]))) for k in linked]
    return spark.createDataFrame(out, schema)


def sale_as_of_date(priced_all: DataFrame, requests: DataFrame) -> DataFrame:
    """For each (apn_normalized, as_of_date) request, the preferred sale strictly before that date.

    An as-of join without pairing every request with every sale: sales are first
    reduced to the best one per (parcel, date, kind), so a parcel contributes at
    most one row per calendar day and kind.  Requests and sales are then merged
    in date order per parcel and a running "last seen" picks, for each request,
    the latest individual sale (or, failing that, the latest group sale) before it.
    """
    daily = best_per_key(
        priced_all.select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW),
        ["apn_normalized", "last_sale_date", "is_group_sale"],
        sale_preference(),
    )
    payload = F.struct(*[F.col(c) for c in SALE_COLUMNS if c != "apn_normalized"])
    sale_events = daily.select(
        "apn_normalized", F.col("last_sale_date").alias("_t"), F.lit(1).alias("_kind"),
        F.when(~F.col("is_group_sale"), payload).alias("_single"),
        F.when(F.col("is_group_sale"), payload).alias("_group"),
    )
    req = requests.select("apn_normalized", "as_of_date").filter(F.col("apn_normalized").isNotNull() & F.col("as_of_date").isNotNull()).distinct()
    req_events = req.select("apn_normalized", F.col("as_of_date").alias("_t"), F.lit(0).alias("_kind"),
                            F.lit(None).cast(sale_events.schema["_single"].dataType).alias("_single"),
                            F.lit(None).cast(sale_events.schema["_group"].dataType).alias("_group"))
    events = sale_events.unionByName(req_events)
    # Requests sort before sales of the same day, so only earlier days count.
    w = Window.partitionBy("apn_normalized").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    seen = events.select(
        "apn_normalized", "_t", "_kind",
        F.last("_single", ignorenulls=True).over(w).alias("_s"),
        F.last("_group", ignorenulls=True).over(w).alias("_g"),
    ).filter(F.col("_kind") == 0)
    pick = F.coalesce(F.col("_s"), F.col("_g"))
    out = seen.filter(pick.isNotNull()).select("apn_normalized", F.col("_t").alias("as_of_date"), pick.alias("_p"))
    return out.select("apn_normalized", "as_of_date", *[F.col(f"_p.{c}").alias(c) for c in SALE_COLUMNS if c != "apn_normalized"])
