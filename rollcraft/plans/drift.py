"""Which value columns of a roll shifted since the year before, from a small summary kept of each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE_COLUMNS = ("land_value", "improvement_value", "fixture_value", "personal_property_value",
                 "total_assessed_value", "homeowner_exemption", "other_exemption")
#: Size of a quantile sketch: ranks are off by about 0.1 % and a sketch takes some 50 KB.
SKETCH_K = 4000
POINTS = 500


def summarize_years(rolls: DataFrame) -> DataFrame:
    """(roll_year, column_name, rows, filled, sketch) of cleaned rolls; rows without a year are left out."""
    parts = [x for c in VALUE_COLUMNS for x in (F.count(c).alias(f"{c}_filled"), F.kll_sketch_agg_bigint(c, SKETCH_K).alias(f"{c}_sketch"))]
    by_year = rolls.filter(F.col("roll_year").isNotNull()).groupBy("roll_year").agg(F.count("*").alias("rows"), *parts)
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_filled").alias("filled"), F.col(f"{c}_sketch").alias("sketch")) for c in VALUE_COLUMNS])
    return by_year.select("roll_year", "rows", F.inline(columns))


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries by roll year; only the years that are delivered are replaced."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("roll_year").parquet(path)


def drift_report(spark: SparkSession, path: str, threshold: float = 0.1) -> DataFrame:
    """Per year and column: shares of nulls, and the largest gap between the two years' distributions of amounts.

    Only stored summaries are read.  Years without the year before have no rows;
    the gap is null if either year has no amounts.
    """
    now = spark.read.parquet(path).withColumn("roll_year", F.col("roll_year").cast("long"))
    before = now.select((F.col("roll_year") + 1).alias("roll_year"), "column_name", *[F.col(c).alias(f"old_{c}") for c in ("rows", "filled", "sketch")])
    shares = F.array(*[F.lit((k + 0.5) / POINTS) for k in range(POINTS)])
    both = now.join(before, ["roll_year", "column_name"])
    # Evenly spread quantiles stand for the amounts of a year, and the gap is largest at one of them.
    filled = (F.col("filled") > 0) & (F.col("old_filled") > 0)
    spread = both.filter(filled).select("roll_year", "column_name", F.kll_sketch_get_quantile_bigint("sketch", shares).alias("new"), F.kll_sketch_get_quantile_bigint("old_sketch", shares).alias("old"))
    amounts = spread.select("*", F.explode(F.array_distinct(F.concat("new", "old"))).alias("amount"))

    def up_to_amount(quantiles: str) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= F.col("amount"))) / POINTS

    gaps = amounts.groupBy("roll_year", "column_name").agg(F.max(F.abs(up_to_amount("new") - up_to_amount("old"))).alias("drift"))
    return both.join(gaps, ["roll_year", "column_name"], "left").select(
        "roll_year", "column_name", (1 - F.col("filled") / F.col("rows")).alias("null_share"), (1 - F.col("old_filled") / F.col("old_rows")).alias("previous_null_share"),
        "drift", (F.col("drift") > threshold).alias("shifted"))
