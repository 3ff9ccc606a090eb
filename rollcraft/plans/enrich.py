"""Enrichment of a cleaned roll with side tables, in a fixed order.

Every enrichment is an add-only left join against a side reduced to one row
per key, so the roll's rows and columns are never replaced.  Geometry joins
the compact WKB and converts it to GeoJSON after the join, so the shuffle
carries bytes, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.geometry import geojson
from ..operators.joins import add_only_left_join
from ..operators.ordering import first_per_key
from ..sources.tables import carry_order

SHAPE_COLUMNS = ("apn", "longitude", "latitude", "geometry")
RATE_COLUMNS = ("tax_rate_area", "total_tax_rate_pct", "tax_rate_components")


def first_shape_per_parcel(shapes: DataFrame) -> DataFrame:
    """One shape row per apn: the first delivered, reading only the four shape columns."""
    rows = shapes.select(*SHAPE_COLUMNS, *carry_order(shapes))
    return first_per_key(rows.filter(F.col("apn").isNotNull()), "apn").select(*SHAPE_COLUMNS)


def enrich_geometry(roll: DataFrame, shapes: DataFrame, key: str = "apn_normalized") -> DataFrame:
    """Add longitude, latitude and GeoJSON geometry; the shape apn is matched as delivered."""
    side = first_shape_per_parcel(shapes).withColumnRenamed("geometry", "_wkb")
    joined = add_only_left_join(roll, side, key, right_key="apn")
    if "_wkb" not in joined.columns:
        return joined
    cols = [c for c in joined.columns if c != "_wkb"]
    if "geometry" in {c.lower() for c in roll.columns}:
        return joined.select(*cols)
    return joined.select(*cols, geojson("_wkb").alias("geometry"))


def enrich_characteristics(roll: DataFrame, characteristics: DataFrame, key: str = "apn_normalized") -> DataFrame:
    """Add building characteristics (one row per parcel key)."""
    return add_only_left_join(roll, characteristics, key, right_key="apn_normalized")


def enrich_last_sale(roll: DataFrame, sales: DataFrame, key: str = "apn_normalized") -> DataFrame:
    """Add each parcel's preferred sale; parcels without one get nulls."""
    return add_only_left_join(roll, sales, key, right_key="apn_normalized")


def enrich_tax_rates(roll: DataFrame, rates: DataFrame, key: str = "tax_rate_area") -> DataFrame:
    """Fan each rate area's total rate and levies out to its parcels."""
    return add_only_left_join(roll, rates.select(*RATE_COLUMNS), key, right_key="tax_rate_area")
