"""Batch lookups against curated rolls: by parcel number and by address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import standard_address
from ..functions.keys import match_key


def combine_rolls(*rolls: DataFrame) -> DataFrame:
    """Rolls stacked by column name; columns a roll lacks are null."""
    out = rolls[0]
    for r in rolls[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out


def lookup_by_parcel_id(curated: DataFrame, requests: DataFrame) -> DataFrame:
    """Roll rows for requested parcel numbers in any format (spaces, dashes, case).

    The request key is the number's ASCII letters and digits upper-cased; key
    length separates secured (14) from unsecured (18) parcels by itself.
    """
    req = requests.select("request", match_key(F.col("request")).alias("request_key")).filter(F.col("request_key").isNotNull())
    rows = curated.select(F.col("apn_normalized").alias("request_key"), "roll_type", "apn", "total_assessed_value")
    return req.join(rows, "request_key").select("request", "request_key", "roll_type", "apn", "total_assessed_value")


def lookup_by_address(addresses: DataFrame, requests: DataFrame, state: str = "CA") -> DataFrame:
    """Roll parcels whose standard address equals the standardized request address.

    `addresses`: apn_normalized, address.  `requests`: request_id, number,
    street, city, zip.
    """
    req = requests.select(
        "request_id",
        standard_address(F.col("number"), F.col("street"), F.col("city"), state, F.col("zip")).alias("address"),
    ).filter(F.col("address").isNotNull())
    roll = addresses.filter(F.col("address").isNotNull()).select("address", "apn_normalized")
    return req.join(roll, "address").select("request_id", "address", "apn_normalized")


def unsecured_at_secured_address(unsecured: DataFrame, secured_addresses: DataFrame) -> DataFrame:
    """Unsecured accounts matched to secured parcels at the same standard address."""
    u = unsecured.filter(F.col("address").isNotNull()).select(F.col("apn").alias("unsecured_apn"), "address")
    s = secured_addresses.filter(F.col("address").isNotNull()).select("apn_normalized", "address")
    return u.join(s, "address").select("unsecured_apn", "apn_normalized", "address")
