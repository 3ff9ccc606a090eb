"""Linked parcels: group-deal clusters and common-owner entities (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import collapse_spaces
from ..operators.graph import connected_components


def group_sale_parcel_clusters(priced: DataFrame) -> DataFrame:
    """Parcels linked transitively by shared group deals, with cluster size and deal count.

    A parcel whose group sales have no id is a cluster of its own with no known deals.
    """
    members = priced.filter(F.col("is_group_sale") & F.col("apn_normalized").isNotNull()).select("apn_normalized", "sale_group_id")
    own = F.concat(F.lit("p:"), F.col("apn_normalized"))
    links = members.select("apn_normalized", F.explode(F.array(own, F.concat(F.lit("g:"), F.col("sale_group_id")))).alias("link"))
    comp = connected_components(links, "apn_normalized", "link")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    deals = members.join(comp, "apn_normalized").groupBy("component").agg(F.count_distinct("sale_group_id").alias("deals"))
    out = comp.join(sizes, "component").join(deals, "component")
    return out.select("apn_normalized", F.col("component").alias("cluster_id"), "cluster_size", "deals")


def owner_entity_clusters(roll: DataFrame) -> DataFrame:
    """Parcels linked by the same owner name or the same mailing address, as entities."""
    keyed = roll.filter(F.col("apn_normalized").isNotNull())
    owner = collapse_spaces(F.upper(F.col("owner_name")))
    zip5 = F.regexp_replace(F.col("mail_zip"), "[^0-9]", "").substr(1, 5)
    mail = F.when(F.col("mail_address").isNotNull(),
                  F.concat_ws("|", collapse_spaces(F.upper(F.col("mail_address"))), F.coalesce(zip5, F.lit(""))))
    members = keyed.select("apn_normalized", F.explode(F.array(
        F.when(owner.isNotNull(), F.concat(F.lit("o:"), owner)),
        F.when(mail.isNotNull(), F.concat(F.lit("m:"), mail)),
        F.concat(F.lit("p:"), F.col("apn_normalized")),
    )).alias("link")).filter(F.col("link").isNotNull())
    comp = connected_components(members, "apn_normalized", "link")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select("apn_normalized", F.col("component").alias("cluster_id"), "cluster_size")
