"""Connected components of links between nodes, and of nodes that share groups.

Links are rewired until every node points straight at the smallest node of its
component.  One half of a step hangs the larger neighbours of each node on its
smallest neighbour, the other half does so with the node itself and its smaller
neighbours.  Paths shrink geometrically, so a chain of n links takes about log(n)
steps.  Members of a group are linked to the group's smallest member only, never
pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _larger_on_smallest(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")


def _self_on_smallest(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; `links` point at smaller nodes."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").unionByName(least.select("a", F.col("least").alias("b")))


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another in `links` (a, b).

    `component` is the smallest node that can be reached.  Nulls and links of a
    node to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _self_on_smallest(_larger_on_smallest(links).distinct()).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    `memberships` holds (node, group) rows; nulls are ignored.  Comparison is
    Spark's ordering of the node column (binary order for strings).
    """
    checkpoint_dir(memberships.sparkSession)
    members = memberships.select(F.col(node).alias("a"), F.col(group).alias("grp")).filter("a IS NOT NULL AND grp IS NOT NULL").distinct().checkpoint()
    links = members.join(members.groupBy("grp").agg(F.min("a").alias("b")), "grp").select("a", "b")
    found = linked_components(links)
    return members.select("a").distinct().join(found, F.col("a") == F.col("node"), "left").select(F.col("a").alias(node), F.coalesce("component", "a").alias("component"))
