"""Connected components of the user-id / player-id graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.operators.components import connected_components, with_roots


def identity_edges(*links: DataFrame) -> DataFrame:
    """Distinct (user_id, player_id) links with both ids present."""
    out = None
    for df in links:
        e = df.select("user_id", "player_id").where(F.col("user_id").isNotNull() & F.col("player_id").isNotNull())
        out = e if out is None else out.unionByName(e)
    return out.distinct()


def identity_groups(edges: DataFrame) -> DataFrame:
    """Label every user and player with the smallest user id of its component.

    Chains of shared ids may have any length.  Returns (kind, node, component, size).
    """
    # Users sort before players, so the smallest node of a component is a user.
    tagged = edges.select(F.concat(F.lit("1"), "user_id").alias("user"), F.concat(F.lit("2"), "player_id").alias("player"))
    labels = with_roots(connected_components(tagged, "user", "player"))
    nodes = labels.select(
        F.when(F.col("node").startswith("1"), "user").otherwise("player").alias("kind"),
        F.substr("node", F.lit(2)).alias("node"),
        F.substr("component", F.lit(2)).alias("component"),
    )
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "component").select("kind", "node", "component", "size")
