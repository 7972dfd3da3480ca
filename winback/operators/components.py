"""Connected components of a graph of any shape, in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.plans.store import brief_shuffles, materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of the ``a``-``b`` links with the smallest node it is connected to.

    Each round turns the links into flatter stars: first every node's larger neighbours are hung
    onto its smallest neighbour (large star), then its smaller ones (small star).  The number of
    rounds grows with the logarithm of the longest chain.  A node with very many links is never
    gathered in one place: rounds are partial aggregations and equi-joins.

    Links with a null end are ignored; a node linked only to itself is not returned.  Returns
    (node, component), without the smallest nodes themselves when they have no smaller neighbour:
    use ``with_roots`` to add them.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links = materialize(edges.where(F.col(a) != F.col(b)).select(high, low).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = materialize(_small_star(_large_star(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def with_roots(components: DataFrame) -> DataFrame:
    """The same labels, plus one row for each component's smallest node."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return components.unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    parents = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("parent"))
    return links.join(parents, "low", "left").select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    parents = links.groupBy("high").agg(F.min("low").alias("parent"))
    moved = links.join(parents, "high").where(F.col("low") != F.col("parent")).select(F.col("low").alias("high"), F.col("parent").alias("low"))
    return parents.select("high", F.col("parent").alias("low")).unionByName(moved).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links; the loop ends when a round changes nothing."""
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    with brief_shuffles(links.sparkSession):
        return tuple(links.agg(F.count(F.lit(1)), total).first())
