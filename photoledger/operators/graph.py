"""Connected components of large graphs, by rounds that shorten every path.

Each round turns the neighbourhood of every vertex into a star around its smallest vertex, once for the
larger neighbours and once for the smaller ones. Chains shrink by a constant factor per round, so even a
component that is one long chain needs a number of rounds that grows with the logarithm of its length.
Rounds end when the edges stay the same; there is no limit on their number.

A vertex may hold a third of all edges: smallest neighbours are partial aggregates, and they are joined
back by ``attach_groups``, which deals out the edges of hot vertices. Each round's edges are checkpointed
to the session's checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.operators.skew import attach_groups
from photoledger.session import work_root


def _smallest(edges: DataFrame) -> DataFrame:
    """``(u, v, m)``: each edge with the smallest neighbour of its first vertex, or ``u`` itself."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    return attach_groups(edges, least, "u", "n", spread="v").drop("n")


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every vertex of ``pairs``, whose two columns name linked vertices.

    ``component`` is the smallest vertex reachable. Pairs with a NULL are ignored; a vertex that is
    linked only with itself is a component.
    """
    work_root(pairs.sparkSession)
    a, b = pairs.columns
    pairs = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    alone = edges.where("u = v").select("u", "v")
    edges, before = edges.where("u > v"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if mark == before:
            break
        before = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        stars = _smallest(larger.where("u > v").checkpoint())
        ends = F.explode(F.array("u", "v")).alias("u")
        edges = stars.select(ends, F.col("m").alias("v")).where("u > v").distinct().checkpoint()
    found = edges.unionByName(edges.select(F.col("v").alias("u"), "v")).unionByName(alone)
    return found.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every non-NULL ``node`` of the ``(node, link)`` rows ``edges``.

    Two nodes are connected when they share a non-NULL ``link``, directly or through others (posts
    sharing an image URL). Every link becomes a star around its smallest node, never all pairs of its
    nodes. ``component`` is the smallest node reachable.
    """
    edges = edges.where(F.col("node").isNotNull()).select("node", "link")
    first = edges.where(F.col("link").isNotNull()).groupBy("link")
    first = first.agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
    stars = attach_groups(edges, first, "link", "n", spread="node")
    return components_of_pairs(stars.select("node", F.coalesce("first", "node").alias("first")))
