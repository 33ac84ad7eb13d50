"""Connected components of an edge list, by alternating star contraction.

Every round hangs each node's larger neighbours, then its smaller ones, on the
smallest node it can see.  Long chains fold up by a factor each round, so the
number of rounds grows with the logarithm of the longest chain, not with its
length.  Both steps are a grouped ``min`` and a join on the node: a node with
very many neighbours is combined before the shuffle, and its join partition
can be split.  Each round's edges are stored in the shared work folder, so
lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.sources.workspace import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u, v) with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node reachable) per node.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected) of the same type.  Strings compare by code point.
    """
    stars = edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    stars = materialize(stars, "components")
    before, now = None, _state(stars)
    while now != before and now[0]:
        stars = materialize(_star_round(stars), "components")
        before, now = now, _state(stars)
    labelled = nodes.select("node").distinct().join(stars, F.col("node") == F.col("u"), "left")
    return labelled.select("node", F.coalesce("v", "node").alias("component"))
