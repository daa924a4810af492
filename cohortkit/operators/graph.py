"""Connected components on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.storage import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    """A value that differs between different sets of edges."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.xxhash64("to", "node"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of the undirected graph with an edge for each row of ``edges``.

    Alternates two steps. The large star links every neighbour above a node to
    the smallest node of its neighbourhood, the small star does so for the
    neighbours below. Both keep the components as they are, and the edges end
    as one star around the smallest node of each component. The loop ends only
    when a full round changes nothing. Edges are checkpointed to the shared
    folder after each round, so the plan stays short. All joins sort and merge, as
    either side can be too large to broadcast. Returns ``node`` and
    ``component_id`` (the smallest node) for every node but the smallest
    one of each component.
    """
    checkpoint_root(edges.sparkSession)
    now = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
           .where(F.col("node") != F.col("to")).distinct().checkpoint())
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        large = (both.join(lowest.hint("merge"), "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest.hint("merge"), "node").select(F.when(F.col("to") == F.col("low"), F.col("node"))
                                                  .otherwise(F.col("to")).alias("node"), F.col("low").alias("to"))
        now = small.distinct().checkpoint()
    return now.select("node", F.col("to").alias("component_id"))


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Group ``node`` values that share a ``via`` value, directly or through a chain.

    Each node is linked to the smallest node of each of its ``via`` values, which
    joins them without listing pairs. Returns ``node``, ``component_id`` (smallest
    node of the component) and ``component_size``.
    """
    pairs = edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    first = pairs.groupBy(via).agg(F.min(node).alias("_first"))
    found = connected_components(pairs.join(first.hint("merge"), via), node, "_first").withColumnRenamed("node", node)
    nodes = edges.select(node).where(F.col(node).isNotNull()).distinct()
    labels = nodes.join(found.hint("merge"), node, "left").withColumn("component_id", F.coalesce("component_id", node))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "component_id").select(node, "component_id", "component_size")
