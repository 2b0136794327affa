"""Connected components of a large undirected graph with DataFrame operations.

The alternating *large-star* / *small-star* method of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", SoCC 2014) converges in O(log^2 n) rounds.  Each round is a
``min`` aggregation per node plus an equi-join.  The minima are checkpointed
before they are joined: both sides of the join are then plain shuffles, which
adaptive execution can split, so the edges of a node of very high degree are
spread over several tasks.  The edge set is checkpointed every round as well,
which cuts the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.where(F.col("u") != F.col("v"))
    return e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    linked = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(linked)


def _small_star(e: DataFrame) -> DataFrame:
    down = e.where(F.col("v") < F.col("u"))
    m = down.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    leaves = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return _undirected(leaves.union(centre))


def _fingerprint(e: DataFrame) -> tuple:
    """Identifies an edge set without repeats; neither part can overflow."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v``
    of the same type.  Isolated nodes are their own component.
    """
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges.select("u", "v")).checkpoint()
    before, after = None, _fingerprint(e)
    while after != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, after = after, _fingerprint(e)
    comp = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(comp, nodes["node"] == comp["u"], "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
