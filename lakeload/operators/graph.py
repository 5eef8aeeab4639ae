"""Connected components of records linked through shared identifiers.

Links are built without emitting every pair inside a group: each record is linked to the
smallest record of each group it belongs to (a star), which keeps the edge count linear in
the number of memberships and the connectivity unchanged.

Components are found by rewiring the edges until every component is a star around its smallest
node: in turn each node passes its smallest neighbour on to its larger and to its smaller
neighbours. Distances shrink by a constant factor each time, so a chain of a million records takes
a few dozen rounds, and nothing bounds the number of rounds. Edges are checkpointed each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges ``(src, dst)`` linking each member of a group to the group's smallest member.

    ``memberships`` holds one row per (node, group); rows with a null group link nothing.
    """
    m = memberships.where(F.col(group).isNotNull()).select(node, group).distinct()
    first = m.groupBy(group).agg(F.min(node).alias("_root"))
    return m.join(first, group).where(F.col(node) != F.col("_root")).select(
        F.col(node).alias("src"), F.col("_root").alias("dst"))


def _rewired(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Edges ``(hi, lo)`` after every node hands its smallest neighbour on.

    ``to_larger``: to its larger neighbours; otherwise to its smaller ones and itself.
    """
    near = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    if to_larger:
        near = near.unionByName(edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    if to_larger:
        moved = near.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    else:
        moved = near.join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).unionByName(
            least.select(F.col("u").alias("hi"), F.col("m").alias("lo")))
    return moved.where("hi <> lo").distinct()


def connected_components(nodes: DataFrame | None, edges: DataFrame, node: str = "node") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``edges`` has ``src`` and ``dst`` (undirected). ``nodes`` has a column ``node``; without it
    only the nodes that have an edge are returned.
    """
    now = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct().checkpoint()
    seen = None
    while True:
        # The edge set as two numbers: it is final once a round leaves both as they were.
        mark = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))"),
                       F.expr("sum(cast(xxhash64(lo, hi) as decimal(38, 0)))")).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        now = _rewired(_rewired(now, True), False).checkpoint()
    labels = now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    if nodes is None:
        roots = now.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
        return labels.unionByName(roots).withColumnRenamed("node", node)
    every = nodes.select(F.col(node).alias("node")).distinct()
    return every.join(labels, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def with_sizes(components: DataFrame, node: str, component: str, size: str) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias(size))
    return components.join(sizes, "component").select(
        node, F.col("component").alias(component), size)
