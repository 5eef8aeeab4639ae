"""Dealing documents to shards by weighted draws down a tree of regions, racks and shards.

A document's key holds a race at every level: each child gets an exponential time drawn from a hash
of the key and the child's name, divided by the child's weight, and the earliest wins. A child's time
depends on nothing else. So when weights change, documents only move into, out of or inside the
subtrees whose weights change: siblings of unchanged weight never trade any.

A node weighs what its shards weigh together. A shard added later enters as a region of its own
(:func:`with_new_shard`), so all that moves is what the new shard takes, its fair share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import run_dir

# Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, in_rack: int = 2, in_region: int = 8) -> Tree:
    """A tree of ``shards`` shards of weight one, numbered from 0."""
    tree: Tree = {}
    for n in range(shards):
        racks = tree.setdefault(f"region {n // in_region}", {})
        racks.setdefault(f"rack {n // in_rack}", {})[n] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, numbered next, which takes documents and moves no others."""
    number = 1 + max(n for racks in tree.values() for shards in racks.values() for n in shards)
    return tree | {f"added {number}": {"rack": {number: weight}}}


def _nodes(tree: Tree) -> Column:
    """The tree as a constant: arrays of ``(name, weight, below)``, with names that hold the path."""
    def node(name: str, weight: float, below: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias("below"))

    regions = []
    for region, racks in tree.items():
        inside = [node(f"{region}/{rack}", sum(shards.values()), F.array(*[
            node(f"{region}/{rack}/{n}", weight, F.lit(n)) for n, weight in shards.items()]))
            for rack, shards in racks.items()]
        weight = sum(w for shards in racks.values() for w in shards.values())
        regions.append(node(region, weight, F.array(*inside)))
    return F.array(*regions)


def _winner(key: Column, nodes: Column) -> Column:
    """What lies below the child with the earliest time; a child without weight never wins."""
    def time(child: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)
        return F.when(child["weight"] > 0, -F.ln(draw / F.lit(2.0 ** 53)) / child["weight"]).otherwise(
            F.lit(float("inf")))

    race = F.transform(nodes, lambda child: F.struct(time(child).alias("time"), child.alias("child")))
    return F.array_min(race)["child"]["below"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key. The same key gets the same shard everywhere; null is a key like others."""
    return _winner(key, _winner(key, _winner(key, _nodes(tree))))


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``: a number from 0, without gaps, within each shard.

    Rows are numbered in the pieces in which they are read, and each piece starts where those before it
    end. So no task holds more than a piece, even if one shard or one key has most rows. The rows are
    written once with their place, which keeps the numbers when lost work is repeated. A column named
    ``slot`` is replaced; an empty table gives no rows.
    """
    path = run_dir(rows.sparkSession, "slots")
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != "slot"]
    rows.select(F.struct(*kept).alias("row"), F.col(shard).alias("shard"),
                F.monotonically_increasing_id().alias("place")).write.parquet(path)
    # The upper bits of the place number the piece.
    placed = rows.sparkSession.read.parquet(path).withColumn("piece", F.shiftright("place", 33))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("place")) - 1
    return placed.withColumn("inside", inside).join(starts, ["shard", "piece"]).select(
        "row.*", (F.col("start") + F.col("inside")).alias("slot"))


def deal(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``docs`` with the ``shard`` of each row by its ``key``, without a shuffle.

    Repeated keys share a shard, rows without a key share one too, and texts are not looked at. A
    column named ``shard`` is replaced; an empty table gives no rows.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]
    return docs.select(*kept, shard_of(F.col(key), tree).alias("shard"))
