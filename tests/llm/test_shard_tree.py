"""Shards against the same race held in plain Python, and what moves when the tree changes."""

import math
import zlib

import xxhash
from pyspark.sql import functions as F

from lakeload.llm import queries, shard_tree as st

TREE = {"a": {"x": {0: 1.0, 1: 3.0}, "y": {2: 2.0}}, "b": {"x": {3: 1.0}, "z": {4: 0.0, 5: 1.0}}}


def winner(key, children):
    """Name of the child with the earliest time; ``children`` maps full names to weights."""
    def time(name):
        seed = 42 if key is None else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        draw = (xxhash.xxh64_intdigest(name.encode(), seed) >> 11) + 0.5
        return -math.log(draw / 2 ** 53) / children[name]
    return min((n for n in children if children[n] > 0), key=time)


def brute(key, tree):
    region = winner(key, {r: sum(sum(s.values()) for s in racks.values()) for r, racks in tree.items()})
    rack = winner(key, {f"{region}/{k}": sum(s.values()) for k, s in tree[region].items()})
    shards = tree[region][rack.rsplit("/", 1)[1]]
    return int(winner(key, {f"{rack}/{n}": w for n, w in shards.items()}).rsplit("/", 1)[1])


def dealt(spark, tree, n=20000):
    rows = spark.range(n).select(st.shard_of(F.col("id"), tree).alias("shard"), "id").collect()
    return {r["id"]: r["shard"] for r in rows}


def test_matches_plain_race(spark):
    keys = [None, -1, 0, 7, 2 ** 62, *range(100, 400)]
    docs = spark.createDataFrame([(k, 9) for k in keys], "doc_id long, Shard int")
    got = st.deal(docs, TREE)
    assert got.columns == ["doc_id", "shard"]
    assert [r["shard"] for r in got.collect()] == [brute(k, TREE) for k in keys]
    assert st.deal(docs.limit(0), TREE).count() == 0


def test_shares_follow_weights(spark):
    got = list(dealt(spark, TREE).values())
    weights = {n: w for racks in TREE.values() for shards in racks.values() for n, w in shards.items()}
    for n, w in weights.items():
        assert abs(got.count(n) / len(got) - w / sum(weights.values())) < 0.015


def test_new_shards_take_only_into_themselves(spark):
    tree = st.even_tree(5, 2, 4)
    before = dealt(spark, tree)
    for new in (5, 6, 7):
        tree = st.with_new_shard(tree)
        after = dealt(spark, tree)
        moved = [k for k in before if before[k] != after[k]]
        assert {after[k] for k in moved} == {new}
        assert abs(len(moved) / len(before) - 1 / (new + 1)) < 0.015
        before = after


def test_unchanged_siblings_trade_nothing(spark):
    """Shard 0 gets heavier, and with it rack x and region a: these take documents and lose none."""
    heavier = {**TREE, "a": {**TREE["a"], "x": {0: 4.0, 1: 3.0}}}
    before, after = dealt(spark, TREE), dealt(spark, heavier)
    moves = {(before[k], after[k]) for k in before if before[k] != after[k]}
    assert {(1, 0), (2, 0), (3, 0)} <= moves
    allowed = {1: {0}, 2: {0, 1}, 3: {0, 1, 2}, 5: {0, 1, 2}}
    assert all(new in allowed[old] for old, new in moves)


def test_slots_have_no_gaps(spark):
    """Most rows lie in one shard and are equal; some lack the shard's usual neighbours."""
    rows = [(1, "x", 0)] * 500 + [(i, "y", i % 3) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, slot string, shard int").repartition(7)
    got = st.with_slots(docs)
    assert got.columns == ["doc_id", "shard", "slot"]
    slots = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert {n: len(s) for n, s in slots.items()} == {0: 514, 1: 13, 2: 13}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert st.with_slots(docs.limit(0)).count() == 0


def test_whole_table(spark, tmp_path):
    texts = [None, "", "é" * 5, "long " * 50_000, "same", "same"]
    spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, size int"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.document_shards(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert got[i]["law"] == "key" and got[i]["shard"] == brute(i, st.even_tree(24))
        assert got[i]["grown_shard"] in (got[i]["shard"], 24)
