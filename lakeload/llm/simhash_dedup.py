"""SimHash near-duplicates: fingerprints, links at a small bit distance, and their components.

Two fingerprints that differ in at most ``d`` bits agree completely on all but ``d`` of any set of
blocks they are cut into. So they share the bits of at least one choice of ``blocks - d`` blocks:
joining on those choices finds every close pair (the pigeonhole principle).

Copies are collapsed first: only distinct fingerprints are compared, so a group of a million equal
texts costs one row. Among the fingerprints that share a block choice with another one, close ones
meet at a common centre: values at distance ``d`` or less have a value between them at most
``ceil(d / 2)`` bits from either. Linking everyone at a centre to the smallest one there gives a
number of links in proportion to the fingerprints, however large and dense a group is, instead of
all its pairs; each link's Hamming distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm import textscan as ts
from lakeload.operators.graph import connected_components
from lakeload.session import shared_root

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCKS = 5
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles (A-Z lower-cased, joined by one space).

    A bit is set if over half of the shingles' hashes have it. A shorter text is one shingle; a
    text without words has fingerprint 0.
    """
    plain = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not plain:
        return 0
    gap = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    start = np.concatenate([[0], gap + 1])
    end = np.concatenate([gap, [len(plain)]])
    n = max(len(start) - shingle_words + 1, 1)
    last = end[-n:]
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for a in range(0, n, 1 << 16):
        spans = zip(start[a:min(a + (1 << 16), n)].tolist(), last[a:a + (1 << 16)].tolist())
        hashes = np.frombuffer(b"".join([digest(plain[i:j], SEED) for i, j in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` with the fingerprint as a signed 64-bit integer, one row per input row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 dtype=ts.U64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(scan, "doc_id long, fp long")


def block_keys(fp: Column, blocks: int, distance: int) -> Column:
    """One struct (choice, bits) per choice of ``blocks - distance`` blocks of the fingerprint."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = int(np.array(sum(chosen), dtype=ts.U64).view(np.int64))
        keys.append(F.struct(F.lit(number).alias("choice"), fp.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def centres(fp: Column, radius: int) -> Column:
    """The fingerprint and every value at most ``radius`` bits away from it."""
    flips = [0]
    for r in range(1, radius + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(BITS), r)]
    signed = np.array(flips, dtype=ts.U64).view(np.int64).tolist()
    return F.transform(F.lit(signed).cast("array<long>"), lambda x: fp.bitwiseXOR(x))


def close_links(fps: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """``(src, dst)`` links between distinct fingerprints (column ``fp``) that connect exactly
    those whose chains of steps of at most ``distance`` bits meet."""
    keyed = fps.select("fp", F.explode(block_keys(F.col("fp"), blocks, distance)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    near = keyed.join(shared.hint("merge"), "key", "left_semi").select("fp").distinct()
    at = near.select("fp", F.explode(centres(F.col("fp"), (distance + 1) // 2)).alias("centre"))
    first = at.groupBy("centre").agg(F.min("fp").alias("root"), F.count(F.lit(1)).alias("n"))
    linked = at.join(first.where("n > 1").hint("merge"), "centre").where("fp <> root")
    # With an odd distance, two values around one centre may be a bit too far apart.
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("root"))) <= distance
    return linked.where(close).select(F.col("fp").alias("src"), F.col("root").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most ``distance`` bits (an even
    number); ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself
    included. Null, empty and blank texts have fingerprint zero and are linked like any other.
    Rows with a null ``doc_id`` keep their fingerprint and take their component's smallest id, null
    if there is none; repeated rows are repeated in the result. An empty table gives no rows.
    """
    if distance % 2 or not 0 <= distance < blocks:
        raise ValueError("distance must be even and below the number of blocks")
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    links = close_links(prints.select("fp").distinct(), distance, blocks)
    groups = connected_components(None, links)
    # Fingerprints without a link are components of their own.
    member = distinct.join(groups.hint("merge"), distinct["fp"] == groups["node"], "left").select(
        "fp", "smallest", F.coalesce("component", "fp").alias("group"))
    smallest = member.groupBy("group").agg(F.min("smallest").alias("component_id"))
    named = member.join(smallest.hint("merge"), "group").select("fp", "component_id")
    return prints.join(named.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
