"""Ranked search for many items over all documents, term at a time with a limited set of accumulators.

One pass over the texts keeps, per document, its length and how often it holds each term that some
item asks for. The corpus statistics come from that table. Then every task ranks its documents for
all items. It takes an item's terms from the rarest to the most frequent and adds up scores in
accumulators. New accumulators are opened only while a document without one could still reach the
k-th best score: once the most that the remaining terms can add is less, the documents that have one
get their remaining terms added, and no other is looked at. The best of each task compete at the end.

Scores are whole numbers, so they do not depend on the order of the terms or on the machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import textscan as ts
from lakeload.session import run_dir

# Bytes of item texts that are searched for together, and places of terms that are ranked together.
ITEM_BYTES = 8 << 20
SEGMENT_PLACES = 2 << 20


def term_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term (letters, digits and all beyond ASCII; A-Z taken as a-z), and per text the
    index of its first term."""
    plain, start, end, first = ts.plain_words(data, offsets)
    return ts.span_hash(ts.prefix_hash(plain), start, end), first


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)`` per row: its number of terms, and those in the sorted
    ``vocabulary``, by their index there, with how often each occurs."""
    size = len(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1)):
                names, first = term_names(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, names), size - 1)
                known = vocabulary[at] == names
                place, count = np.unique(ts.owners(first)[known] * size + at[known], return_counts=True)
                border = pa.array(np.searchsorted(place, np.arange(b - a + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(border, pa.array(place % size, pa.int32())),
                     pa.ListArray.from_arrays(border, pa.array(count, pa.int32()))],
                    names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(scan, "doc_id long, n long, terms array<int>, counts array<int>")


class Segment:
    """The term places of some documents, by term, with what each adds to a score."""

    def __init__(self, ids: pa.Array, n: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        self.known = ids.is_valid().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        # Beyond 64 bits Python's own integers take over.
        n = n if 75 * int(n.max(initial=0)) * n_docs < 2 ** 63 else n.astype(object)
        length = (25 + 75 * n * n_docs // n_terms).astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.doc, term, count = doc[order], term[order], count[order].astype(np.int64)
        self.adds = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[self.doc]))
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, term, self.adds)
        self.sums = np.zeros(len(n), dtype=np.int64)

    def scores(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """``(document, score)`` of every document that can be among the ``k`` best of an item, given that
        ``k`` documents elsewhere have at least ``floor`` (zero: not yet). ``terms`` go from rare to frequent."""
        sums, most = self.sums, self.most[terms] * repeats
        rest = np.append(np.cumsum(most[::-1])[::-1], 0)
        turn, reached = 0, 0
        while turn < len(terms) and rest[turn] >= max(floor, 1):
            if reached > rest[turn]:
                open_sums = sums[sums > 0]
                if len(open_sums) >= k and np.partition(open_sums, -k)[-k] > rest[turn]:
                    break
            part = slice(self.first[terms[turn]], self.first[terms[turn] + 1])
            sums[self.doc[part]] += self.adds[part] * repeats[turn]
            reached += most[turn]
            turn += 1
        docs = np.flatnonzero(sums)
        found = sums[docs]
        sums[docs] = 0
        for term, repeat in zip(terms[turn:], repeats[turn:]):
            held = self.doc[self.first[term]:self.first[term + 1]]
            if len(held):
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                found += np.where(held[at] == docs, self.adds[self.first[term] + at], 0) * repeat
        return docs, found


def _best(score: np.ndarray, ids: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores; equal ones by id, missing ids last."""
    if len(score) > k:
        high = score >= np.partition(score, -k)[-k]
        score, ids, known = score[high], ids[high], known[high]
    order = np.lexsort((ids, ~known, -score))[:k]
    return score[order], ids[order], known[order]


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of whole documents with about ``most`` places of terms."""
    held, places = [], 0
    for batch in batches:
        held.append(batch)
        places += len(batch.column(2).flatten()) + batch.num_rows
        if places >= most:
            yield pa.Table.from_batches(held)
            held, places = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, items: pa.Table, k: int, segment: int) -> DataFrame | None:
    """Results for the items of one block; their terms and numbers travel with the tasks."""
    data, offsets = ts.text_buffer(items.column("text"))
    names, first = term_names(data, offsets)
    vocabulary, index = np.unique(names, return_inverse=True)
    if not len(vocabulary):
        return None
    spark = docs.sparkSession
    path = run_dir(spark, "term-counts")
    term_counts(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_terms:
        return None
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()])
    wanted = []
    for a, b in zip(first, first[1:]):
        terms, repeats = np.unique(index[a:b], return_counts=True)
        order = np.argsort(holders[terms], kind="stable")
        wanted.append((terms[order], repeats[order]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none, none.astype(bool))] * len(wanted)
        for table in _segments(batches, segment):
            terms, counts = table.column(2).combine_chunks(), table.column(3).combine_chunks()
            doc = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
            places = Segment(table.column(0).combine_chunks(), table.column(1).to_numpy(), doc,
                             terms.flatten().to_numpy(), counts.flatten().to_numpy(), weights, n_docs, n_terms)
            for i, (terms, repeats) in enumerate(wanted):
                score, ids, known = best[i]
                at, new = places.scores(terms, repeats, k, int(score[-1]) if len(score) == k else 0)
                best[i] = _best(np.append(score, new), np.append(ids, places.ids[at]),
                                np.append(known, places.known[at]), k)
        for i, (score, ids, known) in enumerate(best):
            if len(score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(score), i)), pa.array(ids, mask=~known), pa.array(score)],
                    names=["item", "doc_id", "score"])

    found = counted.mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(items.column("item_id").to_pylist())), "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10,
           segment: int = SEGMENT_PLACES) -> DataFrame:
    """The ``k`` best documents of ``docs`` (``doc_id``, ``text``) for each item (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above zero.

    A term weighs more the fewer documents hold it, and counts less in long documents. Equal scores are
    ranked by ``doc_id``, missing ones last. Every row is a document and an item of its own, also if it
    is repeated or has no id. Null and empty texts have no terms: as documents they are never found, as items
    they find nothing. Items come to the driver in blocks of about ``ITEM_BYTES``, each of which reads the
    documents once; a task ranks about ``segment`` places of terms together. An empty table on either side
    gives no rows.
    """
    asked = items.select(items["item_id"].cast("long").alias("item_id"), items["text"].cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [_search_block(docs, asked.where(block == n).toArrow(), k, segment) for n in range(blocks)]
    parts = [p for p in parts if p is not None]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts)
