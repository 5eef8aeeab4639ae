"""Finding the parts of documents that can repeat elsewhere, before anything is compared.

Every window of a text is filed under the smallest hash among the short pieces inside it, so equal
windows are filed under equal hashes wherever they stand. Neighbouring windows mostly share theirs
and form a run. A hash that one run alone has in the whole corpus rules its windows out; what is
left is compared in full. Only one row per run crosses the network, about one for every half window.

Which runs are alone comes from one aggregation, combined on the map side: per hash the count and
the first run. So a hash that a third of all documents share never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import textscan as ts

TOP = ts.U64(2**64 - 1)
LAST_ID = 2**63 - 1
# Windows of a run; longer ones are cut.
MOST_WINDOWS = 1 << 15


@dataclass
class Runs:
    """Runs of windows: their hash, text, first window and number of windows."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    doubled: np.ndarray  # the hash stands more than once inside the run
    spot: np.ndarray  # where it stands first


def sliding_least(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values, by doubling."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = n - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def runs_of(pieces: np.ndarray, width: int, window: int, first: np.ndarray) -> Runs:
    """Runs of the windows of ``window`` items, each with ``width`` pieces."""
    at = np.flatnonzero(ts.inside_text(first, window))
    if not len(at):
        none = np.zeros(0, np.int64)
        return Runs(none.astype(ts.U64), none, none, none, none.astype(bool), none)
    least = sliding_least(pieces, width)[at]
    text = np.searchsorted(first, at, side="right") - 1
    head = np.ones(len(at), dtype=bool)
    head[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(head)
    size = np.diff(np.append(begin, len(at)))
    if len(size) and size.max() > MOST_WINDOWS:
        # A text that repeats itself can be one run; its pieces can be dealt to several tasks.
        pieces_of = -(-size // MOST_WINDOWS)
        step = ts.gather(np.zeros(len(size), np.int64), pieces_of) * MOST_WINDOWS
        begin, end = np.repeat(begin, pieces_of) + step, np.repeat(begin + size, pieces_of)
        size = np.minimum(end - begin, MOST_WINDOWS)
    key, start = least[begin], at[begin]
    doubled, spot = np.zeros(len(begin), dtype=bool), start.copy()
    for a in range(0, len(begin), 1 << 15):
        part = slice(a, a + (1 << 15))
        spots = np.arange(width)
        spot[part] += (pieces[start[part, None] + spots] == key[part, None]).argmax(axis=1)
        tail = start[part] + size[part] - 1
        right = width - 1 - (pieces[tail[:, None] + spots[::-1]] == key[part, None]).argmax(axis=1)
        doubled[part] = spot[part] != tail + right
    return Runs(key, text[begin], start, size, doubled, spot)


def texts_of(docs: DataFrame, leave: tuple[str, ...] = ()) -> DataFrame:
    """``(doc, row, text, rest)``: what the passes work on. ``doc`` only decides which place is earlier; a
    null id sorts behind all others. ``row`` names the row in lists and joins: a hash of id and text, so
    it is the same in every pass, different texts without an id or under one id are told apart, and
    equal rows share their results. ``rest`` holds the other columns but those to ``leave`` out."""
    rest = [c for c in docs.columns if c.lower() not in ("text", *leave)]
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), F.col("text").cast("string")
    return docs.select(doc.alias("doc"), F.xxhash64(doc, text).alias("row"), text.alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"))


def lone_runs(texts: DataFrame, find: Callable[[np.ndarray, np.ndarray], tuple[Runs, np.ndarray]]
              ) -> DataFrame:
    """``(row, lone)``: per row the runs, by first window, whose hash no other run has."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, _, data, offsets in ts.slices(batch.column(1), ts.SLICE_BYTES // 2):
                runs, first = find(data, offsets)
                # A run that holds its hash twice is never alone; its start is given as -1.
                start = np.where(runs.doubled, -1, runs.start - first[runs.text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.key.view(np.int64)), pa.array(ids[a + runs.text]), pa.array(start)],
                    names=["key", "row", "start"])

    rows = texts.select("row", "text").mapInArrow(scan, "key long, row long, start int")
    alone = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min("start").alias("start")
    ).where("n = 1 and start >= 0")
    return alone.groupBy("row").agg(F.collect_list("start").alias("lone"))


def listed(column: pa.Array, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, value)`` of the items of a list column's rows from ``a`` to ``b``; null is empty."""
    part = column.slice(a, b - a)
    lengths = part.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(b - a), lengths), part.flatten().to_numpy(zero_copy_only=False)


def without(runs: Runs, first: np.ndarray, row: np.ndarray, start: np.ndarray) -> Runs:
    """The runs that are not among the listed lone ones."""
    keep = ~np.isin(runs.start, first[row] + start)
    return Runs(runs.key[keep], runs.text[keep], runs.start[keep], runs.size[keep], runs.doubled[keep], runs.spot[keep])


def ranks(docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers that order rows by document and, where documents share an id, by row; equal for equal rows."""
    order = np.lexsort((rows, docs))
    docs, rows = docs[order], rows[order]
    out = np.zeros(len(order), dtype=np.int64)
    out[order[1:]] = np.cumsum((docs[1:] != docs[:-1]) | (rows[1:] != rows[:-1]))
    return out


def first_of_each(names: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Indices of the first place, by document and then start, of every name."""
    placed = ((docs[1:] > docs[:-1]) | (docs[1:] == docs[:-1]) & (at[1:] >= at[:-1])).all()
    placed = np.arange(len(names)) if placed else np.lexsort((at, docs))
    order = np.argsort(names[placed])
    found = names[placed[order]]
    head = np.flatnonzero(np.append(np.ones(min(len(order), 1), bool), found[1:] != found[:-1]))
    return placed[np.minimum.reduceat(order, head)] if len(head) else placed
