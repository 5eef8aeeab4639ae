"""Finding and collapsing periodic runs: stretches of words that repeat with a fixed period.

Periods are searched octave by octave. Short blocks at regular places are compared, by hash, with the
blocks one period later, for all periods of the octave at once; each run holds at least one of them.
From a match, the words that equal the words one period later are followed to both sides, as boundary
Z-functions do.

A long text is cut into overlapping tiles for every group of octaves, the longer the greater the
periods, and Spark deals the tiles to its tasks; a short text is a single tile. What the tiles find
are fragments of runs. They meet by document and period, and fragments that touch become one run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import textscan as ts
from lakeload.llm.passage_dedup import without_words

MIN_WORDS = 12
# Texts of more bytes are cut into tiles of about this many words, more for periods beyond an eighth.
LONG_BYTES, TILE_WORDS = 1 << 20, 1 << 17
# Periods of the first octave; each later one starts at twice the last.
FIRST_PERIODS = 8
# Compared blocks that are held at once.
_PAIRS = 1 << 20
_PRIME = (1 << 31) - 1


class Words:
    """Word names whose stretches can be compared with what stands some words later.

    Two sums modulo a prime tell stretches apart. Unlike sums over whole machine words they also do so for
    texts built to repeat at all scales.
    """

    def __init__(self, names: np.ndarray):
        self.names = names
        self.power = np.ones((2, 1), dtype=np.int64)
        base = np.array([[1_103_515_245], [1_664_525_013]])
        while self.power.shape[1] <= len(names):
            self.power = np.hstack([self.power, self.power * base % _PRIME])
            base = base * base % _PRIME
        value = np.stack([names >> ts.U64(33), names & ts.U64(_PRIME)]).astype(np.int64)
        self.sums = np.zeros((2, len(names) + 1), dtype=np.int64)
        np.cumsum(value * self.power[:, :len(names)] % _PRIME, axis=1, out=self.sums[:, 1:])

    def repeats(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` equal those ``period`` later, over ``length`` words."""
        here = (self.sums[:, start + length] - self.sums[:, start]) % _PRIME
        later = (self.sums[:, start + length + period] - self.sums[:, start + period]) % _PRIME
        return (here * self.power[:, period] % _PRIME == later).all(axis=0)


def _longest(good: Callable[[np.ndarray], np.ndarray], most: np.ndarray) -> np.ndarray:
    """Greatest length up to ``most`` that is good, where all shorter ones are too."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = good(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def _matches(words: Words, first: np.ndarray, low: int, high: int
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, place, period)`` of blocks that stand again a period between ``low`` and ``high`` later."""
    size = 3 if low == 1 else low // 2
    blocks = ts.rolling(words.names, size)
    end = first[1:]
    count = np.maximum((end - first[:-1] - low) // size, 0)
    text = np.repeat(np.arange(len(count)), count)
    place = ts.gather(np.zeros(len(count), np.int64), count) * size + first[text]
    if not len(place):
        return
    later = np.lib.stride_tricks.sliding_window_view(np.append(blocks, np.zeros(high, ts.U64)), high - low)
    step = max(_PAIRS // (high - low), 1)
    for a in range(0, len(place), step):
        at, owner = place[a:a + step], text[a:a + step]
        row, period = np.nonzero(later[at + low] == blocks[at, None])
        period = period + low
        inside = at[row] + period + size <= end[owner[row]]
        row, period = row[inside], period[inside]
        if low > 1:
            # Where a place has many periods, their distance is one too. If it holds all around the place,
            # none of the others is the smallest of its run.
            begin = np.searchsorted(row, np.arange(len(at) + 1))
            busy = np.flatnonzero(np.diff(begin) > 3)
            step_by = period[begin[busy] + 1] - period[begin[busy]]
            left = np.maximum(at[busy] - 2 * high, first[owner[busy]])
            right = np.minimum(at[busy] + 2 * high, end[owner[busy]])
            idle = np.zeros(len(at), dtype=bool)
            idle[busy] = words.repeats(left, right - left - step_by, step_by)
            row, period = row[~idle[row]], period[~idle[row]]
        yield owner[row], at[row], period


def _smallest(words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Mask of stretches without a smaller period. It would be the period over one of its prime factors."""
    good, rest = np.ones(len(period), dtype=bool), period.copy()
    factor = 2
    while len(rest) and factor * factor <= rest.max():
        some = np.flatnonzero(rest % factor == 0)
        part = period[some] // factor
        good[some] &= ~words.repeats(start[some], length[some] - part, part)
        while len(some):
            rest[some] //= factor
            some = some[rest[some] % factor == 0]
        factor += 1
    some = np.flatnonzero(rest > 1)
    part = period[some] // rest[some]
    good[some] &= ~words.repeats(start[some], length[some] - part, part)
    return good


def find(names: np.ndarray, first: np.ndarray, low: int = 1, high: int | None = None) -> np.ndarray:
    """Runs of all texts with periods from ``low`` up to and without ``high``: rows of text, start,
    length and period, each run once. ``first`` holds the first word of every text and the end of all."""
    words, found = Words(names), [np.zeros((4, 0), dtype=np.int64)]
    most = int(np.diff(first).max(initial=0)) // 2 + 1
    high = min(high or most, most)
    while low < high:
        beyond = FIRST_PERIODS if low == 1 else 2 * low
        for text, at, period in _matches(words, first, low, beyond):
            right = _longest(lambda n: words.repeats(at, n, period), first[text + 1] - period - at)
            left = _longest(lambda n: words.repeats(at - n, n, period), at - first[text])
            start, length = at - left, left + right + period
            long = length >= np.maximum(MIN_WORDS, 2 * period)
            runs = np.unique(np.stack([text, start, length, period])[:, long], axis=1)
            found.append(runs[:, _smallest(words, *runs[1:])])
        low = beyond
    runs = np.unique(np.hstack(found), axis=1)
    runs[1] -= first[runs[0]]
    return runs.T


_FRAGMENT = "doc long, mark long, period long, start long, stop long"


def _fragments(doc: np.ndarray, mark: np.ndarray, runs: np.ndarray, offset: int = 0) -> pa.RecordBatch:
    """Per run the words that equal those one period later: from ``start`` to before ``stop``."""
    text, start, length, period = runs.T
    columns = [doc[text], mark[text], period, start + offset, start + offset + length - period]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc", "mark", "period", "start", "stop"])


def _named_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = ts.words(data, offsets)
    return ts.span_hash(ts.prefix_hash(data), start, end), first


def _solve_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, mark = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for a, b, data, offsets in ts.slices(batch.column(2), LONG_BYTES):
            yield _fragments(doc[a:b], mark[a:b], find(*_named_words(data, offsets)))


def tiles(n: int, tile: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """``(low, high, start, end)``: periods to search in each tile of a text of ``n`` words. Neighbouring
    tiles overlap by twice the greatest period, so each run is found in one and touches its next part."""
    low, high = 1, max(tile // 8, FIRST_PERIODS)
    while low == 1 or 2 * low <= n:
        for start in range(0, n, 8 * high):
            yield low, high, start, min(start + 10 * high, n)
        low, high = high, 2 * high


def _cut(tile: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in ts.slices(batch.column(2), 1):
                names, _ = _named_words(data, offsets)
                for low, high, start, end in tiles(len(names), tile):
                    values = [batch.column(0)[a].as_py(), batch.column(1)[a].as_py(), low, high, start,
                              names[start:end].tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values],
                                                     names=["doc", "mark", "low", "high", "start", "names"])
    return cut


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, mark = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for i in range(batch.num_rows):
            low, high, start = (batch.column(c)[i].as_py() for c in (2, 3, 4))
            names = np.frombuffer(batch.column(5)[i].as_buffer(), ts.U64)
            runs = find(names, np.array([0, len(names)]), low, high)
            yield _fragments(doc[i:i + 1], mark[i:i + 1], runs, start)


def document_runs(texts: DataFrame, long_bytes: int = LONG_BYTES, tile: int = TILE_WORDS) -> DataFrame:
    """``(doc, mark, runs)`` for every text with runs, from columns ``doc``, ``mark`` and ``text``; texts
    that share both others are the same."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    whole = texts.where(size <= long_bytes).select("doc", "mark", "text").mapInArrow(_solve_texts, _FRAGMENT)
    cut = texts.where(size > long_bytes).select("doc", "mark", "text").mapInArrow(
        _cut(tile), "doc long, mark long, low long, high long, start long, names binary")
    dealt = cut.repartition("doc", "mark", "low", "start").mapInArrow(_solve_tiles, _FRAGMENT)
    # Repeated documents give the same fragments.
    fragments = whole.union(dealt).distinct()
    order = Window.partitionBy("doc", "mark", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")
    stitched = fragments.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order)).groupBy(
        "doc", "mark", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    run = F.struct("start", (F.col("stop") + F.col("period") - F.col("start")).alias("length"), "period")
    return stitched.groupBy("doc", "mark").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def collapse_runs(docs: DataFrame, long_bytes: int = LONG_BYTES, tile: int = TILE_WORDS) -> DataFrame:
    """``docs`` with every periodic run cut to its first period, and ``runs``: what was found.

    A run is a stretch of at least ``MIN_WORDS`` words and two periods in which words one period apart are
    equal, no smaller period fits, and no neighbouring word continues it. ``runs`` lists start (word number
    from 0), length and period of each, by start and then period; it takes the place of a column of that
    name. A word goes if it lies behind the first period of any run. White space stays between the words
    that are kept. Null and empty texts have no runs and stay; repeated rows get equal results, and ids may
    be missing or shared; an empty table gives no rows.
    """
    rest = [c for c in docs.columns if c.lower() not in ("text", "runs")]
    text = F.col("text").cast("string")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                        F.xxhash64(text).alias("mark"), text.alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"))
    runs = document_runs(texts, long_bytes, tile)
    joined = texts.join(runs.hint("merge"), ["doc", "mark"], "left").select(
        "rest", "text", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1), LONG_BYTES):
                lists = batch.column(2).slice(a, b - a)
                row = np.repeat(np.arange(b - a), lists.value_lengths().to_numpy())
                begin, length, period = (lists.flatten().field(i).to_numpy() for i in range(3))
                start, end, first = ts.words(data, offsets)
                begin = begin + first[row]
                depth = np.bincount(begin + period, minlength=len(start) + 1)
                depth -= np.bincount(begin + length, minlength=len(start) + 1)
                removed = np.cumsum(depth)[:-1] > 0
                new, border = without_words(data, offsets, start, end, first, removed)
                column = pa.LargeStringArray.from_buffers(
                    b - a, pa.py_buffer(border.astype(np.int64)), pa.py_buffer(new.tobytes()))
                missing = batch.column(1).slice(a, b - a).is_null()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.compute.if_else(missing, None, column.cast(pa.string())),
                     lists], names=["rest", "text", "runs"])

    done = joined.mapInArrow(collapse, joined.schema)
    return done.select(*[F.col(f"rest.`{c}`") if c in rest else F.col("text") for c in docs.columns
                         if c in rest or c.lower() == "text"], "runs")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest (ties: the first, then the smallest period) with
    1,000 times its length in periods, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).select("doc_id", "text", "runs")
    order = F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    best = found.withColumn("best", F.array_min(order))
    length = -F.col("best.shorter")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        length.alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * length / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(plain, 256).alias("collapsed_sha256"))
