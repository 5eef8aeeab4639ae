"""Removing repeated passages by recompression: equal word sequences get equal symbols.

A text is rewritten in rounds. First each run of two equal words becomes one symbol, then pairs of
neighbouring symbols do, wherever the left one falls in one half of the alphabet and the right one
in the other. A symbol's name is a hash of the words it stands for and its half a hash of its name,
so all tasks name alike without exchanging a dictionary. Whether a symbol ends at some place depends
on the few words around it only: inside two equal passages the symbols are the same.

Spark exchanges names in rounds. Symbol borders that no other passage shares rule out the windows
filed under them (see :mod:`lakeload.llm.shared_runs`). The runs of windows that remain are the letters of
a shorter text, whose neighbouring pairs are joined in the same way to long symbols. A round names all
long symbols of the corpus, by 96 bits of their whole word sequence, and finds the first place of each
name. Only there the next round looks at the runs inside, and the last one at the windows inside the
first run of each name: what lies in a symbol that stands earlier stands earlier too. Per window the
first place in the corpus stays and all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import shared_runs as sr
from lakeload.llm import textscan as ts

WINDOW_WORDS = 20
# Words on either side that decide whether a symbol ends at a place, and the longest symbol.
CONTEXT, LONGEST = 5, 4
# Rounds that join pairs of runs. Each joins about a quarter of the pairs: five or six runs make a symbol.
PAIR_ROUNDS = 6


def symbol_borders(names: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Mask over words: true where a symbol begins after all rounds.

    The first round looks at two words on either side of a place, the second joins symbols of one
    word and the third those of up to two: with the words that end them, ``CONTEXT`` in all.
    """
    n = len(names)
    border = np.ones(n, dtype=bool)
    if n < 2:
        return border
    same = np.append(False, names[1:] == names[:-1])
    border[same & ~np.append(False, same[:-1]) & ~np.append(same[1:], False)] = False
    for turn, most in enumerate((1, 2)):
        start = np.flatnonzero(border)
        end = np.append(start[1:], n)
        half = ts.mix(ts.span_hash(prefix, start, end) + ts.U64(turn)) >> ts.U64(63)
        short = end - start <= most
        pair = short[:-1] & short[1:] & (half[:-1] == 0) & (half[1:] == 1)
        border[start[1:][pair]] = False
    return border


def joined_runs(names: np.ndarray, apart: np.ndarray, rounds: int) -> np.ndarray:
    """Index of the first run of every symbol after ``rounds`` of joining pairs.

    No symbol reaches over a run that stands ``apart`` from the one before it. Fewer rounds divide the
    symbols of more rounds.
    """
    start = np.arange(len(names))
    if not rounds or not len(names):
        return start
    prefix = ts.prefix_hash(names)
    for turn in range(rounds):
        end = np.append(start[1:], len(names))
        half = ts.mix(ts.span_hash(prefix, start, end) + ts.U64(turn)) >> ts.U64(63)
        pair = (half[:-1] == 0) & (half[1:] == 1) & ~apart[start[1:]]
        start = start[np.append(True, ~pair)]
    return start


def _word_names(data: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    return ts.span_hash(ts.prefix_hash(data, base), start, end, base)


def passage_runs(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW_WORDS
                 ) -> tuple[sr.Runs, np.ndarray]:
    """Runs of windows filed under the names around the symbol borders inside them."""
    start, end, first = ts.words(data, offsets)
    names = _word_names(data, start, end, ts.BASE_A)
    around = ts.rolling(names, 2 * CONTEXT)
    border = symbol_borders(names, ts.prefix_hash(names))
    pieces = np.where(border[CONTEXT:CONTEXT + len(around)], around, sr.TOP)
    return sr.runs_of(pieces, window - 2 * CONTEXT + 1, window, first), first


def without_words(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray,
                  first: np.ndarray, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the removed words and the white space before them."""
    delta = np.zeros(len(data) + 1, dtype=np.int32)
    opening = np.zeros(len(start) + 1, dtype=bool)
    opening[first[:-1]] = True
    text = ts.owners(first)
    before = np.where(opening[:-1], offsets[text], np.append(0, end[:-1]))
    delta += np.bincount(before[removed], minlength=len(delta)).astype(np.int32)
    delta -= np.bincount(end[removed], minlength=len(delta)).astype(np.int32)
    # A text that loses its beginning starts with its first word.
    kept = np.flatnonzero(~removed)
    head = np.searchsorted(kept, first[:-1])
    inside = np.flatnonzero(head < len(kept))
    inside = inside[(kept[head[inside]] < first[inside + 1]) & (kept[head[inside]] > first[inside])]
    at = kept[head[inside]]
    np.add.at(delta, end[at - 1], 1)
    np.subtract.at(delta, start[at], 1)
    keep = np.cumsum(delta[:-1]) == 0
    return data[keep], np.append(0, np.cumsum(keep))[offsets]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the passages of ``window`` or more words that stand earlier in the corpus.

    Earlier is a smaller ``doc_id`` or, within a document, an earlier start. Every word covered by a
    window whose word sequence also starts earlier goes, judged on the input. Returns all columns of
    ``docs`` with the new ``text``, and ``n_words`` and ``n_removed`` (taking the place of columns of
    those names, in any case). White space stays as it was between the words that are kept.

    A null or empty text has no words and stays. A null ``doc_id`` comes after all others. Equal
    rows get equal results; if texts differ under one ``doc_id`` or have none, one of them keeps what they
    share. An empty table gives no rows.
    """
    if window < 2 * CONTEXT + LONGEST:
        raise ValueError(f"a window has at least {2 * CONTEXT + LONGEST} words")
    texts = sr.texts_of(docs, ("n_words", "n_removed"))
    lone = sr.lone_runs(texts, lambda data, offsets: passage_runs(data, offsets, window))

    def shared(data: np.ndarray, offsets: np.ndarray, lists: pa.Array, a: int, b: int
               ) -> tuple[sr.Runs, np.ndarray]:
        runs, first = passage_runs(data, offsets, window)
        return sr.without(runs, first, *sr.listed(lists, a, b)), first

    def name(batches: Iterator[pa.RecordBatch], rounds: int, above: int | None = None, windows: bool = False
             ) -> Iterator[pa.RecordBatch]:
        """First places within each slice of all symbols of ``rounds``, or of all ``windows`` in them. With
        ``above``, only inside the listed symbols of that many rounds."""
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            for a, b, data, offsets in ts.slices(batch.column(1), ts.SLICE_BYTES // 2):
                runs, first = shared(data, offsets, batch.column(2), a, b)
                if not len(runs.start):
                    continue
                start, end, _ = ts.words(data, offsets)
                prefix = {base: ts.prefix_hash(_word_names(data, start, end, base), base)
                          for base in (ts.BASE_A, ts.BASE_B)}
                stop = runs.start + runs.size
                apart = np.append(True, (runs.start[1:] != stop[:-1]) | (runs.text[1:] != runs.text[:-1]))
                names = ts.span_hash(prefix[ts.BASE_A], runs.start, stop + window - 1)
                head = joined_runs(names, apart, rounds)
                at, text = runs.start[head], runs.text[head]
                size = stop[np.append(head[1:], len(names)) - 1] - at
                if above is not None:
                    upper = joined_runs(names, apart, above)
                    row, place = sr.listed(batch.column(4), a, b)
                    chosen = np.isin(runs.start[upper], first[row] + place)
                    chosen = np.repeat(chosen, np.diff(np.append(upper, len(names))))[head]
                    at, text, size = at[chosen], text[chosen], size[chosen]
                if windows:
                    at, text, size = ts.gather(at, size), np.repeat(text, size), 1
                one, two = (ts.span_hash(prefix[base], at, at + size + window - 1, base) for base in prefix)
                start = (at - first[text]).astype(np.int32)
                new = sr.first_of_each(one, sr.ranks(ids[a:b], rows[a:b])[text], start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[new].view(np.int64)), pa.array((two[new] >> ts.U64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(ids[a + text[new]]), pa.array(rows[a + text[new]]), pa.array(start[new])],
                    names=["one", "two", "doc", "row", "start"])

    def first_places(named: DataFrame, column: str) -> DataFrame:
        """``(row, column)``: per row the starts that are the first place of their name."""
        places = named.groupBy("one", "two").agg(F.min(F.struct("doc", "row", "start")).alias("place"))
        return places.groupBy("place.row").agg(F.collect_list("place.start").alias(column)).hint("merge")

    # All passes read the same columns, so Spark shuffles the texts once.
    schema = "one long, two int, doc long, row long, start int"
    marked = texts.join(lone.hint("merge"), "row", "left")
    symbols = first_places(marked.select("doc", "text", "lone", "row", "rest").mapInArrow(
        lambda batches: name(batches, PAIR_ROUNDS), schema), "symbols")
    heads = first_places(marked.join(symbols, "row", "left").select(
        "doc", "text", "lone", "row", "symbols", "rest").mapInArrow(
        lambda batches: name(batches, 0, PAIR_ROUNDS), schema), "heads")
    stay = first_places(marked.join(heads, "row", "left").select("doc", "text", "lone", "row", "heads", "rest").mapInArrow(
        lambda batches: name(batches, 0, 0, windows=True), schema), "stay")
    joined = marked.join(stay, "row", "left").select("text", "lone", "stay", "rest", "doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(0), ts.SLICE_BYTES // 2):
                runs, _ = shared(data, offsets, batch.column(1), a, b)
                at = ts.gather(runs.start, runs.size)
                start, end, first = ts.words(data, offsets)
                row, place = sr.listed(batch.column(2), a, b)
                again = at[~np.isin(at, first[row] + place)]
                removed = ts.covered(again, window, len(start))
                new, border = without_words(data, offsets, start, end, first, removed)
                column = pa.LargeStringArray.from_buffers(
                    b - a, pa.py_buffer(border.astype(np.int64)), pa.py_buffer(new.tobytes()))
                missing = batch.column(0).slice(a, b - a).is_null()
                column = pa.compute.if_else(missing, None, column.cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3).slice(a, b - a), column, pa.array(np.diff(first)),
                     pa.array(ts.sums(removed, first))], names=["rest", "text", "n_words", "n_removed"])

    schema = joined.select("rest", "text", F.lit(0).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_removed")).schema
    done = joined.mapInArrow(cut, schema)
    rest = texts.schema["rest"].dataType.names
    kept = [F.col(f"rest.`{c}`") if c in rest else F.col("text") for c in docs.columns
            if c in rest or c.lower() == "text"]
    return done.select(*kept, "n_words", "n_removed")
