"""Removing repeated byte strings with suffix arrays.

Strings of ``length`` bytes that stand earlier in the corpus are found in three steps.

1. Runs of positions that share nothing with the rest of the corpus are ruled out, and runs whose
   text is equal as a whole are compared by name (see :mod:`lakeload.llm.shared_runs`). A run that
   also stands earlier is repeated throughout; one of each kind goes on. In a large corpus most runs
   only share a short phrase with others. A string around it reaches far enough to one of its sides,
   so runs that have neither side in common with another one are ruled out too.
2. Texts that may overlap in part are gathered in shards of a few megabytes. Each shard gets a suffix
   array, by Larsson and Sadakane's refinement of unsorted groups with doubled lengths, and the common
   prefixes of neighbours by Kasai's rule. Suffixes with ``length`` bytes in common are equal strings.
3. Runs that very many texts share in part fill several shards. The names of their strings are cut
   into ranges, and within a range each shard's sorted names are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import shared_runs as sr
from lakeload.llm import textscan as ts

LENGTH = 100
PIECE = 16
SHARD_RUNS, RUN_BYTES = 6000, 150  # in a shard; longer runs count as several
# Symbols compared together, and most of one pair.
_COMPARED, _WIDEST = 1 << 20, 1 << 16
SHARD_BYTES = 4 << 20  # of the corpus, a part of which reaches the shard


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of small numbers (below 511), in lexical order."""
    n = len(symbols)
    padded = np.append(symbols + 1, np.zeros(7, symbols.dtype)).astype(ts.U64)  # the end sorts first
    key = np.zeros(n, dtype=ts.U64)
    for i in range(7):
        key = key << ts.U64(9) | padded[i:i + n]
    order = np.argsort(key)
    rank = np.full(n + 1, -1, dtype=np.int64)  # where a suffix's group begins; none sorts first
    place, found = np.arange(n), key[order]
    seen = 7
    while len(place):
        fresh = np.append(True, found[1:] != found[:-1])
        fresh[1:] |= place[1:] != place[:-1] + 1
        begin = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[order[place]] = begin
        alone = fresh & np.append(fresh[1:], True)
        place = place[~alone]
        if not len(place):
            break
        # Sort what is still tied by the group of the suffix that many symbols on.
        suffix = order[place]
        found = (rank[suffix] << 32) + rank[np.minimum(suffix + seen, n)] + 1
        again = np.argsort(found)
        order[place], found = suffix[again], found[again]
        seen *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Symbols that each suffix of a suffix array shares with the one before it; 0 matches nothing.

    Kasai's rule: one position further, the common part is at most one shorter. Only where the
    symbols before a pair differ is it counted, the others follow from their predecessor.
    """
    n = len(symbols)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    counted = (at == 0) | (before <= 0)
    counted |= (symbols[at - 1] != symbols[before - 1]) | (symbols[at - 1] == 0)
    counted |= np.append(True, before[1:] != before[:-1] + 1)
    start = np.flatnonzero(counted)
    length = np.zeros(len(start), dtype=np.int64)
    live = np.flatnonzero(before[start] >= 0)
    padded = np.append(symbols, np.zeros(_WIDEST, symbols.dtype))
    while len(live):
        # The fewer pairs are left, the more symbols of each are compared at once.
        width = min(max(_COMPARED // len(live), 1), _WIDEST)
        ahead = np.lib.stride_tricks.sliding_window_view(padded, width)
        a, b = (ahead[np.minimum(at + length[live], n)] for at in (start[live], before[start[live]]))
        same = (a == b) & (a != 0)
        whole = same.all(axis=1)
        length[live] += np.where(whole, width, same.argmin(axis=1))
        live = live[whole]
    last = np.cumsum(counted) - 1
    return np.maximum(length[last] - (at - start[last]), 0)[order]


def byte_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[sr.Runs, np.ndarray]:
    """Runs of the strings of ``length`` bytes, filed under the pieces inside them."""
    return sr.runs_of(ts.rolling(data, PIECE), length - PIECE + 1, length, offsets), offsets


def sides(data: np.ndarray, runs: sr.Runs, length: int) -> Iterator[pa.Array]:
    """Per run a hash of its piece with the bytes before it, and of its piece with those after it.

    A string holds half of its other bytes, at least, on one side of the piece. A side that reaches
    beyond the run is null: no string of the run holds that much of it.
    """
    half, prefix = (length - PIECE + 1) // 2, ts.prefix_hash(data)
    last = runs.start + runs.size + length - 1
    for a, b in ((runs.spot - half, runs.spot + PIECE), (runs.spot, runs.spot + PIECE + half)):
        beyond = (a < runs.start) | (b > last)
        name = ts.span_hash(prefix, np.where(beyond, 0, a), np.where(beyond, 0, b))
        yield pa.array(name.astype(np.uint32).view(np.int32), mask=beyond)


def repeated_in_shard(table: pa.Table, length: int) -> pa.Table:
    """Stretches of a shard's strings that stand earlier in it (``one`` is null), and for runs spread
    over several shards the first place of each string with its name."""
    # Equal rows of the corpus bring the same run more than once.
    doc, start = sr.ranks(table["doc"].to_numpy(), table["row"].to_numpy()), table["start"].to_numpy()
    places = np.lexsort((start, doc))
    doc, start = doc[places], start[places]
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))
    table, rank_of = table.take(places[fresh]), doc[fresh]
    raw, offsets = ts.text_buffer(table["text"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    size = table["size"].to_numpy()
    # Texts are set apart by zeros; bytes count from one.
    symbols = np.insert(raw.astype(np.int16) + 1, offsets[1:], 0)
    begin = offsets[:-1] + np.arange(len(size))
    order = suffix_array(symbols)
    group = np.cumsum(common_prefixes(symbols, order) < length)
    at = ts.gather(begin, size)
    text = np.repeat(np.arange(len(size)), size)
    group_of = np.empty(len(symbols), dtype=np.int64)
    group_of[order] = group
    start = table["start"].to_numpy()[text] + at - begin[text]
    first = sr.first_of_each(group_of[at].astype(ts.U64), rank_of[text], start)
    again = np.ones(len(at) + 1, dtype=bool)
    again[first] = again[-1] = False
    follows = np.append(False, text[1:] == text[:-1])
    head = np.flatnonzero(again[:-1] & ~(follows & np.append(False, again[:-2])))
    rank = np.cumsum(again)
    count = np.diff(np.append(rank[head], rank[-1] + 1))
    spread = first[table["parts"].to_numpy()[text[first]] > 1]
    names = [ts.rolling(symbols, length, base)[at[spread]] for base in (ts.BASE_A, ts.BASE_B)]
    place = np.concatenate([head, spread])
    none = pa.nulls(len(head), pa.int64())
    return pa.table({
        "doc": table["doc"].to_numpy()[text[place]], "row": table["row"].to_numpy()[text[place]],
        "start": start[place].astype(np.int32),
        "size": np.append(count, np.ones(len(spread))).astype(np.int32),
        **{k: pa.chunked_array([none, pa.array(v.view(np.int64))]) for k, v in zip(("one", "two"), names)},
        "shard": np.full(len(place), table["shard"][0].as_py(), dtype=np.int32)})


def merge_shards(table: pa.Table) -> pa.Table:
    """Stretches as they are, and of the strings that several shards hold all places but the first."""
    named = table["one"].is_valid().to_numpy()
    row, start, size = (table[c].to_numpy() for c in ("row", "start", "size"))
    doc = sr.ranks(table["doc"].to_numpy(), row)
    out = [np.flatnonzero(~named)]
    where = np.flatnonzero(named)
    one, two, shard = (table[c].fill_null(0).to_numpy() for c in ("one", "two", "shard"))
    key = ts.mix(one.view(ts.U64) + ts.mix(two.view(ts.U64)))
    known = np.zeros(0, dtype=np.int64)  # the first place of each string so far, by name
    for one_shard in ts.distinct(shard[where]):
        new = where[shard[where] == one_shard]
        new = new[np.argsort(key[new])]
        at = np.searchsorted(key[known], key[new])
        there = np.append(key[known], 0)[at] == key[new]
        there &= at < len(known)
        old, both = known[at[there]], new[there]
        later = (doc[both] > doc[old]) | (doc[both] == doc[old]) & (start[both] > start[old])
        out.append(np.where(later, both, old))
        known[at[there]] = np.where(later, old, both)
        known = np.insert(known, at[~there], new[~there])
    rows = np.concatenate(out)
    return pa.table({"row": row[rows], "start": start[rows], "size": size[rows]})


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """``(doc_id, text, n_bytes, n_removed, n_spans)`` per row of ``docs`` (``doc_id``, ``text``).

    Every byte covered by a string of ``length`` bytes that also starts earlier (in a smaller
    ``doc_id``, or earlier in the document) goes, judged on the input; strings do not cross
    documents and may overlap. ``text`` is binary, the UTF-8 bytes that stay, since a cut can fall
    inside a character; ``n_spans`` counts the longest removed stretches.

    Null and empty texts are empty. A null ``doc_id`` comes after all others. Equal rows get equal
    results; if texts differ under one ``doc_id`` or have none, one of them keeps what they share. An
    empty table gives no rows.
    """
    if length < 2 * PIECE:
        raise ValueError(f"strings have at least {2 * PIECE} bytes")
    texts = sr.texts_of(docs.select("doc_id", "text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = ceil((n_bytes + 1) / SHARD_BYTES)
    lone = sr.lone_runs(texts, lambda data, offsets: byte_runs(data, offsets, length))
    marked = texts.join(lone.hint("merge"), "row", "left").select("doc", "text", "lone", "row", "rest")

    def candidates(data: np.ndarray, offsets: np.ndarray, lists: pa.Array, a: int, b: int) -> sr.Runs:
        runs, first = byte_runs(data, offsets, length)
        return sr.without(runs, first, *sr.listed(lists, a, b))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            for a, b, data, offsets in ts.slices(batch.column(1), ts.SLICE_BYTES // 2):
                runs = candidates(data, offsets, batch.column(2), a, b)
                end = runs.start + runs.size + length - 1
                one, two = (ts.span_hash(ts.prefix_hash(data, base), runs.start, end, base)
                            for base in (ts.BASE_A, ts.BASE_B))
                start = runs.start - offsets[runs.text]
                new = sr.first_of_each(one, sr.ranks(ids[a:b], rows[a:b])[runs.text], start)
                text = a + runs.text[new]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[new].view(np.int64)) for c in (runs.key, one, two)), pa.array(ids[text]), pa.array(rows[text]),
                     pa.array(start[new].astype(np.int32)), pa.array(runs.size[new].astype(np.int32)),
                     pa.array(runs.doubled[new]), *(side.take(pa.array(new)) for side in sides(data, runs, length))],
                    names=["key", "one", "two", "doc", "row", "start", "size", "doubled", "before", "after"])

    named = marked.mapInArrow(
        name, "key long, one long, two long, doc long, row long, start int, size int, doubled boolean, "
        "before int, after int")
    # One value per run, whole in each of its uses, so Spark computes and shuffles the runs once. A join
    # on the key would filter nulls in some uses alone; filtering here keeps them equal.
    first_runs = named.where("key IS NOT NULL").groupBy("key", "one", "two").agg(
        F.min(F.struct("doc", "row", "start", "size", "doubled", "before", "after")).alias("run"))

    # Runs filed together with others of a different text are compared if they share a side with one of
    # them, or if the piece repeats itself in a run, which then has more sides than two.
    kinds = first_runs.groupBy("key").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("run.doubled").alias("any"),
        F.sum(F.col("run.size") + length).alias("bytes"))
    filed = first_runs.join(kinds.where("kinds > 1 or any").hint("merge"), "key")
    before, after = (F.count(side).over(Window.partitionBy("key", side)) for side in ("run.before", "run.after"))
    unsure = filed.withColumns({"before": before, "after": after}).where("any or before > 1 or after > 1").select(
        "run.row", "run.start", "run.size", "key", F.ceil(
            F.greatest("kinds", F.col("bytes") / RUN_BYTES) / shard_runs).cast("int").alias("parts"), "one")
    part = F.when(F.col("parts") > 1, F.pmod("one", "parts")).otherwise(0)
    parts = unsure.select("row", F.struct("start", "size", "parts", F.pmod(
        F.xxhash64("key", part), F.lit(shards)).cast("int").alias("shard")).alias("run"))
    wanted = parts.groupBy("row").agg(F.collect_list("run").alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1)):
                lists = batch.column(2).slice(a, b - a)
                row = np.repeat(np.arange(b - a), lists.value_lengths().fill_null(0).to_numpy())
                start, size, spread, shard = (f.to_numpy() for f in lists.flatten().flatten())
                span = size.astype(np.int64) + length - 1
                raw = data[ts.gather(offsets[row] + start, span)]
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(np.append(0, np.cumsum(span))), pa.py_buffer(raw.tobytes())])
                ids, rows = (batch.column(c).slice(a, b - a).to_numpy()[row] for c in (0, 3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(ids), pa.array(rows), pa.array(start), pa.array(size), pa.array(spread),
                     text.cast(pa.binary())], names=["shard", "doc", "row", "start", "size", "parts", "text"])

    fetched = texts.join(wanted.hint("merge"), "row", "left").select("doc", "text", "runs", "row", "rest").mapInArrow(
        fetch, "shard int, doc long, row long, start int, size int, parts int, text binary")
    compared = fetched.groupBy("shard").applyInArrow(
        lambda table: repeated_in_shard(table, length),
        "doc long, row long, start int, size int, one long, two long, shard int")
    # Names are spread evenly, so equal ranges hold about as many; stretches go anywhere.
    ranged = F.floor((F.coalesce("one", F.xxhash64("row", "start")) / F.lit(2.0**64) + 0.5) * shards)
    merged = compared.groupBy(ranged.alias("range")).applyInArrow(merge_shards, "row long, start int, size int")
    gone = merged.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("gone"))
    stay = first_runs.groupBy("run.row").agg(F.collect_list("run.start").alias("stay"))
    joined = texts.join(lone.hint("merge"), "row", "left").join(stay.hint("merge"), "row", "left").join(
        gone.hint("merge"), "row", "left").select("text", "lone", "stay", "gone", "rest", "doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(0), ts.SLICE_BYTES // 2):
                runs = candidates(data, offsets, batch.column(1), a, b)
                row, place = sr.listed(batch.column(2), a, b)
                whole = ~np.isin(runs.start, offsets[row] + place)
                lists = batch.column(3).slice(a, b - a)
                row = np.repeat(np.arange(b - a), lists.value_lengths().fill_null(0).to_numpy())
                place, size = (f.to_numpy() for f in lists.flatten().flatten())
                at = np.concatenate([ts.gather(runs.start[whole], runs.size[whole]),
                                     ts.gather(offsets[row] + place, size)])
                removed = ts.covered(at, length, len(data))
                opening = removed & ~np.append(False, removed[:-1])[:len(removed)]
                border = offsets[:-1][np.diff(offsets) > 0]
                opening[border] = removed[border]
                kept = np.append(0, np.cumsum(~removed))[offsets]
                new = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [
                    None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~removed].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(4).field(0).slice(a, b - a), new.cast(pa.binary()), pa.array(np.diff(offsets)),
                     pa.array(ts.sums(removed, offsets)), pa.array(ts.sums(opening, offsets))],
                    names=["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
