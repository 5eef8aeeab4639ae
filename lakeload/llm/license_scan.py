"""License scan: which known license notices a document carries.

Notices and documents are compared as sets of word shingles. For every notice length a window of
that length slides over the document, in steps of an eighth of it, so windows overlap and one of
them holds any copy of the notice almost whole. A window's MinHash signature is cut into bands of
one row each; a notice is retrieved when a band agrees. With ``BANDS`` bands a window that holds
four fifths of a notice's shingles (similarity 0.6 or more with the step's slack) is retrieved
with a probability above 1 - 0.4**BANDS. Every retrieved pair is then verified exactly: the share
of the notice's shingles that the window contains. Documents that have too few of a notice's shingles
anywhere are left out before.

A notice of fewer than ``SHORT_WORDS`` words is a single shingle of its own length: a share of its
shingles could only spare words at its ends, where the version stands. Where several begin at the same
word the longest counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm import textscan as ts
from lakeload.llm.license_notices import NOTICES, wordings

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 16
SHORT_WORDS = 15


def shingles(data: np.ndarray, offsets: np.ndarray, n: int = SHINGLE_WORDS
             ) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, first)``: all shingles of ``n`` plain words, in order, and each text's first."""
    plain, start, end, first = ts.plain_words(data, offsets)
    at = np.flatnonzero(ts.inside_text(first, n))
    names = ts.rolling(ts.span_hash(ts.prefix_hash(plain), start, end), n)[at]
    return names, np.searchsorted(at, first)


def signature(names: np.ndarray, bands: int) -> np.ndarray:
    """One row of hash values per band."""
    return np.stack([(ts.mix(names + ts.U64(17 * b + 1)) >> ts.U64(32)).astype(np.uint32)
                     for b in range(bands)])


def sliding_least(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values of each row, by doubling."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:, :-width], values[:, width:])
        width *= 2
    return values if width == n else np.minimum(values[:, :values.shape[1] - (n - width)],
                                                values[:, n - width:])


def text_of(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(raw, np.uint8), np.array([0, len(raw)])


class Phrases:
    """Short notices, found word by word."""

    def __init__(self, known: list[tuple[int, str]]):
        by_length: dict[int, dict[int, int]] = {}
        heads = []
        for i, wording in known:
            plain, start, end, _ = ts.plain_words(*text_of(wording.encode()))
            words = ts.span_hash(ts.prefix_hash(plain), start, end)
            by_length.setdefault(len(words), {})[int(ts.rolling(words, len(words))[0])] = i
            heads.append(words[0])
        self.heads = np.unique(np.array(heads, dtype=ts.U64))
        self.tables = []
        for length in sorted(by_length, reverse=True):
            keys = np.array(sorted(by_length[length]), dtype=ts.U64)
            self.tables.append((length, keys, np.array([by_length[length][int(k)] for k in keys])))

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(word, notice)`` where notices begin; of several at one word the longest."""
        at = np.flatnonzero(member(self.heads, words))
        closing = first[np.searchsorted(first, at, side="right")] if len(at) else at
        prefix = ts.prefix_hash(words)
        _, down = ts.powers(ts.BASE_A, len(prefix))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for length, keys, notices in self.tables:
            fit = np.flatnonzero(at + length <= closing)
            spot = at[fit]
            names = ts.mix((prefix[spot + length] - prefix[spot]) * down[spot])
            hit = member(keys, names)
            out.append((spot[hit], notices[np.searchsorted(keys, names[hit])]))
            rest = np.ones(len(at), dtype=bool)
            rest[fit[hit]] = False
            at, closing = at[rest], closing[rest]
        return tuple(np.concatenate(x) for x in zip(*out))


def member(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted keys; a small table of hash bits rules most out."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    table = np.zeros(1 << 20, dtype=bool)
    table[keys >> ts.U64(44)] = True
    out = table[values >> ts.U64(44)]
    maybe = np.flatnonzero(out)
    place = np.minimum(np.searchsorted(keys, values[maybe]), len(keys) - 1)
    out[maybe] = keys[place] == values[maybe]
    return out


class Templates:
    """Notices as shingle sets, grouped by length, with their MinHash signatures, and short ones."""

    def __init__(self, known: list[tuple[str, str]], shingle_words: int, bands: int):
        self.names, self.n, self.bands = sorted({name for name, _ in known}), shingle_words, bands
        self.sets, self.owner, self.by_size, short = [], [], {}, []
        for name, wording in known:
            data, offsets = text_of(wording.encode())
            count = len(ts.plain_words(data, offsets)[1])
            if not count:
                raise ValueError(f"notice {name} has no words")
            if count < max(SHORT_WORDS, shingle_words):
                short.append((self.names.index(name), wording))
                continue
            found, _ = shingles(data, offsets, shingle_words)
            self.by_size.setdefault(len(found), []).append(len(self.sets))
            self.sets.append(np.unique(found))
            self.owner.append(self.names.index(name))
        self.minima = [signature(s, bands).min(axis=1) for s in self.sets]
        self.all = np.unique(np.concatenate([np.zeros(0, ts.U64), *self.sets]))
        self.phrases = Phrases(short)

    def search(self, data: np.ndarray, offsets: np.ndarray, least: float
               ) -> dict[tuple[int, int], tuple[float, int]]:
        """``(text, notice) -> (containment, first word)`` of the best window, where it reaches
        ``least``."""
        plain, start, end, first_word = ts.plain_words(data, offsets)
        words = ts.span_hash(ts.prefix_hash(plain), start, end)
        found: dict[tuple[int, int], tuple[float, int]] = {}
        at, notice = self.phrases.search(words, first_word)
        text = np.searchsorted(first_word, at, side="right") - 1
        for t, i, a in zip(text.tolist(), notice.tolist(), (at - first_word[text]).tolist()):
            found[t, i] = (1.0, min(a, found.get((t, i), (1.0, a))[1]))
        inside = np.flatnonzero(ts.inside_text(first_word, self.n))
        names, first = ts.rolling(words, self.n)[inside], np.searchsorted(inside, first_word)
        known = ts.sums(member(self.all, names), first)
        for t in np.flatnonzero(known >= least * min(map(len, self.sets), default=np.inf)).tolist():
            for i, best in self._in_text(names[first[t]:first[t + 1]], int(known[t]), least).items():
                if best[0] > found.get((t, i), (0.0, 0))[0]:
                    found[t, i] = best
        return found

    def _in_text(self, names: np.ndarray, known: int, least: float) -> dict[int, tuple[float, int]]:
        """The long notices of one text, which has ``known`` shingles of any notice."""
        rows = signature(names, self.bands)
        hits: list[tuple[float, int, int, int]] = []
        for size, members in self.by_size.items():
            members = [i for i in members if known >= least * len(self.sets[i])]
            if not members:
                continue
            step = max(size // 8, 1)
            width = min(size + step - 1, len(names))
            begin = np.append(np.arange(0, len(names) - width, step), len(names) - width)
            least_of = sliding_least(rows, width)[:, begin]
            for i in members:
                shares = [(float(np.isin(self.sets[i], names[a:a + width]).mean()), -a) for a in
                          begin[(least_of == self.minima[i][:, None]).any(axis=0)].tolist()]
                share, a = max(shares, default=(0.0, 0))
                if share >= least:
                    hits.append((share, -a, size, self.owner[i]))
        out: dict[int, tuple[float, int]] = {}
        for share, a, size, name in sorted(hits, key=lambda h: (-h[0], h[1])):
            # Notices of one family differ in a few words: at one place the best of them counts.
            if not any(best > share and abs(a - b) < size / 2 and 2 * size < 3 * other < 4.5 * size
                       for best, b, other, _ in hits):
                out.setdefault(name, (share, a))
        return out


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None,
                  least: float = MIN_CONTAINMENT, shingle_words: int = SHINGLE_WORDS,
                  bands: int = BANDS) -> DataFrame:
    """``(doc_id, licenses)`` per row of ``docs``: the notices found in its whole text.

    ``notices`` (wordings by name) takes the place of the known ones.
    ``licenses`` is an array, by name, of the notice, the share of its shingles found together and
    the word at which the best window begins; empty for null, empty and other texts without one.
    Letter case, punctuation and white space do not count. Repeated rows give equal results; an
    empty table gives no rows.
    """
    templates = Templates(list(notices.items()) if notices else wordings(), shingle_words, bands)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()),
                                   ("first_word", pa.int64())]))
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1)):
                out: list[list[dict]] = [[] for _ in range(b - a)]
                for (text, i), (share, at) in sorted(templates.search(data, offsets, least).items()):
                    out[text].append({"license": templates.names[i], "containment": share,
                                      "first_word": at})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(out, item)], names=["doc_id", "licenses"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(
        scan, "doc_id long, licenses array<struct<license string, containment double, first_word long>>")
