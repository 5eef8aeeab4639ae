"""Quality rules: how much of a document is repetition.

For several n-gram lengths the rules hash every run of words and measure the share of the
document's characters that lies inside runs occurring more than once; they also measure the
characters in repeated lines and the symbols per word. A document that goes over one of the
limits is not kept. Every document is judged on its own, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm import textscan as ts

# Word n-gram length -> largest share of characters inside n-grams that occur twice or more.
MAX_NGRAM_COVERAGE = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_LINE_COVERAGE = 0.20
MAX_SYMBOLS_PER_WORD = 0.1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, {ngrams}, line_coverage double, base_failed boolean, kept boolean")


def measure(data: np.ndarray, offsets: np.ndarray, max_ngram: dict[int, float],
            max_line: float, max_symbols: float) -> dict[str, np.ndarray]:
    """All measures of the texts of one buffer, one array entry per text."""
    start, end, first = ts.words(data, offsets)
    n_words = np.diff(first)
    doc = ts.owners(first)
    # Code points: every byte but the continuation bytes of UTF-8.
    points = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[end] - points[start]
    word_chars = ts.sums(chars, first)
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS.encode())] = True
    n_symbols = ts.sums(is_symbol[data], offsets)

    prefix = ts.prefix_hash(data)
    line_start, line_end = ts.spans_between(data == 10, offsets)
    words_before = np.searchsorted(start, line_end) - np.searchsorted(start, line_start)
    solid = words_before > 0
    line_start, line_end = line_start[solid], line_end[solid]
    line_first = np.searchsorted(line_start, offsets)
    line_doc = ts.owners(line_first).astype(ts.U64)
    _, again = ts.repeated(ts.mix(ts.span_hash(prefix, line_start, line_end) + line_doc))
    n_dup_lines = ts.sums(again, line_first)
    line_chars = np.where(again, points[line_end] - points[line_start], 0)
    whole = np.maximum(ts.sums(points[line_end] - points[line_start], line_first), 1)
    line_coverage = ts.sums(line_chars, line_first) / whole

    name = ts.span_hash(prefix, start, end)
    coverage, repeat_words = {}, np.zeros(len(n_words), dtype=np.int64)
    for n in sorted({5, *max_ngram}):
        at = np.flatnonzero(ts.inside_text(first, n))
        key = ts.mix(ts.rolling(name, n)[at] + doc[at].astype(ts.U64))
        twice, _ = ts.repeated(key)
        inside = ts.covered(at[twice], n, len(start))
        coverage[n] = ts.sums(np.where(inside, chars, 0), first) / np.maximum(word_chars, 1)
        if n == 5:
            repeat_words = ts.sums(inside, first)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    bad = base_failed | (line_coverage > max_line) | (n_symbols > max_symbols * n_words)
    for n, most in max_ngram.items():
        bad |= coverage[n] > most
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": repeat_words,
            **{f"coverage_{n}": coverage[n] for n in max_ngram},
            "line_coverage": line_coverage, "base_failed": base_failed, "kept": ~bad}


def repetition_coverage(docs: DataFrame, max_ngram: dict[int, float] | None = None,
                        max_line: float = MAX_LINE_COVERAGE,
                        max_symbols: float = MAX_SYMBOLS_PER_WORD) -> DataFrame:
    """Measures and verdict per row of ``docs`` (columns ``doc_id`` and ``text``; others ignored).

    ``n_words`` words without white space, ``word_chars`` their characters, ``n_symbols`` the
    characters of ``SYMBOLS``, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words``
    words inside 5-word runs that occur twice or more, ``coverage_N`` the share of characters in
    repeated N-word runs, ``line_coverage`` the share in repeated lines. ``base_failed`` marks
    texts of under ten words or with over a fifth of their words in repeated runs; ``kept`` is
    false for those and for texts over any limit. A null or empty text has no words and fails.
    Repeated rows are judged alike, a null ``doc_id`` stays null, an empty table gives no rows.
    """
    limits = dict(max_ngram or MAX_NGRAM_COVERAGE)
    schema = _SCHEMA.format(ngrams=", ".join(f"coverage_{n} double" for n in limits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1)):
                found = measure(data, offsets, limits, max_line, max_symbols)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *map(pa.array, found.values())],
                    names=["doc_id", *found])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(scan, schema)


def keep_good(docs: DataFrame, max_ngram: dict[int, float] | None = None,
              max_line: float = MAX_LINE_COVERAGE, max_symbols: float = MAX_SYMBOLS_PER_WORD) -> DataFrame:
    """The rows of ``docs`` that :func:`repetition_coverage` keeps, with all their columns."""
    limits = dict(max_ngram or MAX_NGRAM_COVERAGE)
    text = docs.columns.index("text")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(text)):
                kept = measure(data, offsets, limits, max_line, max_symbols)["kept"]
                yield batch.slice(a, b - a).filter(pa.array(kept))

    return docs.mapInArrow(sift, docs.schema)
