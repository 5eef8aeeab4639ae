"""Vectorised reading of text columns inside tasks: words, lines and rolling hashes in numpy.

A task receives Arrow batches. Each batch's text column is one UTF-8 buffer with offsets, so all
its documents can be scanned at once instead of row by row. ``slices`` cuts a batch into runs of
whole documents of about two megabytes, which bounds the memory of the numpy temporaries however long
a batch is; a single longer text forms a slice of its own.

Hashes are polynomials over the ring of 64-bit integers. With an odd base every power has an
inverse, so prefix sums give the hash of any span in constant time, and equal spans have equal
hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
U64 = np.uint64
# Two odd bases: spans that must be told apart beyond doubt take both hashes.
BASE_A = 0x9E3779B97F4A7C15
BASE_B = 0xC2B2AE3D27D4EB4F
# The characters that separate words: tab, line feed, vertical tab, form feed, return and space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column as numpy arrays; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, data, offsets)`` for runs of whole texts of about ``limit`` bytes."""
    data, off = text_buffer(column)
    first, n = 0, len(off) - 1
    while first < n:
        end = int(np.searchsorted(off, off[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[off[first]:off[end]], off[first:end + 1] - off[first]
        first = end
    # Python workers live on between stages; what earlier batches held goes back to the system.
    pa.default_memory_pool().release_unused()


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse power for i below ``n`` (kept between calls of a worker)."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 64)
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=U64)
            p[0] = 1
            out.append(np.cumprod(p, dtype=U64))
        have = (out[0], out[1])
        if size <= SLICE_BYTES + 64:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def prefix_hash(values: np.ndarray, base: int = BASE_A) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads the hash of any span of ``values``."""
    up, _ = powers(base, len(values) + 1)
    out = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum((values.astype(U64) + U64(1)) * up[:len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASE_A
              ) -> np.ndarray:
    """Hash of each span ``[start, end)``, the same wherever the span lies; mixed with its length."""
    _, down = powers(base, len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(U64))


def rolling(values: np.ndarray, n: int, base: int = BASE_A) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values (one entry per start; may be empty)."""
    count = len(values) - n + 1
    if count <= 0:
        return np.zeros(0, U64)
    prefix = prefix_hash(values, base)
    _, down = powers(base, len(prefix))
    return mix((prefix[n:] - prefix[:count]) * down[:count])


def spans_between(is_gap: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs without a gap byte; runs end at text borders."""
    solid = np.zeros(len(is_gap) + 1, dtype=bool)
    solid[:-1] = ~is_gap
    begin = solid.copy()
    begin[1:] &= ~solid[:-1]
    border = offsets[:-1][np.diff(offsets) > 0]
    begin[border] = solid[border]
    stop = np.zeros(len(solid), dtype=bool)
    stop[1:] = solid[:-1] & ~solid[1:]
    inner = border[border > 0]
    stop[inner] |= solid[inner - 1]
    return np.flatnonzero(begin), np.flatnonzero(stop)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, first)``: byte spans of all words, and per text the index of its first word
    (with one closing entry)."""
    start, end = spans_between(SPACE[data], offsets)
    return start, end, np.searchsorted(start, offsets)


def owners(first: np.ndarray) -> np.ndarray:
    """Text index of every item, from the per-text first-item index."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def inside_text(first: np.ndarray, n: int) -> np.ndarray:
    """Mask over the starts of runs of ``n`` items: true where the run stays within one text."""
    total = int(first[-1])
    count = max(total - n + 1, 0)
    ok = np.ones(count, dtype=bool)
    for back in range(1, n):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < count)]] = False
    return ok


def covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Mask over ``total`` items: true where one of the runs ``[start, start + n)`` covers it."""
    delta = np.bincount(starts, minlength=total + 1)
    delta -= np.bincount(np.minimum(starts + n, total), minlength=total + 1)
    return np.cumsum(delta[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(any, later)`` masks: the key occurs more than once; it also occurs at a smaller index."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(keys)
    ranked = keys[order]
    head = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    twice, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    several = np.diff(np.append(head, len(keys))) > 1
    twice[order] = np.repeat(several, np.diff(np.append(head, len(keys))))
    later[:] = twice
    later[np.minimum.reduceat(order, head)] = False
    return twice, later


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values of an array, sorted."""
    keys = np.sort(keys)
    return keys[np.append(np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])]


def gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of the items of many spans, one span after the other."""
    total = np.zeros(len(length) + 1, dtype=np.int64)
    np.cumsum(length, out=total[1:])
    return np.repeat(start - total[:-1], length) + np.arange(total[-1])


# Bytes of plain words: letters, digits and everything beyond ASCII; A-Z taken as a-z.
PLAIN_GAP = np.ones(256, dtype=bool)
PLAIN_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def plain_words(data: np.ndarray, offsets: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(lower-cased data, start, end, first)`` of the words left when punctuation is ignored."""
    start, end = spans_between(PLAIN_GAP[data], offsets)
    return LOWER[data], start, end, np.searchsorted(start, offsets)
