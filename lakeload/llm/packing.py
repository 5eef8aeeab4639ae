"""Mixture-controlled packing of token streams into fixed windows.

Every source has a queue of documents. Windows are filled by deficit round-robin: with each window
a source earns credit in proportion to its share of the mixture, and is served in turn while its
credit lasts. What a source got too little or too much of stays on its account, so the mixture holds
over any stretch of windows, not only on average.

The corpus is packed in blocks of a bounded number of tokens, side by side. A prefix sum over the
blocks' token counts tells each block what its predecessors leave on the accounts and where its
window numbers begin, so deficits carry across blocks as they do across windows.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import textscan as ts
from lakeload.session import shared_root

WINDOW = 1024
BLOCK_TOKENS = 4 << 20
# A source is served once its credit reaches so many tokens, which keeps pieces from being tiny.
LEAST_PIECE = 128
END_OF_DOCUMENT = 0

# How byte-level vocabularies of this family split a text before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_tokenizers: dict[str, tiktoken.Encoding] = {}
_added: dict[str, dict[bytes, int]] = {}


def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file (one base64 token and its id per line), loaded once
    per worker. It knows no added tokens, see :func:`added_tokens`."""
    if path not in _tokenizers:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
        _tokenizers[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _tokenizers[path]


def added_tokens(path: str) -> dict[bytes, int]:
    """Tokens that stand for a whole string wherever it occurs, such as the end of a text, with their
    ids: from the JSON file of the same vocabulary beside the rank file, read once per worker."""
    if path not in _added:
        with open(path.removesuffix(".tiktoken") + ".json", encoding="utf-8") as file:
            text = file.read()
        # Only this list is parsed: the vocabulary behind it would take up much of a worker's memory.
        start = re.search(r'"added_tokens"\s*:\s*', text).end()
        tokens, _ = json.JSONDecoder().raw_decode(text, start)
        _added[path] = {t["content"].encode(): t["id"] for t in tokens}
    return _added[path]


def added_spans(raw: bytes, offsets: np.ndarray, added: dict[bytes, int]) -> Iterator[tuple[int, int]]:
    """Where added tokens stand in the texts of a buffer, from the left."""
    if not any(token in raw for token in added):
        return
    pattern = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))))
    match = pattern.search(raw)
    while match:
        a, b = match.span()
        whole = offsets[np.searchsorted(offsets, a, side="right")] >= b
        if whole:
            yield a, b
        match = pattern.search(raw, b if whole else a + 1)


def token_ids(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a buffer, and the index of each text's first id.

    A byte-level tokenizer never joins a word with the space behind it. So the text is cut before
    such spaces and around added tokens, and each distinct part is encoded once.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    # Behind a printable ASCII character, or a letter of the Latin-1 supplement.
    plain = (data > 32) & (data < 127)
    plain[1:] |= data[:-1] == 0xC3
    cut = data == 32
    cut[1:] &= plain[:-1]
    cut[0] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    raw, added = data.tobytes(), added_tokens(path)
    for a, b in added_spans(raw, offsets, added):
        cut[a:b] = False
        cut[a] = True
        cut[b:b + 1] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], n)
    key = ts.span_hash(ts.prefix_hash(data), start, end)
    order = np.argsort(key)
    fresh = np.append(True, key[order[1:]] != key[order[:-1]])
    which = np.empty(len(key), dtype=np.int64)
    which[order] = np.cumsum(fresh) - 1
    where = order[fresh]
    encode = tokenizer(path).encode_ordinary
    parts = [raw[a:b] for a, b in zip(start[where].tolist(), end[where].tolist())]
    ids = [[added[part]] if part in added else encode(part.decode()) for part in parts]
    size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=int(size.sum()))
    text = np.searchsorted(offsets, start, side="right") - 1
    count = np.bincount(text, weights=size[which], minlength=len(offsets) - 1).astype(np.int64)
    return flat[ts.gather((np.cumsum(size) - size)[which], size[which])], np.append(0, np.cumsum(count))


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``(doc_id, source, ids, n)``: every document's ids, closed by ``end_id``, as packed 32-bit
    or, where the vocabulary allows, 16-bit integers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_type(tokenizer_file)
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(2)):
                ids, first = token_ids(data, offsets, tokenizer_file)
                raw = np.insert(ids, first[1:], end_id).astype(kind).tobytes()
                border = (first + np.arange(len(first))) * kind.itemsize
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), b - a, [None, pa.py_buffer(border.astype(np.int64)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                     packed.cast(pa.binary()), pa.array(np.diff(first) + 1)],
                    names=["doc_id", "source", "ids", "n"])

    rows = docs.select(docs["doc_id"].cast("long"), F.coalesce(docs["source"].cast("string"), F.lit("")),
                       docs["text"].cast("string"))
    return rows.mapInArrow(scan, "doc_id long, source string, ids binary, n long")


def id_type(tokenizer_file: str) -> np.dtype:
    most = max(tokenizer(tokenizer_file).n_vocab - 1, *added_tokens(tokenizer_file).values(), 0)
    return np.dtype("<u2" if most < 1 << 16 else "<u4")


def fill_windows(lengths: list[int], sources: list[int], share: np.ndarray, credit: np.ndarray,
                 window: int, least: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, window, offset)`` of one block by deficit round-robin."""
    queues: list[list[int]] = [[] for _ in share]
    for doc in range(len(lengths) - 1, -1, -1):
        queues[sources[doc]].append(doc)
    left = [0] * len(share)
    for doc, source in enumerate(sources):
        left[source] += lengths[doc]
    credit, share = credit.tolist(), share.tolist()
    at = [0] * len(lengths)
    ring = [s for s in range(len(share)) if left[s]]
    out, number, turn = [], 0, 0
    while ring:
        room = window
        earned = window / sum(share[s] for s in ring)
        for s in ring:
            credit[s] += share[s] * earned
        idle = 0
        while room and ring:
            turn %= len(ring)
            s = ring[turn]
            if credit[s] < min(least, left[s], room) and idle < len(ring):
                turn, idle = turn + 1, idle + 1
                continue
            if idle >= len(ring):  # nobody has enough: whoever is owed most closes the window
                turn = max(range(len(ring)), key=lambda i: credit[ring[i]])
                s = ring[turn]
            idle = 0
            take = min(room, left[s], max(int(credit[s]), min(least, room)))
            credit[s] -= take
            left[s] -= take
            while take:
                doc = queues[s][-1]
                part = min(take, lengths[doc] - at[doc])
                out.append((doc, at[doc], part, number, window - room))
                at[doc] += part
                take -= part
                room -= part
                if at[doc] == lengths[doc]:
                    queues[s].pop()
            if left[s]:
                turn += 1
            else:
                ring.pop(turn)
        number += 1
    return out


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, least_piece: int = LEAST_PIECE,
         block_tokens: int = BLOCK_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``source``, ``text``) into windows of ``window`` tokens.

    One row per piece: ``doc_id``, ``source``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and with ``with_ids`` the ``ids``. Each id of each document lies
    in exactly one piece; only the last window of a block of ``block_tokens`` can be short.

    The mixture aimed at is that of the corpus, so all sources last to the end. Null and empty texts
    consist of the closing id; a null source is a source of its own. Repeated rows are packed each
    for itself; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    tokens = tokenised(docs, tokenizer_file).checkpoint()
    total = tokens.agg(F.sum("n")).first()[0] or 0
    blocks = max(ceil(total / block_tokens), 1)
    # Checkpointed rows keep their places, so each row's block is the same whenever it is computed.
    placed = tokens.withColumn("block", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()),
                                               F.lit(blocks)).cast("int"))
    counted = placed.groupBy("block", "source").agg(F.sum("n").alias("n"))
    shares = counted.groupBy("source").agg((F.sum("n") / F.lit(float(max(total, 1)))).alias("share"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = counted.groupBy("block").agg(F.sum("n").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum(F.ceil(F.col("n") / window)).over(earlier), F.lit(0)).alias("windows_before"))
    served = F.coalesce(F.sum("n").over(earlier.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    accounts = counted.withColumn("served", served).join(whole, "block").join(shares, "source").select(
        "block", "source", "share", (F.col("share") * F.col("tokens_before") - F.col("served")).alias("credit"),
        "windows_before").toDF("part", "owner", "share", "credit", "windows_before")

    def fill(key, rows: pa.Table, account: pa.Table) -> pa.Table:
        kind = id_type(tokenizer_file)
        names = {s: i for i, s in enumerate(account["owner"].to_pylist())}
        ids = rows["ids"].combine_chunks()
        sources = rows["source"].to_pylist()
        pieces = fill_windows(rows["n"].to_pylist(), [names[s] for s in sources],
                              account["share"].to_numpy(), account["credit"].to_numpy(), window, least_piece)
        doc, start, length, number, offset = (np.array(c, dtype=np.int64) for c in zip(*pieces))
        views = [np.frombuffer(x.as_buffer(), kind) for x in ids]
        parts = [views[d][a:a + n].astype("<u4") for d, a, n, _, _ in pieces]
        out = {"doc_id": rows["doc_id"].take(pa.array(doc)), "source": rows["source"].take(pa.array(doc)),
               "start": start, "length": length,
               "ids_crc32": np.array([zlib.crc32(p) for p in parts], dtype=np.int64),
               "doc_tokens": rows["n"].take(pa.array(doc)),
               "sequence_id": number + account["windows_before"][0].as_py(), "offset": offset}
        if with_ids:
            out["ids"] = pa.array([p.view("<i4") for p in parts], pa.list_(pa.int32()))
        return pa.table(out)

    schema = ("doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)
    return placed.groupBy("block").cogroup(accounts.groupBy("part")).applyInArrow(fill, schema)
