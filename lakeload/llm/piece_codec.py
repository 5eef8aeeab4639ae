"""SentencePiece BPE encoding with seeded merge-dropout, and its lossless decoding.

Encoding starts from single characters and always carries out the merge of the best-ranked pair
on the agenda of a word. With dropout, each candidate merge is skipped when a keyed hash of the
seed, the document, the word's position and the pair's place in it falls below the rate, so every
occurrence of a word is cut in its own way, repeatably on any machine. Whatever the cut, the pieces
join to the same text.

A task handles a few megabytes of text at a time, all words side by side in numpy. Each distinct word
is encoded once without dropout, which also lists the merges that come up. Occurrences that skip none
of them share that result; all others are merged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm import textscan as ts

MARK = 0x2581  # the character that stands for a space in pieces
NONE = np.int32(1 << 30)
MERGE_WORDS = 1 << 16  # merged side by side, which bounds the memory
SLOT_BITS = 21


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in ids]
        number = {p: i for i, p in zip(ids, pieces) if plain[i]}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.single = np.full(0x110000, -1, dtype=np.int64)
        for p, i in number.items():
            if len(p) == 1:
                self.single[ord(p)] = i
        by_score = sorted(number.values(), key=lambda i: (-model.get_score(i), i))
        rank = np.zeros(len(pieces), dtype=np.int32)
        rank[by_score] = np.arange(len(by_score))
        pairs = sorted({(number[p[:k]] << 20 | number[p[k:]], i) for p, i in number.items()
                        for k in range(1, len(p)) if p[:k] in number and p[k:] in number})
        self.pair_keys = np.array([k for k, _ in pairs], dtype=np.int64)
        self.pair_piece = np.array([i for _, i in pairs], dtype=np.int32)
        self.pair_rank = rank[self.pair_piece]
        # Pairs by a short hash of their key; the few that share one are also found by search.
        slot = self._slot(self.pair_keys)
        self.slots = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.slots[slot] = np.arange(len(slot))
        self.crowded = np.zeros(1 << SLOT_BITS, dtype=bool)
        self.crowded[slot[self.slots[slot] != np.arange(len(slot))]] = True
        text = [b""] * len(pieces)
        for p, i in number.items():
            text[i] = p.replace(chr(MARK), " ").encode()
        for b, i in enumerate(self.byte_ids):
            text[i] = bytes([b])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_length = np.array([len(t) for t in text])
        self.text_start = np.cumsum(self.text_length) - self.text_length

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(ts.U64) * ts.U64(ts.BASE_A) >> ts.U64(64 - SLOT_BITS)).astype(np.int64)

    @staticmethod
    def _event(place: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Name of a candidate merge within its word."""
        return ts.mix(place.astype(ts.U64) << ts.U64(40) ^ pair.astype(ts.U64))

    @staticmethod
    def _skipped(key: np.ndarray, event: np.ndarray, dropout: float) -> np.ndarray:
        """Whether dropout skips a candidate merge in the occurrence that ``key`` names."""
        return ts.mix(key + event) >> ts.U64(11) < ts.U64(round(dropout * 2.0 ** 53))

    def _agenda(self, left: np.ndarray, right: np.ndarray, key: np.ndarray, place: np.ndarray,
                dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; pairs that cannot merge, or are skipped, rank last."""
        want = left.astype(np.int64) << 20 | right
        slot = self._slot(want)
        at = self.slots[slot]
        again = np.flatnonzero(self.crowded[slot])
        at[again] = np.minimum(np.searchsorted(self.pair_keys, want[again]), len(self.pair_keys) - 1)
        ok = (self.pair_keys[at] == want) & (left >= 0) & (right >= 0)
        if dropout > 0:
            ok &= ~self._skipped(key, self._event(place, want), dropout)
        return np.where(ok, self.pair_rank[at], NONE), self.pair_piece[at]

    def merge(self, symbols: np.ndarray, first: np.ndarray, keys: np.ndarray, dropout: float,
              events: list[tuple[np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words; returns the pieces and their number per word.

        ``events`` takes up the word and name of every candidate merge that comes up."""
        def note(at: np.ndarray, following: np.ndarray) -> None:
            if events is not None:
                able = rank[at] != NONE
                at, following = at[able], following[able]
                pair = symbols[at].astype(np.int64) << 20 | symbols[following]
                events.append((word[at], self._event(place[at], pair)))

        symbols = symbols.astype(np.int32)
        word = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
        place = (np.arange(len(symbols)) - first[word]).astype(np.int32)
        total = np.diff(first).copy()
        out_word, out_place, out_piece = [], [], []
        rank, piece = self._agenda(symbols, np.append(symbols[1:], symbols[:1]), keys[word], place, dropout)
        rank[np.append(word[1:] != word[:-1], True)] = NONE
        note(np.arange(len(symbols) - 1), np.arange(1, len(symbols)))
        while len(symbols):
            last = np.append(word[1:] != word[:-1], True)
            begin = np.flatnonzero(np.append(True, last[:-1]))
            size = np.diff(np.append(begin, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, begin), size)
            done = best == NONE
            if done.any():
                out_word.append(word[done])
                out_place.append(place[done])
                out_piece.append(symbols[done])
                live = ~done
                symbols, word, place, rank, piece, best = (
                    x[live] for x in (symbols, word, place, rank, piece, best))
                if not len(symbols):
                    break
            take = rank == best
            # Of overlapping pairs every second one merges, from the left.
            run = np.flatnonzero(take & ~np.append(False, take[:-1]))
            at = np.flatnonzero(take)
            at = at[(at - run[np.searchsorted(run, at, side="right") - 1]) % 2 == 0]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            np.subtract.at(total, word[at], 1)
            new_at = at - np.arange(len(at))
            symbols, word, place, rank, piece = (x[keep] for x in (symbols, word, place, rank, piece))
            # Only pairs beside a merge change.
            beside = np.zeros(len(symbols), dtype=bool)
            beside[new_at] = True
            beside[np.maximum(new_at - 1, 0)] = True
            look = np.flatnonzero(beside)
            following = np.minimum(look + 1, len(symbols) - 1)
            rank[look], piece[look] = self._agenda(
                symbols[look], symbols[following], keys[word[look]], place[look], dropout)
            rank[look[(word[following] != word[look]) | (following == look)]] = NONE
            note(look, following)
        if not out_word:
            return np.zeros(0, np.int32), total
        word, place, piece = map(np.concatenate, (out_word, out_place, out_piece))
        order = np.argsort(word.astype(np.int64) << 32 | place)
        return piece[order].astype(np.int64), total

    def encode(self, data: np.ndarray, offsets: np.ndarray, dropout: float = 0.0, seed: int = 0,
               salt: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts of a buffer, and the index of each text's first id.

        The draws of dropout depend on the text's ``salt`` (a number) and content.
        """
        n = len(offsets) - 1
        points = np.frombuffer(bytes(data).decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
        chars = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
        at = chars[offsets]
        # A written mark is no space: it goes by its bytes, as do characters without a piece.
        symbol = np.where(points == MARK, -1, self.single[np.where(points == 32, MARK, points)])
        symbol = np.where(symbol < 0, -1 - points, symbol)
        solid = np.flatnonzero(np.diff(at) > 0)
        mark = self.single[MARK]
        symbol = np.insert(symbol, at[solid], mark)
        first = at + np.searchsorted(solid, np.arange(n + 1))
        if not len(symbol):
            return np.zeros(0, np.int64), first
        # Words begin at a space that follows something else.
        head = symbol == mark
        head[1:] &= symbol[:-1] != mark
        head[first[:-1][np.diff(first) > 0]] = True
        start = np.flatnonzero(head)
        end = np.append(start[1:], len(symbol))
        text = np.searchsorted(first, start, side="right") - 1
        name = ts.span_hash(ts.prefix_hash(symbol), start, end)
        order = np.argsort(name)
        fresh = np.append(True, name[order[1:]] != name[order[:-1]])
        where, which = order[fresh], np.empty(len(name), dtype=np.int64)
        which[order] = np.cumsum(fresh) - 1
        size = end - start
        events: list[tuple[np.ndarray, np.ndarray]] = []
        parts = [self.merge(symbol[ts.gather(start[where], size[where])], np.append(0, np.cumsum(size[where])),
                            name[where], 0.0, events if dropout > 0 else None)]
        if dropout > 0:
            own = ts.span_hash(ts.prefix_hash(data), offsets[:-1], offsets[1:]) + ts.U64(seed % 2**64)
            own = ts.mix(own + ts.mix(salt.astype(ts.U64))) if salt is not None else ts.mix(own)
            position = np.arange(len(start)) - np.searchsorted(start, first)[text]
            keys = ts.mix(own[text] + position.astype(ts.U64))
            varied = np.flatnonzero(self._any_skipped(keys, which, len(where), events, dropout))
            done = len(where)
            for a in range(0, len(varied), MERGE_WORDS):
                some = varied[a:a + MERGE_WORDS]
                parts.append(self.merge(symbol[ts.gather(start[some], size[some])],
                                        np.append(0, np.cumsum(size[some])), keys[some], dropout))
                which[some] = done + np.arange(len(some))
                done += len(some)
        pieces, count = (np.concatenate(x) for x in zip(*parts))
        begin = np.cumsum(count) - count
        ids = pieces[ts.gather(begin[which], count[which])]
        per_text = np.bincount(text, weights=count[which], minlength=n).astype(np.int64)
        return self._with_bytes(ids, np.append(0, np.cumsum(per_text)))

    def _any_skipped(self, keys: np.ndarray, which: np.ndarray, n: int,
                     events: list[tuple[np.ndarray, np.ndarray]], dropout: float) -> np.ndarray:
        """Mask over occurrences: true where a merge that comes up in the word is skipped."""
        word, event = (np.concatenate(x) for x in zip(*events))
        order = np.argsort(word, kind="stable")
        event, count = event[order], np.bincount(word, minlength=n)
        begin = np.cumsum(count) - count
        skipped = np.zeros(len(keys), dtype=bool)
        live, turn = np.flatnonzero(count[which] > 0), 0
        while len(live):
            hit = self._skipped(keys[live], event[begin[which[live]] + turn], dropout)
            skipped[live[hit]] = True
            turn += 1
            live = live[~hit & (count[which[live]] > turn)]
        return skipped

    def _with_bytes(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(ids < 0)
        if not len(odd):
            return ids, first
        values, which = np.unique(-1 - ids[odd], return_inverse=True)
        raw = [chr(v).encode() for v in values.tolist()]
        length = np.array([len(r) for r in raw])
        flat = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        size = np.ones(len(ids), dtype=np.int64)
        size[odd] = length[which]
        out = np.repeat(ids, size)
        begin = np.cumsum(size) - size
        out[ts.gather(begin[odd], size[odd])] = flat[ts.gather((np.cumsum(length) - length)[which], size[odd])]
        return out, np.append(begin, len(out))[first]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts and their offsets, from :meth:`encode`'s result."""
        length = self.text_length[ids]
        data = self.text[ts.gather(self.text_start[ids], length)]
        offsets = np.append(0, np.cumsum(length))[first]
        solid = np.diff(offsets) > 0
        keep = np.ones(len(data), dtype=bool)
        keep[offsets[:-1][solid]] = False
        return data[keep], offsets - np.append(0, np.cumsum(solid))


_codecs: dict[str, PieceCodec] = {}


def codec(model_file: str) -> PieceCodec:
    """The model's codec, built once per worker."""
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``(doc_id, ids, n_ids, lossless)``: piece ids of every whole text.

    ``lossless`` tells that the ids decode to exactly the text. A null or empty text has no ids.
    Rows with equal ``doc_id`` and text get equal ids; an empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(model_file)
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1), ts.SLICE_BYTES // 2):
                doc = batch.column(0).slice(a, b - a)
                salt = doc.fill_null(0).to_numpy(zero_copy_only=False)
                ids, first = tool.encode(data, offsets, dropout, seed, salt)
                back, at = tool.decode(ids, first)
                same = at == offsets
                wrong = np.append(0, np.cumsum(back != data)) if len(back) == len(data) else None
                fine = same[:-1] & same[1:] & (np.diff(wrong[offsets]) == 0 if wrong is not None else False)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [doc, lists, pa.array(np.diff(first)), pa.array(fine)],
                    names=["doc_id", "ids", "n_ids", "lossless"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(scan, "doc_id long, ids array<int>, n_ids long, lossless boolean")
