"""Packing: every id in exactly one piece, full windows, and an even mixture of sources."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeload.llm import packing, textscan

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# The same vocabulary in another library's format, as the truth to compare with.
TOOL = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode(text):
    return TOOL.encode(text, add_special_tokens=False).ids


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\té\xa0'sa1.　\x85\x1c"),
                                           st.characters(exclude_categories=["Cs"])), max_size=30), max_size=5))
def test_ids_are_the_tokenizers(texts):
    texts = texts + ["a  b é  c\xa0 d it's <|endoftext|> x", "<|endof", "text|>", "a  <|endoftext|><|endoftext|>\n b",
                     "<|endoftext|>"]
    ids, first = packing.token_ids(*textscan.text_buffer(pa.array(texts, pa.string())), MODEL)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [encode(t) for t in texts]


def check(docs, pieces, window):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in docs.items():
        ids = np.array(encode(text or "") + [0], dtype="<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["length"] > 0 and p["doc_tokens"] == len(ids)
            assert p["ids"] == ids[at:at + p["length"]].tolist() and zlib.crc32(ids[at:at + p["length"]]) == p["ids_crc32"]
            at += p["length"]
        assert at == len(ids)
    lengths = []
    for s in by_sequence.values():
        at = 0
        for p in sorted(s, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        lengths.append(at)
    assert sorted(by_sequence) == list(range(len(by_sequence))) and max(lengths) <= window
    return by_sequence, lengths


def test_windows(spark):
    rng = random.Random(4)
    docs = {i: " ".join(rng.choice(["alpha", "beta", "é", "gamma\n"]) for _ in range(rng.randrange(300)))
            for i in range(300)}
    docs |= {300: None, 301: ""}
    rows = [(i, t, rng.choice(["a", "a", "a", "b", None]), 1) for i, t in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, ids int").repartition(3)
    pieces = packing.pack(frame, MODEL, window=256, least_piece=16, block_tokens=20000).collect()
    sequences, lengths = check(docs, pieces, 256)
    assert sum(n < 256 for n in lengths) <= 5
    total = sum(p["length"] for p in pieces)
    share = {s: sum(p["length"] for p in pieces if p["source"] == s) / total for s in ("a", "b", "")}
    full = [s for s in list(sequences.values())[:-20] if sum(p["length"] for p in s) == 256]
    near = [abs(sum(p["length"] for p in s if p["source"] == "a") - 256 * share["a"]) < 64 for s in full]
    assert np.mean(near) > 0.8
    assert packing.pack(frame.limit(0), MODEL).count() == 0
