"""Piece encoding against the library's own segmentation, and round trips with dropout."""

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import piece_codec, textscan

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", "Hello world", "  two  spaces ", "line\nbreak\tand \x00", "ééé ÿ 漢字 🙂", "aaaaaaaaaaaaa " * 30,
         "x" * 3000, "banana bandana", " ", "a b", "cab" * 50]


def encode(texts, **options):
    data, offsets = textscan.text_buffer(pa.array(texts, pa.string()))
    tool = piece_codec.codec(MODEL)
    ids, first = tool.encode(data, offsets, **options)
    back, at = tool.decode(ids, first)
    out = [bytes(back[a:b]).decode() for a, b in zip(at, at[1:])]
    return [ids[a:b].tolist() for a, b in zip(first, first[1:])], out


def test_same_as_library_without_dropout():
    own, back = encode(TEXTS)
    assert own == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(TEXTS)
    assert back == TEXTS


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40), max_size=6),
       st.sampled_from([0.0, 0.3, 1.0]))
def test_round_trip(texts, dropout):
    assert encode(texts + ["▁ a▁"], dropout=dropout)[1] == texts + ["▁ a▁"]


def test_dropout_varies_and_repeats():
    texts = ["international cooperation " * 20]
    plain, one, two = (encode(texts, dropout=d, seed=s)[0][0] for d, s in ((0, 0), (0.2, 1), (0.2, 2)))
    assert len({tuple(plain), tuple(one), tuple(two)}) == 3
    assert one == encode(texts, dropout=0.2, seed=1)[0][0]
    assert len(plain) < len(one) < len(encode(texts, dropout=1.0)[0][0])


def test_every_occurrence_draws_for_itself():
    ids, first = piece_codec.codec(MODEL).encode(
        *textscan.text_buffer(pa.array(["international"] * 2000)), dropout=0.1, salt=np.arange(2000))
    cuts = {tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:])}
    assert len(cuts) > 50
    whole = encode(["international"])[0][0]
    share = np.mean([ids[a:b].tolist() == whole for a, b in zip(first, first[1:])])
    assert 0.05 < share < 0.9
    words = encode(["international " * 2000], dropout=0.1)[0][0]
    assert len(words) > 2500


def test_shared_cuts_are_those_of_a_run_of_its_own():
    """Merging every occurrence for itself gives the same as sharing cuts without a skipped merge."""
    tool = piece_codec.codec(MODEL)
    text = "the cat sat on the international mat and the banana bandana " * 40
    data, offsets = textscan.text_buffer(pa.array([text]))
    shared = tool.encode(data, offsets, dropout=0.1)[0].tolist()
    always = piece_codec.PieceCodec(MODEL)
    always._any_skipped = lambda keys, *_: np.ones(len(keys), dtype=bool)
    assert always.encode(data, offsets, dropout=0.1)[0].tolist() == shared


def test_documents(spark):
    rows = [(1, "same text here"), (1, "same text here"), (None, "x"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, ids int")
    got = piece_codec.encode_documents(docs, MODEL).collect()
    assert len(got) == 5 and all(r["lossless"] for r in got)
    assert got[0]["ids"] == got[1]["ids"] and got[3]["ids"] == got[4]["ids"] == []
    assert piece_codec.encode_documents(docs.limit(0), MODEL).count() == 0
