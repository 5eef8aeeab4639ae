"""Repeated byte strings against a plain search, and the suffix arrays against sorting."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import suffix_dedup as sd


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_suffix_array_and_common_prefixes(values):
    values = values + [0]
    order = sd.suffix_array(np.array(values, dtype=np.int16)).tolist()
    assert order == sorted(range(len(values)), key=lambda i: values[i:])
    common = sd.common_prefixes(np.array(values, dtype=np.int16), np.array(order)).tolist()
    for k in range(1, len(order)):
        a, b = values[order[k - 1]:], values[order[k]:]
        want = 0
        while want < min(len(a), len(b)) and a[want] == b[want] != 0:
            want += 1
        assert common[k] == want


def brute(rows, n):
    seen, out = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, dtype=bool)
        for a in range(len(raw) - n + 1):
            if raw[a:a + n] in seen:
                gone[a:a + n] = True
            seen.add(raw[a:a + n])
        spans = int(np.sum(gone[:-1] & ~np.append(False, gone[:-1])[:len(raw)]))
        out[i] = (bytes(c for c, g in zip(raw, gone) if not g), len(raw), int(gone.sum()), spans)
    return out


def test_matches_plain_search(spark):
    rng = random.Random(8)
    letters = "abcdefghé "
    parts = ["".join(rng.choice(letters) for _ in range(rng.randrange(90, 400))) for _ in range(8)]
    parts += ["x" * 250, "ab" * 120, "é" * 49 + "z"]
    texts = [None, "", "short"]
    for _ in range(70):
        text = ""
        for _ in range(rng.randrange(4)):
            part = rng.choice(parts)
            cut = rng.randrange(60)
            text += "".join(rng.choice(letters) for _ in range(rng.randrange(80))) + part[cut:] * rng.choice([1, 1, 2])
        texts.append(text)
    texts += texts[-4:]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    want = brute(rows, 100)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(4)
    for shard_runs in (sd.SHARD_RUNS, 3):  # the second spreads shared runs over several shards
        got = {r["doc_id"]: (bytes(r["text"]), r["n_bytes"], r["n_removed"], r["n_spans"])
               for r in sd.remove_repeated_strings(docs, shard_runs=shard_runs).collect()}
        assert got == want


def test_long_texts_that_repeat_themselves(spark):
    """Their runs are longer than one piece and than a shard."""
    unit = "".join(random.Random(3).choice("abcdef") for _ in range(700))
    rows = [(1, "a" * 80_000), (2, unit * 120), (3, "b" + unit[5:] * 60 + "a" * 300), (4, unit[:99])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute(rows, 100)
    got = sd.remove_repeated_strings(docs, shard_runs=50).collect()
    assert {r["doc_id"]: (bytes(r["text"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == want


def test_common_prefix_of_a_million_symbols():
    symbols = np.append(np.ones(1_000_000, np.int16), [2, 0]).astype(np.int16)
    order = np.append([1_000_001], np.append(np.arange(1_000_000), 1_000_000))
    common = sd.common_prefixes(symbols, order)
    assert common[2:1_000_001].tolist() == list(range(999_999, 0, -1))


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + "!"), (2, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in sd.remove_repeated_strings(docs).collect())
    assert got == [(0, len(text)), (1, 0), (1, 0), (2, 0)]
    assert sd.remove_repeated_strings(docs.limit(0)).count() == 0


def test_missing_and_shared_ids(spark):
    """One of the texts without an id, or under one id, keeps the string they share at one place."""
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    for doc in (None, 4):
        rows = [(doc, f"{name}{shared}{name}") for name in "ABC"] + [(doc, f"{shared}D")]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        got = sorted(r["n_removed"] for r in sd.remove_repeated_strings(docs).collect())
        assert got == [0] + [len(shared)] * 3


def test_runs_that_share_a_short_phrase_have_different_sides():
    """Only a common string gives two runs an equal side, so a phrase alone brings nothing to compare."""
    rng = random.Random(5)
    phrase = "".join(rng.choice("abcdef") for _ in range(40))

    def equal_sides(shared):
        texts = ["".join(rng.choice("ghijkl") for _ in range(150)) + shared
                 + "".join(rng.choice("ghijkl") for _ in range(150)) for _ in range(2)]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        runs, _ = sd.byte_runs(data, np.array([0, len(texts[0]), len(data)]), 100)
        return [set(zip(runs.key[runs.text == 0], s[runs.text == 0])) & set(zip(runs.key[runs.text == 1], s[runs.text == 1]))
                for s in (np.array([v if v is not None else -i for i, v in enumerate(side.to_pylist())])
                          for side in sd.sides(data, runs, 100))]

    assert equal_sides(phrase) == [set(), set()]
    assert any(equal_sides(phrase * 3))
