"""Repeated passages against a plain search over all windows."""

import random
import re

import numpy as np

from lakeload.llm import passage_dedup as pd


def brute(rows, n):
    """Kept words per document, removing what windows that start earlier cover."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, removed = set(), {i: set() for i in words}
    for i in sorted(words):
        for a in range(len(words[i]) - n + 1):
            window = tuple(words[i][a:a + n])
            if window in seen:
                removed[i].update(range(a, a + n))
            seen.add(window)
    return {i: [w for k, w in enumerate(ws) if k not in removed[i]] for i, ws in words.items()}


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "xyzé" for b in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(18, 60))] for _ in range(8)]
    passages += [["a"] * 30, ["a", "b"] * 25, ["a", "a", "c"] * 15, ["q"] * 19]
    texts = [None, "", " \n", "one two"]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
            part = rng.choice(passages)
            cut = rng.randrange(0, 12)
            words += part[cut:] if rng.random() < 0.5 else part[:len(part) - cut]
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    texts += texts[-5:]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


def test_matches_plain_search(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        docs = spark.createDataFrame([(i, t, "s", i) for i, t in rows],
                                     "doc_id long, text string, source string, N_Words long").repartition(5)
        got = pd.remove_repeated_passages(docs).collect()
        want = brute(rows, 20)
        texts = dict(rows)
        assert len(got) == len(rows)
        for r in got:
            assert (r["text"] or "").split() == want[r["doc_id"]], r["doc_id"]
            assert r["n_removed"] == r["n_words"] - len(want[r["doc_id"]]) and r["source"] == "s"
            if not r["n_removed"]:
                assert r["text"] == texts[r["doc_id"]]


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " end"), (2, None)], "doc_id long, text string")
    got = {(r["doc_id"], r["n_removed"]) for r in pd.remove_repeated_passages(docs).collect()}
    assert got == {(1, 0), (None, 40), (2, 0)}
    assert pd.remove_repeated_passages(docs.limit(0)).count() == 0


def test_missing_and_shared_ids(spark):
    """One of the texts without an id, or under one id, keeps the passage they share at one place."""
    shared = " ".join(f"w{i}" for i in range(40))
    for doc in (None, 4):
        rows = [(doc, f"{name} {shared} {name}") for name in ("a", "b", "c")] + [(doc, f"{shared} d")]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        assert sorted(r["n_removed"] for r in pd.remove_repeated_passages(docs).collect()) == [0, 40, 40, 40]


def test_equal_stretches_share_long_symbols():
    """Far enough from their ends, two equal stretches of runs are cut into the same symbols."""
    rng = np.random.default_rng(4)
    common = rng.integers(0, 2**63, 400).astype(np.uint64)
    cuts = []
    for before in (37, 90):
        names = np.concatenate([rng.integers(0, 2**63, before).astype(np.uint64), common])
        start = pd.joined_runs(names, np.arange(len(names)) == 0, pd.PAIR_ROUNDS)
        assert len(start) < len(names) / 4
        assert np.isin(start, pd.joined_runs(names, np.arange(len(names)) == 0, 2)).all()
        cuts.append(start[start > before + 100] - before)
    assert cuts[0].tolist() == cuts[1].tolist()
    apart = np.ones(400, dtype=bool)
    assert len(pd.joined_runs(common, apart, pd.PAIR_ROUNDS)) == 400


def test_long_copies_over_several_slices(spark):
    """Texts of over a megabyte, whole copies and copies inside other text."""
    rng = random.Random(7)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(180_000))
    words = long.split(" ")
    part = " ".join(words[50_000:90_000])
    docs = spark.createDataFrame([(1, "new start " + part), (2, long), (3, long), (4, part + " new end")],
                                 "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["n_removed"] for r in pd.remove_repeated_passages(docs).collect()}
    assert got == {1: 0, 2: 40_000, 3: 180_000, 4: 40_000}
