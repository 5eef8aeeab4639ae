"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from lakeload.llm import periodic_runs as pr
from lakeload.llm import textscan as ts


def brute(words):
    """Runs as (start, length, period)."""
    runs = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(12, 2 * p):
                runs.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return [w for i, w in enumerate(words) if i not in gone]


def sample(rng, size):
    """Words with repetitions inside repetitions, broken and joined at random."""
    out = []
    while len(out) < size:
        part = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 40]))]
        part = part * rng.choice([1, 2, 3, 9])
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "x"
        out += part * rng.choice([1, 1, 2])
    return out[:size]


FIBONACCI, DOUBLED = ["a", "ab"], "a"
while len(FIBONACCI[-1]) < 600:
    FIBONACCI.append(FIBONACCI[-1] + FIBONACCI[-2])
for _ in range(13):
    DOUBLED += DOUBLED.translate({97: 98, 98: 97})
SHAPES = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 700, list("ab" * 300) + ["a"], list(FIBONACCI[-1]),
          list("abcdefg" * 2), list("abcdef" * 2), list("abcdefghijklmnop" * 2 + "abcdefghijklmno"),
          ["a"] * 300 + ["b"] + ["a"] * 300]


def test_find_matches_plain_search():
    rng = random.Random(5)
    texts = SHAPES + [sample(rng, rng.randrange(1, 500)) for _ in range(60)]
    data = "".join(" ".join(t) + "\n" for t in texts).encode()
    offsets = np.cumsum([0, *[len(" ".join(t)) + 1 for t in texts]])
    runs = pr.find(*pr._named_words(np.frombuffer(data, np.uint8), offsets)).tolist()
    for i, words in enumerate(texts):
        assert sorted(tuple(r[1:]) for r in runs if r[0] == i) == brute(words), i


def test_doubled_text_has_no_false_runs():
    """This text has no three equal parts in a row, and sums over machine words would confuse its halves."""
    names = ts.mix(np.frombuffer(DOUBLED.encode(), np.uint8).astype(ts.U64))
    runs = pr.find(names, np.array([0, len(names)]))
    assert len(runs) and (runs[:, 2] < 3 * runs[:, 3]).all()
    for _, start, length, period in runs[:: max(len(runs) // 200, 1)]:
        part = DOUBLED[start:start + length]
        assert part[period:] == part[:-period]


@pytest.mark.parametrize("long_bytes", [10 ** 6, 300, 0])
def test_collapse(spark, long_bytes):
    """Whole texts, or small tiles of the longer ones, give the same runs."""
    rng = random.Random(long_bytes)
    texts = [None, "", " \n "] + [" ".join(t) for t in SHAPES[1:]]
    texts += [" ".join(sample(rng, rng.randrange(1, 700))) for _ in range(20)]
    rows = [(i, t, "s", i) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (None, texts[7], "s", 0), (None, texts[9], "s", 0), (7, texts[9], "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Runs long").repartition(4)
    got = pr.collapse_runs(docs, long_bytes, 64)
    assert got.columns == ["doc_id", "text", "source", "runs"]
    key = lambda r: (str(r[0]), str(r[1]), str(r[2]))
    want = []
    for i, t, _, _ in rows:
        runs = brute((t or "").split())
        want.append((i, runs, t if not runs else " ".join(collapsed(t.split(), runs))))
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in got.collect()]
    assert sorted(found, key=key) == sorted(want, key=key)


def test_white_space_stays(spark):
    text = "Title:\n" + "la  la\n" * 20 + "The  end. "
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pr.collapse_runs(docs).first()["text"] == "Title:\nla\nThe  end. "


def test_report(spark):
    words = ["t"] + list("ab" * 10) + ["c"] + list("xyz" * 5) + list("ab" * 10)
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "one two")], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in pr.run_report(docs).collect()}
    runs = brute(words)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    assert got[1] == (3, 1, 20, 2, 10_000, digest(lines), digest(" ".join(collapsed(words, runs))))
    assert got[2] == (0, None, None, None, None, digest(""), digest(""))
    assert got[3] == (0, None, None, None, None, digest(""), digest("one two"))
    assert pr.run_report(docs.limit(0)).count() == 0
