"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from lakeload.llm import queries
from lakeload.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    """Rows (item_id, rank, doc_id, score), from the scores of all documents."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, count, n in held:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def corpus(rng, n):
    """Documents whose words are as unevenly frequent as in real texts, with repeats and odd rows."""
    words = [f"{a}{b}" for a in ("w", "É", "x9") for b in range(60)]
    docs = [(i, " ".join(words[min(int(rng.paretovariate(0.7)) - 1, 179)] for _ in range(rng.randrange(60))))
            for i in range(n)]
    docs += [(n + i, docs[i][1].upper()) for i in range(20)] + [docs[3]] * 3
    return docs + [(None, docs[4][1]), (None, docs[5][1]), (-5, None), (-6, ""), (-7, " .,;\n")]


@pytest.mark.parametrize("places", [50, 1 << 21])
def test_matches_scoring_everything(spark, places):
    """With small segments the best of one limit the accumulators of the next."""
    rng = random.Random(places)
    docs = corpus(rng, 300)
    items = [(i, " ".join(w for w in docs[rng.randrange(300)][1].split() if rng.random() < 0.5) + " W1, w2 unknown")
             for i in range(25)]
    items += [(7, "w1"), (None, "w3 w3 w4"), (100, None), (101, "nowhere")]
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    q = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    assert rows(rs.search(d, q, 5, places)) == brute(docs, items, 5)


def test_few_accumulators_are_opened():
    """A document that only holds the frequent term is not scored once k rare ones are beyond reach."""
    import numpy as np
    import pyarrow as pa
    n = 1000
    doc = np.append(np.arange(5), np.arange(n))
    term = np.append(np.zeros(5, np.int64), np.ones(n, np.int64))
    segment = rs.Segment(pa.array(range(n)), np.full(n, 3), doc, term, np.ones(n + 5, np.int64),
                         np.array([5000, 10]), n, 3 * n)
    docs, score = segment.scores(np.array([0, 1]), np.array([1, 1]), 5, 0)
    assert docs.tolist() == list(range(5)) and len(set(score.tolist())) == 1
    assert score[0] == segment.most.sum()
    assert len(segment.scores(np.array([0, 1]), np.array([1, 1]), 6, 0)[0]) == n


def test_blocks_of_items(spark, monkeypatch):
    docs, items = [(1, "a b"), (2, "b c c"), (3, "d")], [(i, t) for i, t in enumerate("abcd")]
    monkeypatch.setattr(rs, "ITEM_BYTES", 2)
    d = spark.createDataFrame(docs, "doc_id long, text string")
    q = spark.createDataFrame(items, "item_id long, text string")
    assert rows(rs.search(d, q)) == brute(docs, items, 10)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    q = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for left, right in ((d.limit(0), q), (d, q.limit(0)), (d.where("false"), q.where("false"))):
        assert rs.search(left, right).collect() == []


def test_matches_reference_sql(spark, data_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    want = sorted(con.execute(queries.BENCHMARK_MATCHES_SQL).fetchall(), key=str)
    assert len(want) == 400 and rows(queries.benchmark_matches(spark, data_dir)) == want
