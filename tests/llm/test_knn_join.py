"""Top-k search against all inner products."""

import numpy as np

from lakeload.llm import knn_join as kj


def test_matches_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-9, 9, 8).tolist() for i in range(400)}
    vectors |= {i: [3] * 8 for i in range(400, 900)}  # one common vector, with ties
    vectors |= {i: [i, 1] for i in range(900, 904)}  # too few of this length
    rows = [(i, v, 0) for i, v in vectors.items()] + [(5, vectors[5], 0), (None, [1] * 8, 0), (1000, None, 0),
                                                      (1010, [None] * 8, 0), (1020, [], 0)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>, id int")
    want = {}
    for q in (i for i in vectors if i % 10 == 0):
        all_of = [(-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        want[q] = [(i, -s) for s, i in sorted(all_of)[:7]]
    for block in (kj.BLOCK_ROWS, 50):
        got = {}
        for r in kj.top_k(docs, every=10, k=7, pivots=9, block_rows=block).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
            assert r["rank"] == len(got[r["query_id"]])
        assert got == want
    assert kj.top_k(docs.limit(0), every=10, k=7).count() == 0


def test_tasks_get_bounded_blocks(spark, monkeypatch):
    """Many queries with one common vector need the same cell."""
    compare = kj.best_in_block

    def bounded(key, data, queries, k):
        if max(data.num_rows, queries.num_rows) > 200:
            raise ValueError(f"{data.num_rows} vectors and {queries.num_rows} queries in one task")
        return compare(key, data, queries, k)

    monkeypatch.setattr(kj, "best_in_block", bounded)
    docs = spark.range(1000).selectExpr("id AS vec_id", "array(3L, 4L) AS vector")
    got = kj.top_k(docs, every=2, k=3, block_rows=100).collect()
    assert len(got) == 1500
    assert sorted(r["vec_id"] for r in got if r["query_id"] == 998) == [0, 1, 2]


def test_pivots_follow_the_table(spark, monkeypatch):
    """The number of pivots grows with the table within bounds, and small parts give the same result."""
    assert [kj.pivots_for(n) for n in (0, 10**4, 10**6, 10**12)] == [32, 32, 125, 1024]
    docs = spark.range(600).selectExpr("id AS vec_id", "array(id * 7 % 31, id % 13 - 6, 5L) AS vector")
    want = sorted(map(tuple, kj.top_k(docs, every=50, k=4).collect()))
    monkeypatch.setattr(kj, "DISTANCES", 100)
    assert sorted(map(tuple, kj.top_k(docs, every=50, k=4, pivots=60).collect())) == want and len(want) == 48
