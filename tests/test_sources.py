"""Relational sources: credentials stay out of printed forms; range reads return every row."""

from lakeload.plans import relational
from lakeload.sources.relational import KeyRanges


def test_credentials_not_in_repr():
    # Made-up credentials for the test.
    src = relational.source("movie_meta", url="jdbc:postgresql://db.example/shop",
                            user="loader", password="not-a-real-secret")
    assert "not-a-real-secret" not in repr(src) and "loader" not in repr(src)


def test_range_read_any_bounds(spark, data_dir):
    src = relational.source("movie_meta", data_dir)
    whole = sorted(r["id"] for r in src.read(spark).collect())
    for n, lo, hi in [(1, 0, 10), (4, 100, 120), (7, -50, 10_000), (3, 5, 5)]:
        got = sorted(r["id"] for r in src.read(spark, KeyRanges("id", lo, hi, n)).collect())
        assert got == whole
