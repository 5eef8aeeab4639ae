"""Odd documents, missing change times, stopped table switches and long chains."""

from decimal import Decimal

import pytest

from lakeload.operators import dedup, graph
from lakeload.sinks import tables
from lakeload.sources import documents


def test_every_json_object_is_a_document(spark):
    # Made-up documents with deliberately odd shapes.
    kept = ['{"_id": "a", "tags": "x", "movie_id": -5}', '{"_id": "b", "tags": {"k": 1}}',
            '\n\t {"_id": "c", "tags": ["p", null, 3]} \n', '{"_id": "d"}']
    bad = ['{"_id": "e"} xyz', '{"_id": "f"}{"_id": "g"}', '[{"_id": "h"}]', "7", "", None, '{"_id": ']
    docs = spark.createDataFrame([(t,) for t in kept + bad], "doc string")
    got = {r["_id"]: r for r in documents.unwrap(docs).collect()}
    assert sorted(got) == ["a", "b", "c", "d"]
    assert got["a"]["movie_id"] == -5 and got["a"]["tags"] is None and got["b"]["tags"] is None
    assert got["c"]["tags"] == ["p", None, "3"]
    assert documents.with_parsed(docs).where("_v is not null").count() == len(kept)


def test_missing_change_time_ranks_lowest(spark):
    rows = spark.sql("""SELECT * FROM VALUES ('a', CAST(NULL AS TIMESTAMP), 'x', 1),
        ('a', TIMESTAMP '1960-01-01 00:00:00', 'y', 2), ('b', NULL, 'z', 3), ('b', NULL, 'c', 4)
        AS t(_id, updated_at, doc, v)""")
    assert {r["_id"]: r["v"] for r in dedup.latest_version(rows).collect()} == {"a": 2, "b": 4}


@pytest.mark.parametrize("parts", [(), ("p",)])
@pytest.mark.parametrize("stop, wider", [("ALTER", False), ("DROP", True), ("CREATE TABLE", True)])
def test_stopped_switch_is_finished_by_the_next_load(spark, monkeypatch, parts, stop, wider):
    name = f"test_db.stopped_{len(parts)}_{stop[:2].lower()}"
    old, new = (spark.range(n).selectExpr("id", "id % 3 AS p") for n in (5, 8))
    new = new.selectExpr("id", "p", "0 AS more") if wider else new
    tables.overwrite_table(old, name, parts)
    run = type(spark).sql

    def stopping(self, text, *args, **kwargs):
        if text.startswith(stop):
            raise KeyboardInterrupt
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    try:
        tables.overwrite_table(new, name, parts, replace_schema=True)
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    if not wider:
        # With the same columns the old rows stay readable until the new ones replace them.
        assert spark.table(name).count() == 5
    tables.finish_switch(spark, name)
    assert spark.table(name).count() == (8 if wider else 5)
    tables.overwrite_table(new, name, parts, replace_schema=True)
    assert spark.table(name).count() == 8


def test_chain_beyond_two_hundred_links(spark):
    chain = spark.range(700).selectExpr("id AS src", "id + 1 AS dst")
    got = graph.connected_components(None, chain)
    assert got.selectExpr("min(component)", "max(component)", "count(*)").first() == (0, 0, 701)


def test_outlier_factor_is_exact(spark):
    # 0.45 is five times 0.09, not more.
    row = spark.createDataFrame([(Decimal("0.45"), Decimal("0.09"))], "dev decimal(12,2), mad decimal(12,2)")
    assert row.where(row.dev > row.mad * 5).count() == 0
