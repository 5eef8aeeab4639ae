"""Collections of any shape, loaded with the schema that all their documents share."""

from decimal import Decimal

import pytest

from lakeload.plans import loads
from lakeload.sinks import tables
from lakeload.sources import inference

# Made-up documents of a shop's stock, with drifting types and wrapped values at several depths.
STOCK = [
    '{"_id": {"$oid": "s1"}, "count": 3, "seen": {"$date": "2024-05-01T10:00:00Z"}, "VOID": 1,'
    ' "site": {"name": "north", "since": {"$date": {"$numberLong": "0"}}}, "price": {"$numberDecimal": "2.50"}}',
    '{"_id": {"$oid": "s2"}, "count": "many", "parts": [{"id": {"$numberLong": "7"}, "w": 1.25}], "gone": null}',
    '{"_id": {"$oid": "s3"}, "count": 4, "count": 5, "seen": null, "extra": {}}',
    "not a document", None,
]


def test_any_collection_loads_with_its_own_columns(spark):
    docs = spark.createDataFrame([(d,) for d in STOCK], "doc string")
    out = loads.collection_full_load(spark, docs, "stock", files=2, show=False)
    types = dict(out.dtypes)
    assert types["_id"] == "string" and types["count"] == "string" and types["seen"] == "timestamp"
    assert types["site"] == "struct<name:string,since:timestamp>" and types["VOID"] == "bigint"
    assert types["parts"].startswith("array<struct<id:bigint,w:decimal") and types["gone"] == "string"
    rows = {r["_id"]: r for r in out.selectExpr("*", "unix_seconds(seen) AS s", "unix_seconds(site.since) AS t").collect()}
    assert sorted(rows) == ["s1", "s2", "s3"]
    assert (rows["s1"]["count"], rows["s2"]["count"]) == ("3", "many")
    assert rows["s1"]["price"] == Decimal("2.50") and rows["s1"]["s"] == 1714557600 and rows["s1"]["t"] == 0
    assert rows["s2"]["parts"][0]["id"] == 7 and rows["s2"]["parts"][0]["w"] == Decimal("1.25")
    assert rows["s3"]["site"] is None and rows["s3"]["parts"] is None


def test_collection_with_calendar_and_dropped_columns(spark):
    docs = spark.createDataFrame([(STOCK[0],)], "doc string")
    out = loads.collection_full_load(spark, docs, "stock_days", "seen", ("price",), show=False)
    assert "price" not in out.columns and "_id" in out.columns
    assert out.select("year", "month").first() == (2024, 5)


def test_collection_without_fields_is_refused(spark):
    with pytest.raises(ValueError, match="no document"):
        inference.read_inferred(spark.createDataFrame([("{}",), ("x",)], "doc string"))


def test_touched_partitions_alone_are_read(spark):
    rows = [("a", 1), (None, 2), ("b", None), ("a", 3)]
    frame = spark.createDataFrame(rows, "p string, q int")
    wanted = frame.where("q IS NULL OR q < 3").collect()
    assert frame.where(tables.in_partitions(["p", "q"], wanted)).count() == 3
    assert frame.where(tables.in_partitions(["p", "q"], [])).count() == 0


def test_partition_upsert_keeps_repeated_target_rows(spark):
    old = spark.createDataFrame([(1, "x", 0), (1, "x", 0), (2, "y", 0), (None, "y", 0), (3, "z", 0)],
                                "id int, p string, v int")
    tables.overwrite_table(old, "test_db.repeated", ("p",), replace_schema=True)
    new = spark.createDataFrame([(1, "y", 1), (4, "x", 1)], "id int, p string, v int")
    out, _ = loads.upsert_partitions(spark, "test_db.repeated", new, "id", None, order="v", show=False)
    got = sorted(map(tuple, out.select("id", "p", "v").collect()), key=str)
    assert got == sorted([(1, "y", 1), (1, "y", 1), (4, "x", 1), (2, "y", 0), (None, "y", 0), (3, "z", 0)], key=str)
