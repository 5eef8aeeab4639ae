"""Unwrapping documents of drifting shapes; the documents are made up for the test."""

import datetime as dt
from decimal import Decimal

from lakeload.sources import documents

DOCS = [
    '{"_id":{"$oid":"000000000000000000000001"},"Date":{"$date":"2023-06-30T23:59:59Z"},'
    '"qty":1,"viewer":{"id":10},"movie_id":"56","amount":{"$numberDecimal":"3.99"},"tags":["a"]}',
    '{"_id":{"$oid":"000000000000000000000002"},"Date":{"$date":"2023-07-01T00:00:00+02:00"},'
    '"viewer_id":"11","movie_id":5.5,"amount":"free","tags":[]}',
    '{"_id":"LEG-1","Date":"2023-02-23 08:01:16","amount":2495,"movie_id":7,'
    '"updated_at":{"$date":{"$numberLong":"1704072623617"}},"device":{"type":"tv"}}',
    '{"_id":"LEG-2","Date":"31/12/2023","amount":"12.50","viewer":null,"note":"Crème 東京"}',
    '[1, 2]',
    'not json at all',
    '{"Date":null,"amount":null,"kind":7,"currency":" usd "}',
]


def _unwrap(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "doc string")
    return {r["_id"]: r for r in documents.unwrap(df).collect()}


def test_shapes(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = _unwrap(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert len(got) == 5
    a = got["000000000000000000000001"]
    assert a["Date"] == dt.datetime(2023, 6, 30, 23, 59, 59)
    assert a["viewer_id"] == 10 and a["movie_id"] == 56 and a["amount"] == Decimal("3.99")
    assert a["tags"] == ["a"]
    b = got["000000000000000000000002"]
    assert b["Date"] == dt.datetime(2023, 6, 30, 22, 0, 0)
    assert b["viewer_id"] == 11 and b["movie_id"] is None and b["amount"] is None
    c = got["LEG-1"]
    assert c["Date"] == dt.datetime(2023, 2, 23, 8, 1, 16)
    assert c["amount"] == Decimal("2495.00") and c["device_type"] == "tv"
    assert c["updated_at"] == dt.datetime(2024, 1, 1, 1, 30, 23, 617000)
    d = got["LEG-2"]
    assert d["Date"] is None and d["amount"] == Decimal("12.50") and d["viewer_id"] is None
    assert d["note"] == "Crème 東京"
    e = got[None]
    # Text fields keep the value's text, whatever its JSON kind.
    assert e["kind"] == "7" and e["currency"] == " usd "


def test_calendar_is_utc_in_any_zone(spark):
    from lakeload.operators import columns
    df = spark.createDataFrame([('{"_id":"x","Date":{"$date":"2023-06-30T23:59:59Z"}}',)], "doc string")
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = columns.add_calendar(documents.unwrap(df), "Date").first()
        assert (r["year"], r["month"]) == (2023, 6)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_explicit_schema_types_must_fit(spark):
    df = spark.createDataFrame([('{"kind":"rental","movie_id":"12","tags":["a",1],"extra":1}',),
                                ('{"kind":5,"movie_id":12,"tags":["x"]}',), ("oops",)], "doc string")
    schema = documents.parse_ddl(spark, "kind string, movie_id bigint, tags array<string>")
    got = [tuple(r) for r in documents.read_with_schema(df, schema).collect()]
    assert sorted(got, key=repr) == sorted([("rental", None, None), (None, 12, ["x"])], key=repr)


def test_calendar_clash_is_refused(spark):
    import pytest
    from lakeload.operators import columns
    df = spark.createDataFrame([(1, 2024)], "id int, Year int")
    with pytest.raises(ValueError, match="calendar"):
        columns.add_calendar(df, "id")


def test_drop_columns_rules(spark):
    import pytest
    from lakeload.operators import columns
    df = spark.createDataFrame([(1, 2, 3)], "_id int, Note int, device_type int")
    out = columns.drop_columns(df, ["NOTE", "device", "status.x", "nothing"])
    assert out.columns == ["_id"]
    with pytest.raises(columns.ProtectedColumnError):
        columns.drop_columns(df, ["_ID"], protected=["_id"])
