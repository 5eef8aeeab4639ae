"""Even key ranges, month backfills, erasure, checked loads, restores, histories and growing collections."""

import datetime as dt
import json

import pytest

from lakeload.plans import erasure, history, loads, publish, relational
from lakeload.sinks import tables
from lakeload.sources.relational import RelationalSource, even_ranges
from lakeload.streaming import changes


@pytest.mark.parametrize("ids, n", [([i ** 4 for i in range(1000)], 7), ([5, 900], 4), ([], 3), (range(10), 1)])
def test_ranges_are_even_for_uneven_keys(spark, tmp_path, ids, n):
    rows = [(i, "x") for i in ids]
    spark.createDataFrame(rows, "id bigint, v string").write.parquet(f"{tmp_path}/t.parquet")
    src = RelationalSource("t", export_dir=str(tmp_path))
    got = relational.load_in_ranges(spark, src, f"{tmp_path}/lake/t", "id", n).orderBy("range_no").collect()
    assert [r["range_no"] for r in got] == list(range(1, n + 1)) and {r["table_rows"] for r in got} == {len(rows)}
    assert sum(r["range_rows"] for r in got) == len(rows)
    assert all(abs(r["range_rows"] - len(rows) / n) <= max(1, 0.1 * len(rows) / n) for r in got)
    read = src.read(spark, even_ranges(spark, src, "id", n))
    assert sorted(r["id"] for r in read.collect()) == sorted(ids)


def partition_files(spark, name):
    rows = spark.table(name).selectExpr("year", "month", "_metadata.file_path AS f").distinct().collect()
    return {(r["year"], r["month"], r["f"]) for r in rows}


def test_backfill_replaces_one_month(spark):
    schema, name = "_id string, v int, year int, month int", "test_db.months"
    old = [("a", 1, 2024, 9), ("b", 1, 2024, 9), ("a", 1, 2024, 8), ("c", 1, None, None)]
    tables.overwrite_table(spark.createDataFrame(old, schema), name, ("year", "month"), replace_schema=True)
    before = partition_files(spark, name)
    new = spark.createDataFrame([("a", 2, 2024, 9), ("x", 2, 2024, 7)], schema)
    for _ in range(2):
        loads.backfill_month(spark, name, new, 2024, 9)
        got = sorted(map(tuple, spark.table(name).select("_id", "v", "year", "month").collect()), key=str)
        assert got == sorted([("a", 2, 2024, 9), *old[2:]], key=str)
    kept = {f for f in before if f[:2] != (2024, 9)}
    assert kept <= partition_files(spark, name)
    loads.backfill_month(spark, name, new.limit(0), 2024, 9)
    assert partition_files(spark, name) == kept


def test_erased_viewers_leave_no_file(spark, monkeypatch):
    """Made-up accounts, documents and events; viewer 1 once owned document ``moved``."""
    for label, name in (("VIEWERS", "v"), ("TRANSACTIONS", "t"), ("EVENTS", "e")):
        monkeypatch.setattr(erasure, label, f"test_db.erase_{name}")
    doc = lambda i, viewer: json.dumps({"_id": i, "viewer": {"id": viewer}, "note": "find me"})
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    events = [("e1", "update", "moved", at, 1, at, doc("moved", 1), None), ("e2", "delete", "own", at, 2, at, None, None),
              ("e3", "insert", "other", at, 3, at, doc("other", 2), None)]
    tables.overwrite_table(spark.createDataFrame([(1,), (2,)], "viewer_id bigint"), erasure.VIEWERS)
    rows = [("own", 1), ("own", None), ("moved", 2), ("other", 2), (None, 1), (None, 2)]
    for _ in range(2):
        tables.overwrite_table(spark.createDataFrame(rows, "_id string, viewer_id bigint"), erasure.TRANSACTIONS)
    log = spark.createDataFrame(events, changes.CHANGE_SCHEMA).selectExpr("*", "2025 AS year", "1 AS month")
    tables.overwrite_table(log, erasure.EVENTS, ("year", "month"))
    got = {r["table_name"][-1]: tuple(r)[1:] for r in erasure.erase_viewers(spark, [1, 99]).collect()}
    assert got == {"v": (2, 1, 1), "t": (6, 4, 2), "e": (3, 2, 1)}
    again = {r["table_name"][-1]: tuple(r)[1:] for r in erasure.erase_viewers(spark, [1, 99]).collect()}
    assert again == {"v": (1, 0, 1), "t": (2, 0, 2), "e": (1, 0, 1)}
    for name in (erasure.VIEWERS, erasure.TRANSACTIONS, erasure.EVENTS):
        assert len(tables.versions(spark, name)) == 1
    everything = spark.read.option("recursiveFileLookup", "true").parquet(tables.table_folder(spark, erasure.EVENTS))
    assert [r["event_id"] for r in everything.collect()] == ["e3"]


def test_a_failing_load_is_never_seen(spark):
    name, schema = "test_db.checked", "_id string, ref bigint"
    tables.overwrite_table(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), name, replace_schema=True)
    known = spark.createDataFrame([(1,), (2,)], "ref bigint")
    checks = [publish.repeated_keys("_id"), publish.unknown_references("refs", "ref", known, 0.5),
              publish.missing_values("no_ref", "ref", 0.4), publish.lost_keys("_id", 0.4)]
    bad = spark.createDataFrame([("a", 9), ("a", 1), (None, None), (None, None)], schema)
    got = {r["check_name"]: tuple(r)[1:] for r in publish.checked_load(spark, name, bad, checks).collect()}
    assert got == {"repeated_keys": (4, 2, False, False, 3), "refs": (2, 1, True, False, 3),
                   "no_ref": (4, 2, False, False, 3), "lost_keys": (3, 1, True, False, 3)}
    good = spark.createDataFrame([("a", 2), ("b", None), ("c", 1), (None, 1)], schema)
    assert {r["published"] for r in publish.checked_load(spark, name, good, checks).collect()} == {True}
    assert spark.table(name).count() == 4


def test_restored_version_is_a_new_one(spark):
    name = "test_db.restored"
    for n in (3, 5, 0):
        tables.overwrite_table(spark.range(n).selectExpr("id", "id % 2 AS p"), name, ("p",), replace_schema=True)
    first = next(iter(tables.versions(spark, name)))
    assert tables.restore_version(spark, name, first + 1).count() == 5
    assert tables.restore_version(spark, name, first + 2).count() == 0
    assert len(tables.versions(spark, name)) == 5 and tables.partition_columns(spark, name) == ["p"]
    with pytest.raises(ValueError, match="no version"):
        tables.restore_version(spark, name, first + 9)


def test_history_of_loads(spark):
    name, day = "test_db.accounts_over_time", lambda n: dt.date(2024, 1, n)
    for n, rows in enumerate([[(1, "a"), (2, None), (3, "c")], [(1, "b"), (2, None)], [(1, "b"), (3, "c")]], 1):
        load = spark.createDataFrame(rows, "id int, v string")
        for _ in range(2):
            out = history.add_load(spark, name, load, day(n), "id", ("v",))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        (1, "a", day(1), day(2), False), (1, "b", day(2), None, True), (2, None, day(1), day(3), False),
        (3, "c", day(1), day(2), False), (3, "c", day(3), None, True)], key=str)
    with pytest.raises(ValueError, match="already holds"):
        history.add_load(spark, name, load, day(1), "id", ("v",))


def test_collection_grows_new_fields(spark):
    """Made-up documents; the second batch brings a nested and a top-level field."""
    stamp = lambda n: {"$date": f"2024-01-0{n}T00:00:00Z"}
    frame = lambda docs: spark.createDataFrame([(json.dumps(d),) for d in docs] + [("junk",)], "doc string")
    loads.collection_full_load(spark, frame([
        {"_id": 1, "at": stamp(1), "in": {"a": "x"}, "n": 1}, {"_id": 2, "at": stamp(2), "n": 2}]), "growing", show=False)
    new = frame([{"_id": 1, "at": stamp(3), "in": {"b": True}, "more": "m"}, {"_id": 3, "at": stamp(2)},
                 {"_id": 4, "at": stamp(1)}, {"_id": 5}])
    for _ in range(2):
        out = loads.collection_upsert(spark, new, "growing", "_id", "at", show=False)
        rows = {r["_id"]: (r["in"] and tuple(r["in"]), r["n"], r["more"]) for r in out.collect()}
        assert rows == {1: ((None, True), None, "m"), 2: (None, 2, None), 3: (None, None, None)}
    with pytest.raises(tables.SchemaMismatchError, match="n"):
        loads.collection_upsert(spark, frame([{"_id": 1, "at": stamp(9), "n": "many"}]), "growing", "_id", "at", show=False)
    assert spark.table("bronze.growing").count() == 3
