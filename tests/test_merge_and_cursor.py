"""Keyed merge and cursor rules on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.operators import cursor, dedup, merge
from lakeload.sinks import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_cases(spark):
    target = spark.createDataFrame(
        [(1, "keep"), (2, "old"), (3, "dup-a"), (3, "dup-b"), (None, "t-null")], "id int, v string")
    source = spark.createDataFrame(
        [(2, "new"), (3, "both"), (4, "ins-a"), (4, "ins-b"), (None, "s-null")], "id int, v string")
    out = merge.upsert(target, source, "id")
    assert rows(out) == sorted([(1, "keep"), (2, "new"), (3, "both"), (3, "both"), (4, "ins-a"),
                                (4, "ins-b"), (None, "t-null"), (None, "s-null")], key=repr)


def test_merge_parts_counts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "id int, v string")
    source = spark.createDataFrame([(2, "x"), (5, "y")], "id int, v string")
    parts = merge.merge_parts(target, source, "id", 2)
    assert (parts.kept.count(), parts.updated.count(), parts.inserted.count()) == (1, 2, 1)


def test_merge_without_broadcast_agrees(spark):
    target = spark.range(0, 200).select(F.col("id").cast("int"), F.lit("t").alias("v"))
    source = spark.range(150, 260).select(F.col("id").cast("int"), F.lit("s").alias("v"))
    small = rows(merge.upsert(target, source, "id", change_rows=110))
    large = rows(merge.merge_parts(target, source, "id", None, broadcast_max_rows=0).result())
    assert small == large and len(small) == 260


def test_source_lacking_target_column_is_refused(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    source = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError, match="lacks target columns"):
        merge.upsert(target, source, "id")


def test_ambiguous_change_set_fails(spark):
    changes = spark.createDataFrame(
        [(5, "x", dt.datetime(2024, 1, 1)), (5, "y", dt.datetime(2024, 1, 1)),
         (6, "z", dt.datetime(2024, 1, 1)), (6, "z", dt.datetime(2024, 1, 1))],
        "id int, v string, updated_at timestamp")
    collapsed, ambiguous = dedup.collapse_changes(changes, "id", "updated_at")
    assert [r["id"] for r in ambiguous.collect()] == [5]
    with pytest.raises(dedup.AmbiguousMergeError):
        dedup.require_unambiguous(ambiguous, "id")


def test_collapse_keeps_newest_and_counts_repeats_once(spark):
    changes = spark.createDataFrame(
        [(1, "old", dt.datetime(2024, 1, 1)), (1, "new", dt.datetime(2024, 1, 2)),
         (1, "new", dt.datetime(2024, 1, 2)), (2, "only", None)],
        "id int, v string, updated_at timestamp")
    collapsed, ambiguous = dedup.collapse_changes(changes, "id", "updated_at")
    assert ambiguous.count() == 0
    assert sorted((r["id"], r["v"]) for r in collapsed.collect()) == [(1, "new"), (2, "only")]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_cursor_edges(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        target = spark.createDataFrame([(1, "2024-01-02 00:00:00")], "id int, t string").select(
            "id", F.col("t").cast("timestamp_ntz").alias("updated_at"))
        source = spark.createDataFrame(
            [(2, "2024-01-01 23:59:59.999999"), (3, "2024-01-02 00:00:00"),
             (4, "2024-01-02 00:00:00.000001"), (5, None)], "id int, t string").select(
            "id", F.col("t").cast("timestamp_ntz").alias("updated_at"))
        mark = cursor.high_water_mark(target, "updated_at")
        inc = sorted(r["id"] for r in cursor.changed_since(source, "updated_at", mark, True).collect())
        exc = sorted(r["id"] for r in cursor.changed_since(source, "updated_at", mark, False).collect())
        assert inc == [3, 4] and exc == [4]
        empty = cursor.high_water_mark(target.limit(0), "updated_at")
        assert cursor.changed_since(source, "updated_at", empty).count() == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instant_mark_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10T10:30:00Z",)], "t string").select(
        F.col("t").cast("timestamp").alias("ts"))
    mark = cursor.high_water_mark(df, "ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert cursor.changed_since(df, "ts", mark, True).count() == 1
        assert cursor.changed_since(df, "ts", mark, False).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_pushed_filter_reaches_scan(spark, data_dir):
    bronze = spark.read.parquet(f"{data_dir}/txn_bronze.parquet")
    mark = cursor.high_water_mark(bronze, "updated_at")
    plan = cursor.changed_since(bronze, "updated_at", mark, False)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan


def test_emptied_partition_disappears(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    tables.overwrite_table(target, "test_db.emptied", ("v",), replace_schema=True)
    from lakeload.plans import loads
    source = spark.createDataFrame([(1, "b")], "id int, v string")
    out, _ = loads.upsert_partitions(spark, "test_db.emptied", source, "id", None, order="id",
                                     show=False)
    assert rows(out) == [(1, "b"), (2, "b")]
    assert list(tables.partition_sizes(spark, tables.table_location(spark, "test_db.emptied"))) == ["v=b"]


def test_emptied_null_partition_disappears(spark):
    from lakeload.plans import loads
    target = spark.createDataFrame([(1, None), (2, "b")], "id int, v string")
    tables.overwrite_table(target, "test_db.emptied_null", ("v",), replace_schema=True)
    source = spark.createDataFrame([(1, "b")], "id int, v string")
    out, _ = loads.upsert_partitions(spark, "test_db.emptied_null", source, "id", None,
                                     order="id", show=False)
    assert rows(out) == [(1, "b"), (2, "b")]
    assert list(tables.partition_sizes(spark, tables.table_location(spark, "test_db.emptied_null"))) == ["v=b"]
