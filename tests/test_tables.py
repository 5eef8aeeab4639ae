"""Table writes: replacement, file counts, schema guard, partition-wise rewrites, compaction."""

import os

import pytest
from pyspark.sql import functions as F

from lakeload.sinks import tables


def test_overwrite_table_versions_and_schema_guard(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    first = tables.overwrite_table(df, "test_db.guarded", replace_schema=True)
    old = spark.table("test_db.guarded")
    with pytest.raises(tables.SchemaMismatchError, match="missing column v"):
        tables.overwrite_table(df.drop("v"), "test_db.guarded")
    assert sorted(tuple(r) for r in spark.table("test_db.guarded").collect()) == [(1, "a"), (2, "b")]
    second = tables.overwrite_table(df.where("id = 1"), "test_db.guarded")
    assert first != second
    assert spark.table("test_db.guarded").count() == 1
    # A reader that started before the switch keeps reading the earlier version.
    assert old.count() == 2


def test_exact_file_count(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 7)
    path = tables.overwrite_table(df, "test_db.four_files", files=4, replace_schema=True)
    assert len(tables.data_files(spark, path)) == 4


def test_rows_that_are_not_clustered_keep_their_tasks(spark):
    df = spark.range(0, 60, 1, 6).selectExpr("id", "-1L AS batch")
    path = tables.overwrite_table(df, "test_db.one_layer", ("batch",), clustered=False)
    assert len(tables.data_files(spark, path)) == 6
    assert spark.table("test_db.one_layer").count() == 60


def test_static_overwrite_removes_unwritten_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "en"), (2, "EN"), (3, None)], "id int, lang string")
    tables.overwrite_path(df, path, ("lang",))
    tables.overwrite_path(df.where("id = 1"), path, ("lang",))
    back = tables.read_path(spark, path, df.schema)
    assert [tuple(r) for r in back.collect()] == [(1, "en")]
    assert sorted(os.listdir(path)) == ["._SUCCESS.crc", "_SUCCESS", "lang=en"]


def test_partition_rewrite_keeps_untouched_files(spark):
    from lakeload.plans import loads
    df = spark.createDataFrame([(i, f"p{i % 3}") for i in range(30)], "id int, p string")
    path = tables.overwrite_table(df, "test_db.parts", ("p",), replace_schema=True)
    before = {f for f in tables.data_files(spark, path) if "p=p0" in f or "p=p2" in f}
    changes = spark.createDataFrame([(1, "p1"), (100, "p1")], "id int, p string")
    out, _ = loads.upsert_partitions(spark, "test_db.parts", changes, "id", None, order="id",
                                     show=False)
    after = set(tables.data_files(spark, path))
    assert before <= after
    assert out.count() == 31


def test_compaction_one_file_per_partition(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 3).alias("y"))
    path = tables.new_version_path(spark, "test_db.small_files")
    df.repartition(20).write.partitionBy("y").parquet(path)
    tables.register_version(spark, "test_db.small_files", path, df.schema, ("y",))
    before = sorted(tuple(r) for r in spark.table("test_db.small_files").collect())
    new_path = tables.compact_table(spark, "test_db.small_files")
    files = tables.data_files(spark, new_path)
    assert len(files) == 3
    assert sorted(tuple(r) for r in spark.table("test_db.small_files").select("id", "y").collect()) == before
