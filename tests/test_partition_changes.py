"""Partition changes that stop at any step, path tables, file counts and old versions."""

import pytest
from pyspark.sql import DataFrameWriter

from lakeload.plans import loads
from lakeload.sinks import tables

OLD = [(1, "x", 0), (2, "x", 0), (3, "y", 0), (4, "z", 0), (5, None, 0)]
NEW = [(2, "y", 1), (3, "w", 1), (5, "y", 1), (6, "x", 1)]
MERGED = {(1, "x", 0), (2, "y", 1), (3, "w", 1), (4, "z", 0), (5, "y", 1), (6, "x", 1)}
SCHEMA = "id int, p string, v int"


def rows(spark, name):
    return sorted(map(tuple, spark.table(name).select("id", "p", "v").collect()), key=str)


def stop_at(monkeypatch, spark, step):
    """Raise before the step of that number: writing a note, a folder or partitions, or emptying one."""
    left = [step]

    def wrap(owner, method, counts=lambda *a: True):
        run = getattr(owner, method)

        def call(*args, **kwargs):
            if counts(*args):
                left[0] -= 1
                if left[0] < 0:
                    raise KeyboardInterrupt
            return run(*args, **kwargs)
        monkeypatch.setattr(owner, method, call)

    wrap(tables, "write_marker")
    wrap(DataFrameWriter, "parquet")
    wrap(DataFrameWriter, "insertInto")
    wrap(type(spark), "sql", lambda _, text, *a: text.startswith("INSERT OVERWRITE"))
    return left


def test_partition_upsert_survives_a_stop_at_any_step(spark, monkeypatch):
    name, step, stopped = "test_db.stopped_upsert", 0, True
    while stopped:
        tables.overwrite_table(spark.createDataFrame(OLD, SCHEMA), name, ("p",), replace_schema=True)
        new = spark.createDataFrame(NEW, SCHEMA)
        left = stop_at(monkeypatch, spark, step)
        try:
            loads.upsert_partitions(spark, name, new, "id", None, order="v", show=False)
        except KeyboardInterrupt:
            pass
        stopped = left[0] < 0
        monkeypatch.undo()
        loads.upsert_partitions(spark, name, new, "id", None, order="v", show=False)
        assert rows(spark, name) == sorted(MERGED, key=str), step
        step += 1
    assert step > 6


def test_a_replaced_table_gets_no_old_partitions(spark, monkeypatch):
    name = "test_db.replaced_since"
    tables.overwrite_table(spark.createDataFrame(OLD, SCHEMA), name, ("p",), replace_schema=True)
    monkeypatch.setattr(tables, "_swap_partitions", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        tables.replace_partitions(spark, name, spark.createDataFrame([(9, "x", 9)], SCHEMA), [{"p": "x"}], ["p"])
    monkeypatch.undo()
    path = tables.new_version_path(spark, name)
    other = spark.createDataFrame(NEW, SCHEMA)
    other.write.partitionBy("p").parquet(path)
    tables.register_version(spark, name, path, other.schema, ("p",))
    assert tables.finish_switch(spark, name) and rows(spark, name) == sorted(NEW, key=str)


def test_path_table_stays_readable_while_it_is_replaced(spark, monkeypatch, tmp_path):
    path = f"{tmp_path}/bronze/stock"
    tables.overwrite_path(spark.range(5).selectExpr("id", "id % 2 AS p"), path, ("p",))
    bad = spark.range(9).selectExpr("id", "IF(id = 7, raise_error('stop'), id % 3) AS p")
    with pytest.raises(Exception, match="stop"):
        tables.overwrite_path(bad, path, ("p",))
    assert tables.read_path(spark, path).count() == 5
    # A stop after the old contents were moved aside: the next run puts the new ones in place.
    write = tables.write_marker
    monkeypatch.setattr(tables, "write_marker", lambda s, p, note: write(s, p, note) if note else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.overwrite_path(spark.range(7), path)
    monkeypatch.undo()
    tables.finish_path_switch(spark, path)
    assert tables.read_path(spark, path).count() == 7
    tables.overwrite_path(tables.read_path(spark, path).where("id > 2"), path)
    assert tables.read_path(spark, path).count() == 4


@pytest.mark.parametrize("n, files", [(100, 8), (9, 8), (3, 8), (0, 4)])
def test_exact_file_count(spark, n, files):
    name = f"test_db.files_{n}"
    tables.overwrite_table(spark.range(0, n, 1, 5), name, files=files, replace_schema=True)
    used = spark.table(name).selectExpr("_metadata.file_path AS f").distinct().count()
    assert used == min(n, files) and spark.table(name).count() == n


def test_old_versions_and_leftovers_go(spark):
    name = "test_db.versions"
    for n in (3, 4, 5):
        tables.overwrite_table(spark.range(n), name, replace_schema=True)
    spark.range(9).write.parquet(tables.new_version_path(spark, name))
    earlier = f"{tables.table_folder(spark, name)}/v-000000-{'0' * 32}"
    spark.range(1).write.parquet(earlier)
    found = tables.versions(spark, name)
    assert [spark.read.parquet(p).count() for p in found.values()] == [3, 4, 5]
    # The folder of another run is only reported.
    assert tables.clean_versions(spark, name, keep=2) == [earlier]
    assert list(tables.versions(spark, name)) == list(found)[1:] and spark.table(name).count() == 5
    left = sorted(tables.list_dirs(spark, tables.table_folder(spark, name)))
    assert tables.clean_versions(spark, name, keep=2) == [earlier]
    assert len(left) == 3 and sorted(tables.list_dirs(spark, tables.table_folder(spark, name))) == left
