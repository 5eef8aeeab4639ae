"""Loads that are checked before anyone can read them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sinks import tables


@dataclass(frozen=True)
class Check:
    """``measure`` gets the new rows and the table's present ones, and returns one row with the numbers of
    checked and of bad rows. The check passes if at most the share ``allowed`` of them is bad."""

    name: str
    allowed: float
    measure: Callable[[DataFrame, DataFrame], DataFrame]


def repeated_keys(key: str, allowed: float = 0.0) -> Check:
    """Rows beyond the first of each key; a missing key counts as one key."""
    return Check("repeated_keys", allowed, lambda new, old: new.groupBy(key).count().agg(
        F.sum("count"), F.sum(F.col("count") - 1)))


def missing_values(name: str, column: str, allowed: float) -> Check:
    return Check(name, allowed, lambda new, old: new.agg(F.count(F.lit(1)), F.count_if(F.col(column).isNull())))


def unknown_references(name: str, column: str, known: DataFrame, allowed: float) -> Check:
    """Rows with a value in ``column`` that the column of that name in ``known`` lacks."""
    def measure(new: DataFrame, old: DataFrame) -> DataFrame:
        per_value = new.where(F.col(column).isNotNull()).groupBy(column).count()
        ids = known.select(column, F.lit(True).alias("known")).distinct()
        return per_value.join(ids, column, "left").agg(
            F.sum("count"), F.sum(F.when(F.col("known").isNull(), F.col("count"))))
    return Check(name, allowed, measure)


def lost_keys(key: str, allowed: float) -> Check:
    """Different keys of the present table that the load lacks."""
    def measure(new: DataFrame, old: DataFrame) -> DataFrame:
        both = old.select(key, F.lit(1).alias("old"), F.lit(0).alias("new")).union(
            new.select(key, F.lit(0), F.lit(1)))
        per_key = both.groupBy(key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        return per_key.agg(F.sum("old"), F.count_if((F.col("old") == 1) & (F.col("new") == 0)))
    return Check("lost_keys", allowed, measure)


def checked_load(spark: SparkSession, name: str, rows: DataFrame, checks: list[Check],
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace an existing catalog table with ``rows`` if they pass every check.

    The rows are written to a folder of the table that no reader sees, and checked there. If all is well
    the table switches to them in one step; otherwise the folder goes and the table stays as it is. One row
    per check: ``check_name``, ``checked_rows``, ``bad_rows``, ``passed``, and the same in all rows
    ``published`` and ``table_rows``, the table's row count afterwards.
    """
    tables.finish_switch(spark, name)
    path = tables.new_version_path(spark, name)
    tables.write_folder(rows, path, partition_by)
    new, old = tables.read_path(spark, path, rows.schema), spark.table(name)
    results = []
    for check in checks:
        checked, bad = (int(n or 0) for n in check.measure(new, old).first())
        results.append((check.name, checked, bad, bad <= check.allowed * checked))
    published = all(r[3] for r in results)
    if published:
        tables.publish_version(spark, name, path, rows.schema, partition_by)
    else:
        tables.remove_own(spark, path)
    count = spark.table(name).count()
    return spark.createDataFrame(
        [(*r, published, count) for r in results], "check_name string, checked_rows bigint, bad_rows bigint, "
        "passed boolean, published boolean, table_rows bigint")
