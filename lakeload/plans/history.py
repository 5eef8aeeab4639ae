"""The history of a table whose loads replace each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sinks import tables


def add_load(spark: SparkSession, name: str, load: DataFrame, day: dt.date, key: str,
             values: tuple[str, ...]) -> DataFrame:
    """Add a full load, taken on ``day``, to the history table ``name``; returns the table.

    The history has one row per ``key`` and unbroken run of loads that hold it with the same ``values``
    (null equals null), valid from the day of the run's first load to that of the next load after it. The
    last row of a key stays open (``is_current``, without ``valid_to``) while loads repeat it; one that is
    missing or changed is closed, and one that returns opens a new row. Loads are added in order of their
    days; adding the newest again changes nothing. ``load`` has one row per ``key``.
    """
    new = load.select(key, *values)
    start = F.lit(day).cast("date")
    opened = new.select(key, *values, start.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                        F.lit(True).alias("is_current"))
    tables.finish_switch(spark, name)
    if not tables.table_exists(spark, name):
        tables.overwrite_table(opened, name)
        return spark.table(name)
    old = spark.table(name)
    newest = old.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if newest and day < newest:
        raise ValueError(f"{name} already holds a load of {newest}")
    same = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in values],
                    *[F.col(c).isNull() for c in values])
    state = new.select(key, same.alias("new"))
    current = old.where("is_current").withColumn("old", same).join(state, key, "left")
    goes_on = F.coalesce(F.col("old") == F.col("new"), F.lit(False))
    renewed = current.withColumn("valid_to", F.when(~goes_on, start)).withColumn("is_current", goes_on)
    added = opened.join(renewed.where("is_current").select(key), key, "left_anti")
    history = old.where("NOT is_current").unionByName(renewed.select(*old.columns)).unionByName(added)
    tables.overwrite_table(history, name)
    return spark.table(name)
