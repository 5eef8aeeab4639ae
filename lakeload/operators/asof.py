"""As-of matching: for each probe row, the last reference row at or before it in its group.

A window over the group would send each group to one task, so a group holding a large share of
the rows would sit in a single task. Instead the rows are range-partitioned by the whole order
(group, then time), so a heavy group is split across tasks like any other run of rows. Each task
then scans its rows in order and carries the last reference row forward; a group that continues
from the previous task starts from a carry computed from one summary row per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_reference_before(rows: DataFrame, group: list[str], order: list[Column],
                          is_probe: str, ref_id: str, ref_time: str,
                          partitions: int | None = None) -> DataFrame:
    """Probe rows with ``match_id`` and ``match_time``: the ``ref_id`` and ``ref_time`` of the
    last non-probe row before them in ``order`` within the same ``group`` (null if none).

    ``group`` columns must be non-null integers or strings; ``ref_time`` is epoch microseconds.
    ``order`` decides ties: rows that sort earlier count as "before".
    """
    spark = rows.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [F.col(c) for c in group] + order
    ordered = rows.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    ordered = ordered.checkpoint(eager=True)
    cols = ordered.columns

    def keys(pdf):
        return pdf[group].astype(str).agg("\x1f".join, axis=1)

    # Both scans take one batch at a time and remember the last group with its last reference row.
    def summarize(batches):
        from pyspark import TaskContext
        first = last = None
        ref = (None, None)
        for pdf in batches:
            if not len(pdf):
                continue
            key = keys(pdf)
            first = key.iloc[0] if first is None else first
            if key.iloc[-1] != last:
                last, ref = key.iloc[-1], (None, None)
            refs = pdf[(key == last) & ~pdf[is_probe].astype(bool)]
            if len(refs):
                ref = refs[ref_id].iloc[-1], refs[ref_time].iloc[-1]
        if first is not None:
            yield pd.DataFrame({"pid": [TaskContext.get().partitionId()], "first_key": [first], "last_key": [last],
                                "whole": [first == last], "ref_id": [ref[0]], "ref_time": [ref[1]]})

    summary_schema = ("pid int, first_key string, last_key string, whole boolean, "
                      "ref_id string, ref_time long")
    # One row per task: bounded by the partition count.
    summaries = {r["pid"]: r for r in ordered.mapInPandas(summarize, summary_schema).collect()}
    carries = {}
    for pid in sorted(summaries):
        s = summaries[pid]
        carry = None
        prev = pid - 1
        while prev >= 0:
            p = summaries.get(prev)
            if p is None:
                prev -= 1
                continue
            if p["last_key"] != s["first_key"]:
                break
            if p["ref_id"] is not None:
                carry = (s["first_key"], p["ref_id"], p["ref_time"])
                break
            if not p["whole"]:
                break
            prev -= 1
        if carry:
            carries[pid] = carry
    carry_b = spark.sparkContext.broadcast(carries)

    def scan(batches):
        from pyspark import TaskContext
        carry = carry_b.value.get(TaskContext.get().partitionId())
        for pdf in batches:
            if not len(pdf):
                continue
            key, probes = keys(pdf), pdf[is_probe].astype(bool)
            match_id = pdf[ref_id].where(~probes).groupby(key).ffill()
            match_time = pdf[ref_time].where(~probes).astype("float64").groupby(key).ffill()
            if carry is not None:
                # The first group goes on from earlier rows: until its own first reference row, it
                # sees the one carried over.
                seeded = (key == carry[0]) & match_id.isna()
                match_id = match_id.where(~seeded, carry[1])
                match_time = match_time.where(~seeded, float(carry[2]))
            known = match_id.notna().iloc[-1]
            carry = (key.iloc[-1], match_id.iloc[-1], match_time.iloc[-1]) if known else None
            out = pdf[probes].copy()
            out["match_id"] = match_id[probes].values
            out["match_time"] = match_time[probes].values
            out["match_time"] = out["match_time"].astype("Int64")
            yield out

    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields)
    out_schema += ", match_id string, match_time long"
    return ordered.mapInPandas(scan, out_schema).select(*cols, "match_id", "match_time")
