"""As-of matching across many tasks, against a brute-force scan; the rows are made up."""

import random

from pyspark.sql import functions as F

from lakeload.operators import asof


def brute(rows):
    out = {}
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[3], -int(r[1][1:]))):
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        last = None
        for gid, rid, t, probe in [(x[0], x[1], x[2], x[3]) for x in rs]:
            if probe:
                out[rid] = last
            else:
                last = (rid, t)
    return out


def test_hot_group_split_over_tasks(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        # One group holds about half of all rows.
        g = 1 if rng.random() < 0.5 else rng.randrange(2, 20)
        rows.append((g, f"r{i:04d}", rng.randrange(0, 50), rng.random() < 0.3))
    df = spark.createDataFrame(rows, "g long, rid string, t long, probe boolean")
    order = [F.col("t").asc(), F.col("probe").asc(), F.col("rid").desc()]
    got = asof.last_reference_before(df, ["g"], order, "probe", "rid", "t", partitions=37)
    result = {r["rid"]: (None if r["match_id"] is None else (r["match_id"], r["match_time"]))
              for r in got.collect()}
    assert result == brute(rows)
