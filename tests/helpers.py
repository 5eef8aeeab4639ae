"""Comparison helpers: rows from Spark and DuckDB reduced to plain, zone-free values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["movie_links", "movie_meta", "viewers", "txn_docs", "txn_bronze", "txn_changes",
          "load_specs", "documents", "benchmark"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("dec", format(v.normalize(), "f") if v == v else str(v))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    """Rows of a Spark DataFrame; instants travel as epoch microseconds, so neither the session
    nor the Python time zone changes them."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    cols = [F.unix_micros(F.col(c)).alias(c) if c in ts_cols else F.col(c) for c in df.columns]
    out = Counter()
    for r in df.select(*cols).collect():
        vals = []
        for c, v in zip(df.columns, r):
            if c in ts_cols and v is not None:
                v = EPOCH + dt.timedelta(microseconds=v)
            vals.append(norm(v))
        out[tuple(vals)] += 1
    return out


EPOCH = dt.datetime(1970, 1, 1)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql: str) -> Counter:
    out = Counter()
    for r in con.execute(sql).fetchall():
        out[tuple(norm(v) for v in r)] += 1
    return out
