"""Relational sources read over JDBC, in parallel key ranges.

A whole-table JDBC read is one task on one connection. Given cut points of a key, the table is read
as ranges side by side whose predicates together hold every row exactly once. The cuts either divide
the span between two rough bounds evenly (:class:`KeyRanges` with ``lower`` and ``upper``), or they
come from the key's own quantiles (:func:`even_ranges`), so that the ranges hold about equally many
rows however unevenly the keys are spaced.

Credentials travel only inside the reader options; nothing here prints or logs them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The rank of a cut is off by at most the row count over this.
RANK_ACCURACY = 10_000


@dataclass(frozen=True)
class KeyRanges:
    """``n`` consecutive ranges of an integer key, cut evenly between two bounds or at given values.

    Bounds only place the cut points; nothing outside them is filtered out. Each of the ``cuts``, if
    given, is the last key of its range, and rows without a key belong to the last range.
    """

    column: str
    lower: int = 0
    upper: int = 0
    n: int = 4
    cuts: tuple[int, ...] | None = None

    def predicates(self) -> list[str]:
        """SQL predicates of the ranges; together they hold every row once."""
        if self.cuts is None:
            return key_range_predicates(self.column, self.lower, self.upper, self.n)
        if not self.cuts:
            return ["1 = 1"]
        inner = [f"{self.column} > {a} AND {self.column} <= {b}" for a, b in zip(self.cuts, self.cuts[1:])]
        return [f"{self.column} <= {self.cuts[0]}", *inner,
                f"{self.column} > {self.cuts[-1]} OR {self.column} IS NULL"]

    def number(self, key: Column) -> Column:
        """The range of a key, from 1, for ranges with given cuts."""
        after = [F.when(key > cut, 1).otherwise(0) for cut in self.cuts]
        return F.when(key.isNull(), self.n).otherwise(sum(after, F.lit(1)))


def key_range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``n`` ranges that together hold every row once.

    Bounds only place the cut points; nothing outside them is filtered out.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1 or upper <= lower:
        return ["1 = 1"]
    step = (upper - lower) / n
    cuts = [int(lower + round(step * i)) for i in range(1, n)]
    cuts = sorted(set(cuts))
    preds = [f"{column} < {cuts[0]}"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {cuts[-1]} OR {column} IS NULL")
    return preds


@dataclass(frozen=True)
class RelationalSource:
    """A relational table: read over JDBC (``url`` set) or from a Parquet export of it.

    ``options`` carries ``user``, ``password``, ``driver``, ``fetchsize`` and any other JDBC
    option; it is never printed.
    """

    table: str
    url: str | None = None
    options: dict = field(default_factory=dict, repr=False)
    export_dir: str | None = None

    def _jdbc(self, spark: SparkSession):
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    def read(self, spark: SparkSession, ranges: KeyRanges | None = None) -> DataFrame:
        """The whole table; with ``ranges``, read as that many parallel key ranges."""
        if self.url and ranges is not None and ranges.cuts is not None:
            return spark.read.jdbc(self.url, self.table, predicates=ranges.predicates(),
                                   properties=dict(self.options))
        if self.url:
            reader = self._jdbc(spark)
            if ranges is not None:
                reader = (reader.option("partitionColumn", ranges.column)
                          .option("lowerBound", str(ranges.lower))
                          .option("upperBound", str(ranges.upper))
                          .option("numPartitions", str(ranges.n)))
            return reader.load()
        df = spark.read.parquet(f"{self.export_dir}/{self.table}.parquet")
        if ranges is None:
            return df
        parts = [df.where(F.expr(p)) for p in ranges.predicates()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_where(self, spark: SparkSession, condition, ranges: KeyRanges | None = None) -> DataFrame:
        """Rows matching ``condition`` (a Column of literals), filtered at the source: a JDBC
        read receives it in its ``WHERE`` clause, a Parquet export skips row groups."""
        return self.read(spark, ranges).where(condition)


def even_ranges(spark: SparkSession, source: RelationalSource, column: str, n: int,
                rough: KeyRanges | None = None) -> KeyRanges:
    """``n`` ranges of ``column`` with about equally many rows each.

    The cuts are quantiles of the key, taken in one pass that reads this column alone, side by side in
    the ``rough`` ranges if given. Only the cuts come to the driver. With fewer rows than ranges some
    ranges stay empty, and an empty table gives cuts that hold nothing.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    shares = [i / n for i in range(1, n)]
    ranges = rough or KeyRanges(column)
    if not shares:
        return replace(ranges, column=column, n=1, cuts=())
    keys = source.read(spark, rough).select(column)
    found = keys.agg(F.percentile_approx(column, shares, max(RANK_ACCURACY, 100 * n))).first()[0]
    cuts = tuple(int(c) for c in found) if found else (0,) * len(shares)
    return replace(ranges, column=column, n=n, cuts=cuts)
