"""Deduplication: one current row per key, exact repeats, and change-set collapsing.

All of these are aggregations with a map-side partial step, never a window over a key: a key
that holds a third of all rows is reduced inside every task before the shuffle, so no single
task receives that key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

class AmbiguousMergeError(RuntimeError):
    """Several different source rows would update the same key; the merge must not run."""


def latest_version(rows: DataFrame, key: str = "_id", order: str = "updated_at",
                   tie: str = "doc", copies: str | None = "copies") -> DataFrame:
    """One row per ``key``: greatest ``order`` (null lowest); among rows tied there, the one
    whose ``tie`` text sorts first by code point. ``copies`` counts all rows of the key. The
    ``tie`` column itself is not returned.

    Implemented as ``min_by`` over a composite ordering value, an aggregate with partial
    aggregation, so heavy keys are pre-reduced in every task.
    """
    # The tie text travels once, inside the ordering value; it is not part of the result row.
    value_cols = [c for c in rows.columns if c not in (key, tie)]
    rank = F.struct(F.col(order).isNull().alias("none"), (-F.unix_micros(F.col(order))).alias("o"),
                    F.col(tie).alias("t"))
    aggs = [F.min_by(F.struct(*[F.col(c) for c in value_cols]), rank).alias("_best")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = rows.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_best.{c}").alias(c) for c in value_cols]
    if copies:
        cols.append(F.col(copies))
    return out.select(*cols)


def collapse_with_ties(changes: DataFrame, key: str = "_id", order: str = "updated_at"
                       ) -> DataFrame:
    """One row per key, with ``_tied``: how many distinct rows tie at the greatest ``order``.

    Exact repeats count once; per key the row with the greatest ``order`` remains (null
    lowest). Two aggregations, both with map-side partial aggregation: distinct rows per
    ``(key, order)``, then the greatest ``order`` per key. A caller can materialise this once
    and take both the collapsed rows and the ambiguous keys from it (:func:`split_collapsed`).
    """
    value_cols = [c for c in changes.columns if c != key]
    distinct = changes.dropDuplicates()
    per_order = distinct.groupBy(F.col(key), F.col(order).alias("_o")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*[F.col(c) for c in value_cols])).alias("_row"),
    )
    # Ordering value for max_by: rows with a value rank above the null one, then by value.
    rank = F.struct(F.col("_o").isNotNull().alias("has"), F.col("_o").alias("o"))
    best = per_order.groupBy(key).agg(F.max_by(F.struct("_n", "_row"), rank).alias("_best"))
    return best.select(
        F.col(key), *[F.col(f"_best._row.{c}").alias(c) for c in value_cols],
        F.col("_best._n").alias("_tied"),
    ).select(*changes.columns, "_tied")


def split_collapsed(flat: DataFrame, key: str = "_id") -> tuple[DataFrame, DataFrame]:
    """``(collapsed, ambiguous)`` from the output of :func:`collapse_with_ties`."""
    columns = [c for c in flat.columns if c != "_tied"]
    ambiguous = flat.where(F.col("_tied") > 1).select(F.col(key), F.col("_tied").alias("tied_rows"))
    return flat.select(*columns), ambiguous


def collapse_changes(changes: DataFrame, key: str = "_id", order: str = "updated_at"
                     ) -> tuple[DataFrame, DataFrame]:
    """Collapse a change set to one row per key before a merge.

    Returns ``(collapsed, ambiguous)``: ``ambiguous`` lists keys where distinct rows tie at the
    greatest ``order``, which must stop the merge (see :func:`require_unambiguous`).
    """
    return split_collapsed(collapse_with_ties(changes, key, order), key)


def require_unambiguous(ambiguous: DataFrame, key: str = "_id", sample: int = 5) -> None:
    """Raise :class:`AmbiguousMergeError` when any key has tied distinct rows."""
    found = ambiguous.select(key).limit(sample).collect()
    if found:
        keys = ", ".join(repr(r[0]) for r in found)
        raise AmbiguousMergeError(
            f"several different source rows tie for the same {key} (for example {keys}); "
            "nothing was written"
        )
