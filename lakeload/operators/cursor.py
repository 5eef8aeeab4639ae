"""High-water marks and change sets read from a cursor column.

The mark is a one-row aggregate brought to the driver (one value, bounded) and put back into
the plan as a typed literal, so the filter reaches the scan: Parquet row groups are skipped and
a JDBC source receives it in its ``WHERE`` clause. A scalar subquery would not be pushed to JDBC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Mark:
    """A collected high-water mark, kept in a form that does not depend on time zones.

    ``TIMESTAMP`` marks are epoch microseconds; ``TIMESTAMP_NTZ`` marks are their wall-clock
    text; other types are plain Python values. ``None`` means the column had no value (an empty
    target, or only nulls), which loads everything.
    """

    dtype: DataType
    value: object

    @property
    def is_null(self) -> bool:
        return self.value is None

    def literal(self) -> Column:
        if self.value is None:
            return F.lit(None).cast(self.dtype)
        if isinstance(self.dtype, TimestampType):
            return F.timestamp_micros(F.lit(self.value))
        if isinstance(self.dtype, TimestampNTZType):
            return F.lit(self.value).cast(TimestampNTZType())
        return F.lit(self.value).cast(self.dtype)


def mark_expression(df: DataFrame, cursor: str) -> Column:
    """Aggregate expression of the mark in its zone-independent form."""
    dtype = df.schema[cursor].dataType
    m = F.max(F.col(cursor))
    if isinstance(dtype, TimestampType):
        return F.unix_micros(m)
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(m, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return m


def high_water_mark(df: DataFrame, cursor: str) -> Mark:
    """The greatest value of ``cursor`` (nulls ignored); partial then final aggregate."""
    dtype = df.schema[cursor].dataType
    row = df.agg(mark_expression(df, cursor).alias("m")).first()
    return Mark(dtype, row["m"] if row is not None else None)


def changed_since(df: DataFrame, cursor: str, mark: Mark, inclusive: bool = True) -> DataFrame:
    """Rows past the mark: ``cursor >= mark`` (inclusive) or ``cursor > mark``.

    Rows with a null cursor never qualify, except that a null mark selects every row.
    """
    if mark.is_null:
        return df
    lit = mark.literal()
    cond = F.col(cursor) >= lit if inclusive else F.col(cursor) > lit
    return df.where(cond)
