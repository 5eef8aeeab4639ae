"""Small building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__one"


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting it is bounded by
    construction; the join is an equi-join on a constant key, not a cross product.
    """
    left = df.withColumn(_KEY, F.lit(1))
    right = totals.withColumn(_KEY, F.lit(1))
    return left.join(F.broadcast(right), _KEY, "inner").drop(_KEY)


