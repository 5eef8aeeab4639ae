"""Joins of a large fact table to a dimension table.

No broadcast hint is forced here: Catalyst broadcasts a side only when its estimated size is
below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks that with the
real size at runtime. Beyond the threshold the join shuffles on the key, and adaptive skew
handling (``spark.sql.adaptive.skewJoin.enabled``) splits a key that holds a large share of
the fact rows (for example a shared guest account) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Attach dimension columns to fact rows on ``key``; ``how="left"`` never drops a fact row.

    The dimension must hold each key at most once, so the join cannot multiply fact rows.
    """
    return fact.join(dim, on=key, how=how)
