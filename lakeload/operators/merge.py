"""Keyed merge (upsert) of a change set into a target, as joins.

Semantics follow SQL ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *``:

* a target row whose key matches a change row takes all of that row's values (every duplicate
  target row does, so duplicates stay duplicates);
* a change row that matches no target row is added (rows with a null key never match);
* all other target rows stay; deletions never propagate.

Plan: ``kept = target ▷ changes`` (anti join), ``updated = target.key ⋈ changes``,
``inserted = changes ▷ target``. Every join has the change set (or its keys) on one side, so a
change set of checked, bounded size is broadcast and the large target is never shuffled;
beyond that bound the joins shuffle on the key, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for broadcasting a side built from the change set: its row count (known from the
# staged change set) times an estimated row width must stay under the byte bound, and the row
# count under the row bound, whatever the size of the target.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024

_WIDTH = {"string": 48, "binary": 48, "decimal": 16, "timestamp": 8, "timestamp_ntz": 8,
          "date": 4, "bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "double": 8,
          "float": 4, "boolean": 1}


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough width of one row, from the column types (variable-width types at a typical size)."""
    total = 16
    for f in df.schema.fields:
        name = f.dataType.simpleString().split("(")[0]
        total += _WIDTH.get(name, 128)
    return total


def small_side(df: DataFrame, rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is known and under both bounds."""
    if rows is None or rows > max_rows:
        return df
    if rows * estimated_row_bytes(df) > BROADCAST_MAX_BYTES:
        return df
    return F.broadcast(df)


def conform(changes: DataFrame, target_columns: list[str], target_schema=None) -> DataFrame:
    """The change rows in the target's columns and types; extra columns are ignored and a
    missing target column is an error."""
    missing = [c for c in target_columns if c not in changes.columns]
    if missing:
        raise ValueError(f"change set lacks target columns: {', '.join(missing)}")
    if target_schema is None:
        return changes.select(*target_columns)
    return changes.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in target_schema.fields])


@dataclass
class MergeParts:
    kept: DataFrame
    updated: DataFrame
    inserted: DataFrame

    def result(self) -> DataFrame:
        return self.kept.unionByName(self.updated).unionByName(self.inserted)


def merge_parts(target: DataFrame, changes: DataFrame, key: str,
                change_rows: int | None = None,
                broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> MergeParts:
    """Split a merge into kept, updated and inserted rows (see the module notes)."""
    changes = conform(changes, target.columns, target.schema)
    keys = changes.select(key).where(F.col(key).isNotNull()).distinct()
    small_changes = small_side(changes, change_rows, broadcast_max_rows)
    small_keys = small_side(keys, change_rows, broadcast_max_rows)
    kept = target.join(small_keys, on=key, how="left_anti")
    updated = target.select(key).join(small_changes, on=key, how="inner").select(*target.columns)
    # Keys of the change set that the target holds: found by streaming the target past the
    # broadcast change keys, so the target is not shuffled; bounded by the change set's size.
    matched_keys = target.select(key).join(small_keys, on=key, how="left_semi").distinct()
    inserted = changes.join(small_side(matched_keys, change_rows, broadcast_max_rows),
                            on=key, how="left_anti").select(*target.columns)
    return MergeParts(kept, updated, inserted)


def replacements(changes: DataFrame, matched: DataFrame, key: str) -> DataFrame:
    """The change rows as a merge writes them: once for each matched target row, or once if new.

    ``matched`` holds the key of every target row that a change meets, so it is no larger than what
    the merge rewrites.
    """
    copies = matched.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))
    return changes.join(copies, key, "left").withColumn("_copy", repeated).select(*changes.columns)


def upsert(target: DataFrame, changes: DataFrame, key: str, change_rows: int | None = None
           ) -> DataFrame:
    """The merged rows of ``changes`` into ``target`` on ``key``."""
    return merge_parts(target, changes, key, change_rows).result()
