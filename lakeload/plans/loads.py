"""Load jobs: full loads and keyed incremental upserts into the raw layer.

* Full loads copy a whole source (relational table or document collection) into a path table or
  a catalog table, optionally with calendar partitions and dropped columns, replacing what was
  there.
* Incremental upserts take the target's high-water mark, read the source rows past it (filtered
  at the source with a typed literal), collapse them to one row per key, refuse ambiguous
  matches, and merge them into the target. The merged rows are staged before the target is
  replaced, so a stop at any point leaves the target readable and complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import extjson
from lakeload.operators import columns, cursor, dedup, merge
from lakeload.plans import inputs
from lakeload.session import run_dir
from lakeload.sinks import tables
from lakeload.sources import documents, inference
from lakeload.sources.relational import KeyRanges, RelationalSource

log = logging.getLogger(__name__)

BRONZE_TXN = "bronze.transaction"
TXN_DROP = ("note", "device_type", "tags")
TXN_KEY = "_id"
TXN_CURSORS = ("Date", "updated_at")


def _ordered(df: DataFrame, order: list[str]) -> DataFrame:
    return df.select(*[c for c in order if c in df.columns])


# --------------------------------------------------------------------------------------------
# Relational full loads


def relational_full_load(spark: SparkSession, source: RelationalSource, path: str,
                         partition_by: tuple[str, ...] = (), drop: tuple[str, ...] = (),
                         files: int | None = None, ranges: KeyRanges | None = None,
                         show: bool = True) -> DataFrame:
    """Copy a whole relational table to the path table at ``path``, replacing it.

    Every earlier partition is removed, written or not. Returns the table read back with the
    source's own schema (partition column types included) and column order.
    """
    df = source.read(spark, ranges)
    columns.inspect_batch(df, show=show)
    df = columns.drop_columns(df, drop)
    tables.overwrite_path(df, path, partition_by, files)
    return _ordered(tables.read_path(spark, path, df.schema), df.columns)


def relational_full_load_table(spark: SparkSession, source: RelationalSource, name: str,
                               partition_by: tuple[str, ...] = (), drop: tuple[str, ...] = (),
                               files: int | None = None, ranges: KeyRanges | None = None,
                               replace_schema: bool = True, show: bool = True) -> DataFrame:
    """Copy a whole relational table to catalog table ``name``; returns it read back."""
    df = source.read(spark, ranges)
    columns.inspect_batch(df, show=show)
    df = columns.drop_columns(df, drop)
    tables.overwrite_table(df, name, partition_by, files, replace_schema=replace_schema)
    return _ordered(spark.table(name), df.columns)


# --------------------------------------------------------------------------------------------
# Document full loads


def unwrapped_batch(docs: DataFrame, calendar: str | None = None, drop: tuple[str, ...] = (),
                    show: bool = True) -> DataFrame:
    """Unwrap documents, then add calendar columns, then drop columns (in that order)."""
    rows = documents.unwrap(docs)
    columns.inspect_batch(rows, show=show)
    if calendar:
        rows = columns.add_calendar(rows, calendar)
    return columns.drop_columns(rows, drop, protected=(TXN_KEY,) + TXN_CURSORS)


def document_full_load(spark: SparkSession, docs: DataFrame, name: str = BRONZE_TXN,
                       calendar: str | None = None, drop: tuple[str, ...] = (),
                       show: bool = True) -> DataFrame:
    """Load every document, unwrapped, into catalog table ``name``, replacing its contents.

    ``calendar`` names the instant column whose UTC year and month partition the table; ``drop``
    lists columns to remove (the key and cursors are protected). Repeats are copied, not
    deduplicated. Returns the table read back.
    """
    if tables.table_exists(spark, name):
        tables.clear_leftovers(spark, name)
    rows = unwrapped_batch(docs, calendar, drop, show)
    parts = ("year", "month") if calendar else ()
    if calendar and not drop:
        order = extjson.UNWRAPPED_COLUMNS + ["year", "month"]
    elif calendar:
        order = [c for c in extjson.BRONZE_COLUMNS if c in rows.columns]
    else:
        order = [c for c in extjson.UNWRAPPED_COLUMNS if c in rows.columns]
    rows = _ordered(rows, order)
    tables.overwrite_table(rows, name, parts, replace_schema=True)
    return _ordered(spark.table(name), order)


def collection_full_load(spark: SparkSession, docs: DataFrame, collection: str,
                         calendar: str | None = None, drop: tuple[str, ...] = (),
                         files: int | None = None, show: bool = True) -> DataFrame:
    """Load a collection of any shape into ``bronze.<collection>``, replacing its contents.

    Columns and types are inferred from all documents (see :mod:`lakeload.sources.inference`).
    ``calendar`` and ``drop`` work as in :func:`document_full_load`, with ``_id`` protected.
    Returns the table read back.
    """
    rows = inference.read_inferred(docs)
    columns.inspect_batch(rows, show=show)
    if calendar:
        rows = columns.add_calendar(rows, calendar)
    rows = columns.drop_columns(rows, drop, protected=("_id",))
    name = f"bronze.{collection}"
    tables.overwrite_table(rows, name, ("year", "month") if calendar else (), files, replace_schema=True)
    return _ordered(spark.table(name), rows.columns)


def collection_upsert(spark: SparkSession, docs: DataFrame, collection: str, key: str, cursor_column: str,
                      show: bool = True) -> DataFrame:
    """Merge the changed documents of a collection of any shape into ``bronze.<collection>``.

    Changed are documents whose ``cursor_column``, an instant, is at or after the table's greatest. Their
    fields are inferred; new ones, nested too, are added to the table. A row with the same ``key`` takes all
    values of its document. A value that does not fit the column it belongs to raises
    :class:`~lakeload.sinks.tables.SchemaMismatchError`, and nothing is written. Returns the table.
    """
    name = f"bronze.{collection}"
    tables.finish_switch(spark, name)
    target = spark.table(name)
    mark = cursor.high_water_mark(target, cursor_column)
    changed_at = extjson.raw_instant(extjson.raw_member(F.col("doc"), cursor_column))
    changed = docs.where(extjson.is_object(F.col("doc")) & (F.lit(mark.is_null) | (changed_at >= mark.literal())))
    with tables.staged(changed.select("doc"), "documents") as batch:
        n = batch.count()
        if show:
            print(f"upsert into {name}: mark={mark.value} changed documents={n}")
        if not n:
            return target
        found = inference.read_inferred(batch)
        schema = inference.widened(target.schema, found.schema)

        def conformed(rows: DataFrame) -> list:
            return [(inference.as_type(F.col(f"`{f.name}`"), rows.schema[f.name].dataType, f.dataType)
                     if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]

        lost = [F.count_if(F.col(f"`{f.name}`").isNotNull() & c.isNull()).alias(f.name)
                for f, c in zip(schema, conformed(found)) if f.name in found.columns]
        misfits = [c for c, count in found.agg(*lost).first().asDict().items() if count]
        if misfits:
            raise tables.SchemaMismatchError(f"values of other types in {name}: {', '.join(misfits)}")
        changes, _ = prepare_changes(None, found.select(*conformed(found)), key, None, order=cursor_column)
        merged = merge.upsert(target.select(*conformed(target)), changes, key, n)
        parts = tuple(tables.partition_columns(spark, name))
        tables.overwrite_table(merged, name, parts, replace_schema=True)
    return _ordered(spark.table(name), schema.fieldNames())


# --------------------------------------------------------------------------------------------
# Incremental upserts


@dataclass
class UpsertReport:
    mark: cursor.Mark | None
    change_rows: int
    updated_rows: int | None = None
    inserted_rows: int | None = None
    kept_rows: int | None = None


def _stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise rows once in the shared folder and read them back (cuts lineage too)."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare_changes(target: DataFrame | None, source_rows: DataFrame, key: str,
                    cursor_column: str | None, inclusive: bool = True,
                    order: str = "updated_at") -> tuple[DataFrame, cursor.Mark | None]:
    """The collapsed, checked change set of a run and the mark it used.

    The mark comes from the target (a missing or empty target gives a null mark, which selects
    every row). Exact repeats count once, the row with the greatest ``order`` wins per key, and
    distinct rows tied there raise :class:`~lakeload.operators.dedup.AmbiguousMergeError`
    before anything is written. The change set is staged once, so the merge and the reports
    read the same rows.
    """
    mark = None
    selected = source_rows
    if cursor_column:
        mark = (cursor.high_water_mark(target, cursor_column) if target is not None
                else cursor.Mark(source_rows.schema[cursor_column].dataType, None))
        selected = cursor.changed_since(source_rows, cursor_column, mark, inclusive)
    # Staged once with the tie counts: the ambiguity check and the merge read the same copy.
    staged = _stage(dedup.collapse_with_ties(selected, key, order), "staging/changes")
    collapsed, ambiguous = dedup.split_collapsed(staged, key)
    dedup.require_unambiguous(ambiguous, key)
    return collapsed, mark


def upsert_table(spark: SparkSession, name: str, source_rows: DataFrame, key: str,
                 cursor_column: str | None, inclusive: bool = True, order: str = "updated_at",
                 partition_by: tuple[str, ...] = (), files: int | None = None, show: bool = True
                 ) -> tuple[DataFrame, UpsertReport]:
    """Merge the source rows past the target's mark into catalog table ``name``.

    The merged table is written to a new version folder (the staged copy) and the catalog entry
    switched to it only after that write succeeded; a missing target is created, with its
    database. An unpartitioned table is written as ``files`` files if given. Returns the table read back and a report of the run.
    """
    tables.finish_switch(spark, name)
    exists = tables.table_exists(spark, name)
    target = spark.table(name) if exists else None
    if exists:
        # A run that stopped before the switch left the table as it was; this one starts from there.
        tables.clear_leftovers(spark, name)
    if target is not None:
        source_rows = merge.conform(source_rows, target.columns, target.schema)
    changes, mark = prepare_changes(target, source_rows, key, cursor_column, inclusive, order)
    n_changes = changes.count()
    log.info("upsert into %s: mark=%s change rows=%d", name, mark and mark.value, n_changes)
    if show:
        print(f"upsert into {name}: mark={mark.value if mark else None} change rows={n_changes}")
        changes.printSchema()
    report = UpsertReport(mark, n_changes)
    merged = changes if target is None else merge.upsert(target, changes, key, n_changes)
    if not partition_by and target is not None:
        partition_by = tuple(tables.partition_columns(spark, name))
    tables.overwrite_table(merged, name, partition_by, files, replace_schema=target is None)
    cols = target.columns if target is not None else changes.columns
    return _ordered(spark.table(name), cols), report


def merge_outcome(target: DataFrame, changes: DataFrame, key: str, n_changes: int) -> dict:
    """Counts of updated, inserted and kept rows of a merge, without writing it."""
    parts = merge.merge_parts(target, changes, key, n_changes)
    counts = {
        "updated_rows": parts.updated.count(),
        "inserted_rows": parts.inserted.count(),
        "kept_rows": parts.kept.count(),
    }
    counts["result_rows"] = sum(counts.values())
    return counts


def upsert_partitions(spark: SparkSession, name: str, source_rows: DataFrame, key: str,
                      cursor_column: str | None, inclusive: bool = True,
                      order: str = "updated_at", max_files_per_partition: int | None = None,
                      show: bool = True) -> tuple[DataFrame, UpsertReport]:
    """Merge into a partitioned catalog table, rewriting only the partitions the run touches.

    Affected partitions are those of the incoming rows and those holding a matched target row.
    One scan of the target's keys finds the latter; the rows themselves are read from the affected
    partitions alone. Their new contents (unmatched target rows plus the incoming rows that land
    there) are staged first, then swapped in with a dynamic partition overwrite, which the next run
    finishes if this one stops; untouched partitions keep their files. An affected partition left without rows is removed, so a row that
    moved to another month appears only in its new partition. Each rewritten partition gets at most
    ``max_files_per_partition`` files if given, else as many as its size asks for.
    """
    tables.finish_switch(spark, name)
    target = spark.table(name)
    parts_cols = tables.partition_columns(spark, name)
    source_rows = merge.conform(source_rows, target.columns, target.schema)
    changes, mark = prepare_changes(target, source_rows, key, cursor_column, inclusive, order)
    n_changes = changes.count()
    if show:
        print(f"upsert into {name}: mark={mark.value if mark else None} change rows={n_changes}")
    keys = merge.small_side(changes.select(key).distinct(), n_changes)
    matched = _stage(target.select(*dict.fromkeys([key, *parts_cols])).join(keys, key, "left_semi"),
                     "staging/matched")
    # One row per partition, so the list is bounded by the partition count of the table.
    affected_rows = changes.select(*parts_cols).unionByName(
        matched.select(*parts_cols)).distinct().collect()
    if not affected_rows:
        return _ordered(target, target.columns), UpsertReport(mark, n_changes)
    kept = target.where(tables.in_partitions(parts_cols, affected_rows)).join(keys, key, "left_anti")
    new_rows = kept.select(*target.columns).unionByName(merge.replacements(changes, matched, key))
    tables.replace_partitions(spark, name, new_rows, affected_rows, parts_cols, max_files_per_partition)
    return _ordered(spark.table(name), target.columns), UpsertReport(mark, n_changes)


# --------------------------------------------------------------------------------------------
# Transaction-collection jobs over the export and the raw-layer table


def txn_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrapped export documents shaped like the raw-layer table."""
    return inputs.bronze_shape(inputs.unwrapped(spark, data_dir))


def register_bronze_target(spark: SparkSession, data_dir: str, name: str = BRONZE_TXN) -> None:
    """Register the raw-layer transaction table of ``data_dir`` as catalog table ``name``.

    The table is external: the catalog entry points at the existing files, nothing is copied,
    and later loads write new versions elsewhere instead of touching those files.
    """
    tables.register_external(spark, name, f"{data_dir}/txn_bronze.parquet")


def backfill_month(spark: SparkSession, name: str, source_rows: DataFrame, year: int, month: int) -> DataFrame:
    """Give one month of a table partitioned by ``year`` and ``month`` the source's rows of that month.

    All table rows of that partition go, whatever their keys; rows of other months stay as they are, in
    the same files, even under the same keys. The old month is there until the new one is complete. A
    source without rows for the month leaves it empty. Returns the table read back.
    """
    tables.finish_switch(spark, name)
    target = spark.table(name)
    if tables.partition_columns(spark, name) != ["year", "month"]:
        raise ValueError(f"{name} is not partitioned by year and month")
    rows = merge.conform(source_rows, target.columns, target.schema).where(
        (F.col("year") == year) & (F.col("month") == month))
    tables.replace_partitions(spark, name, rows, [{"year": year, "month": month}], ["year", "month"])
    return _ordered(spark.table(name), target.columns)


def remove_rows(spark: SparkSession, name: str, gone: DataFrame, key: str) -> tuple[int, int]:
    """Remove the rows of a catalog table whose ``key`` is in ``gone``; returns the row counts before
    and after. In a partitioned table only partitions that lose rows are written again."""
    table = spark.table(name)
    before = table.count()
    parts = tables.partition_columns(spark, name)
    if parts:
        hit = table.select(key, *parts).join(gone, key, "left_semi").select(*parts).distinct().collect()
        if hit:
            kept = table.where(tables.in_partitions(parts, hit)).join(gone, key, "left_anti")
            tables.replace_partitions(spark, name, kept, hit, parts)
    elif table.join(gone, key, "left_semi").limit(1).count():
        tables.overwrite_table(table.join(gone, key, "left_anti").select(*table.columns), name)
    return before, spark.table(name).count()
