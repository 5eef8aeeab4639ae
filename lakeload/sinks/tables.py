"""Raw-layer tables: where loads write, and how a reload replaces a table safely.

A table is either a path (``bronze/movie_links``) or a catalog name (``bronze.transaction``).
Catalog tables are external Parquet tables whose contents live in a *version folder*: a reload
writes the new rows into a fresh folder and only then points the catalog entry at it. Readers
therefore see the earlier contents or the new ones, never a half-written mix, and a run that
stops before the switch leaves the table as it was. Earlier version folders are kept until
:func:`clean_versions` removes those that this run made.

A change of some partitions happens inside the current version folder. Its rows are complete in a
staging folder before the first partition is touched, and a note beside the versions tells which
partitions they replace, so the next load finishes a change that was stopped.

Partitions are found by listing the version folder, not kept one by one in the catalog. So changing
the location of a partitioned table switches all its partitions in one step.

Plain Parquet has no transaction log, so a single writer per table is assumed. With a table
format such as Delta the same functions can pass ``fmt="delta"`` and use its atomic overwrite.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.session import own_folder, remove_own, run_dir, shared_root

LAKE_ROOT_KEY = "lakeload.lake.root"
# Whether a new table keeps a catalog entry, with a location of its own, for each partition.
CATALOG_PARTITIONS_KEY = "spark.sql.hive.manageFilesourcePartitions"


class SchemaMismatchError(ValueError):
    """A reload's columns differ from the existing table's and replacing them was not allowed."""


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``lakeload.lake.root`` if set, else ``<shared root>/lake``."""
    root = spark.conf.get(LAKE_ROOT_KEY, None)
    return (root or f"{shared_root(spark)}/lake").rstrip("/")


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a database if it is missing, with its folder under the lake root."""
    if not spark.catalog.databaseExists(database):
        loc = f"{lake_root(spark)}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{loc}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def compare_schemas(existing: StructType, incoming: StructType) -> list[str]:
    """Differences by column name (case ignored) and type; nullability and order are ignored."""
    old = {f.name.lower(): f.dataType.simpleString() for f in existing.fields}
    new = {f.name.lower(): f.dataType.simpleString() for f in incoming.fields}
    problems = []
    for name in old:
        if name not in new:
            problems.append(f"missing column {name}")
        elif old[name] != new[name]:
            problems.append(f"column {name} changes type from {old[name]} to {new[name]}")
    for name in new:
        if name not in old:
            problems.append(f"new column {name}")
    return problems


def _files_layout(df: DataFrame, partition_by: tuple[str, ...], files: int | None,
                  max_files_per_partition: int | None, clustered: bool = True) -> DataFrame:
    """Shape the rows so the write produces the intended number of files.

    * ``files``: that many tasks, rows spread evenly by a round-robin shuffle.
    * partitioned writes: rows are clustered by the partition columns, and adaptive execution
      splits partitions that are large and joins small ones, by their measured size. With
      ``max_files_per_partition``, at most that many tasks write a partition, by row hash. Rows that
      are not to be ``clustered`` are written by the tasks that hold them, without a shuffle; that
      suits rows of few partitions.
    """
    if partition_by and not clustered:
        return df
    if partition_by:
        keys = [F.col(c) for c in partition_by]
        if not max_files_per_partition:
            return df.hint("rebalance", *keys)
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files_per_partition))
        return df.repartition(*keys, salt)
    if files:
        return df.repartition(files)
    return df


def write_folder(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                 files: int | None = None, max_files_per_partition: int | None = None,
                 fmt: str = "parquet", mode: str = "overwrite", clustered: bool = True) -> None:
    """Write rows to one folder (replacing it), partitioned if asked."""
    shaped = _files_layout(df, tuple(partition_by), files, max_files_per_partition, clustered)
    # Static overwrite replaces the whole folder, including partitions the new rows lack.
    writer = shaped.write.format(fmt).mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if files and not partition_by and fmt == "parquet":
        _fill_files(df.sparkSession, path, files, df.schema)


def _fill_files(spark: SparkSession, path: str, files: int, schema: StructType) -> None:
    """Spread the rows of a folder again if fewer than ``files`` of its files hold any.

    A round-robin shuffle only leaves a task without rows if no task before it had ``files`` rows. So
    there are few rows then, and numbering them in one task is cheap.
    """
    rows = spark.read.schema(schema).parquet(path)
    filled = rows.select(F.col("_metadata.file_path")).distinct().count()
    if filled == files:
        return
    staged = run_dir(spark, "staging/files")
    place = F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1
    rows.withColumn("_place", place).write.parquet(staged)
    spread = spark.read.parquet(staged).repartitionById(files, (F.col("_place") % files).cast("int"))
    spread.drop("_place").write.mode("overwrite").parquet(path)
    remove_own(spark, staged)


@contextmanager
def staged(rows: DataFrame, label: str = "rows") -> Iterator[DataFrame]:
    """The rows written once to the shared folder and read back, until the block ends. It cuts their lineage
    and makes all steps in the block see the same rows."""
    spark = rows.sparkSession
    path = run_dir(spark, f"staging/{label}")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        remove_own(spark, path)


def overwrite_path(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                   files: int | None = None, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``; every earlier partition goes, written or not.

    The new rows are complete in a folder beside the table before it takes the table's place, so a run
    that stops while writing leaves the earlier rows readable. The earlier folder is moved aside; it is
    removed if this run wrote it, and else kept under ``_earlier``. ``df`` may read from ``path``.
    """
    if fmt != "parquet":
        # Table formats replace their contents in one step themselves.
        write_folder(df, path, tuple(partition_by), files, fmt=fmt)
        return
    spark = df.sparkSession
    finish_path_switch(spark, path)
    root, _, name = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex
    new, old = own_folder(f"{root}/_new/{name}-{run}"), f"{root}/_earlier/{name}-{run}"
    write_folder(df, new, tuple(partition_by), files)
    write_marker(spark, _path_note(path), {"new": new, "old": old})
    finish_path_switch(spark, path)
    if path in _written_paths:
        remove_own(spark, own_folder(old))
    _written_paths.add(path)


# Path tables whose present contents this run wrote.
_written_paths: set[str] = set()


def _path_note(path: str) -> str:
    root, _, name = path.rstrip("/").rpartition("/")
    return f"{root}/_LAKELOAD_SWITCH_{name}"


def finish_path_switch(spark: SparkSession, path: str) -> None:
    """Put the complete new contents of a path table in place, also those an earlier run left."""
    left = read_marker(spark, _path_note(path))
    if not left:
        return
    fs, target = _hadoop_fs(spark, path)
    new, old = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(left[k]) for k in ("new", "old"))
    if fs.exists(new):
        if fs.exists(target):
            fs.mkdirs(old.getParent())
            fs.rename(target, old)
        fs.rename(new, target)
    write_marker(spark, _path_note(path), {})


def read_path(spark: SparkSession, path: str, schema: StructType | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Read a path table, with the table's own schema when given (partition types included)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the versions of a catalog table lie."""
    db, _, table = name.rpartition(".")
    return f"{lake_root(spark)}/{db or 'default'}.db/{table}"


def versions(spark: SparkSession, name: str) -> dict[int, str]:
    """Folders of a table's complete versions by number, oldest first, the current one included."""
    found = {_version_number(d): d for d in list_dirs(spark, table_folder(spark, name))
             if _version_number(d) and path_exists(spark, f"{d}/_LAKELOAD_COMMITTED")}
    return dict(sorted(found.items()))


def _version_number(folder: str) -> int:
    """The number in a version folder's name, 0 for any other folder."""
    found = re.fullmatch(r"v-([0-9]+)-[0-9a-f]{32}", folder.rstrip("/").rpartition("/")[2])
    return int(found[1]) if found else 0


def new_version_path(spark: SparkSession, name: str) -> str:
    """A folder for the next version; numbers of stopped runs are not used again."""
    folder = table_folder(spark, name)
    last = max(map(_version_number, list_dirs(spark, folder)), default=0)
    return own_folder(f"{folder}/v-{last + 1:06d}-{uuid.uuid4().hex}")


def clean_versions(spark: SparkSession, name: str, keep: int = 2) -> list[str]:
    """Remove what this run wrote for a table and its ``keep`` newest versions do not use.

    That covers older versions and the folders of loads that were stopped. The version that readers see
    always stays. Returns the folders that could go too but were written by earlier runs: this
    library removes nothing that it did not make in the same run.
    """
    if keep < 1:
        raise ValueError("the newest version has to be kept")
    finish_switch(spark, name)
    current = table_location(spark, name).rstrip("/")
    used = {os.path.basename(p) for p in [*list(versions(spark, name).values())[-keep:], current]}
    root = table_folder(spark, name)
    unused = [f"{root}/{os.path.basename(d)}" for d in list_dirs(spark, root)
              if os.path.basename(d).startswith("v-") and os.path.basename(d) not in used]
    return [d for d in unused if not remove_own(spark, d)]


def register_version(spark: SparkSession, name: str, path: str, schema: StructType,
                     partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Point catalog table ``name`` at the version folder ``path``.

    A table with the same columns and partition columns only changes its location, in one step. If
    they differ, the earlier definition is dropped first; being external, its files stay where they
    are. What is to be registered is noted beside the versions, so :func:`finish_switch` can complete
    a switch that was stopped in between.
    """
    db = name.split(".", 1)[0] if "." in name else None
    if db:
        ensure_database(spark, db)
    schema = _partition_columns_last(schema, partition_by)
    if table_exists(spark, name) and partition_columns(spark, name) == list(partition_by) and (
            not lists_partitions(spark, name)) and (
            [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]):
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    note = _switch_note(spark, name)
    write_marker(spark, note, {"path": path, "schema": schema.json(), "partition_by": list(partition_by),
                               "fmt": fmt})
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    before = spark.conf.get(CATALOG_PARTITIONS_KEY)
    spark.conf.set(CATALOG_PARTITIONS_KEY, "false")
    try:
        spark.sql(
            f"CREATE TABLE {quote(name)} ({_ddl_columns(schema)}) USING {fmt}{parts} "
            f"LOCATION '{path}'"
        )
    finally:
        spark.conf.set(CATALOG_PARTITIONS_KEY, before)
    spark.catalog.refreshTable(name)
    write_marker(spark, note, {})


def _switch_note(spark: SparkSession, name: str) -> str:
    return f"{table_folder(spark, name)}/_LAKELOAD_SWITCH"


def _partition_note(spark: SparkSession, name: str) -> str:
    return f"{table_folder(spark, name)}/_LAKELOAD_PARTITIONS"


def finish_switch(spark: SparkSession, name: str) -> bool:
    """Complete a switch of table ``name`` that an earlier run began and did not end.

    Loads call this first: a table that is missing gets the complete version that was being
    registered, and partitions that were being replaced get their new rows.
    """
    parts = read_marker(spark, _partition_note(spark, name))
    if parts:
        # A table that has been replaced since needs no old partitions.
        if table_exists(spark, name) and table_location(spark, name) == parts["location"]:
            _swap_partitions(spark, name, parts)
        write_marker(spark, _partition_note(spark, name), {})
    left = read_marker(spark, _switch_note(spark, name))
    if not left:
        return bool(parts)
    register_version(spark, name, left["path"], StructType.fromJson(json.loads(left["schema"])),
                     tuple(left["partition_by"]), left["fmt"])
    return True


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def overwrite_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                    files: int | None = None, replace_schema: bool = False,
                    max_files_per_partition: int | None = None, fmt: str = "parquet",
                    clustered: bool = True) -> str:
    """Replace catalog table ``name`` with ``df``, creating its database if missing.

    The rows are staged in a new version folder, and the catalog entry is switched to it only
    after the write succeeded. When the table exists, its columns must match the new ones
    (by name, case ignored, and type) unless ``replace_schema`` is set; otherwise
    :class:`SchemaMismatchError` names the difference and nothing is written.
    Returns the new version folder.
    """
    spark = df.sparkSession
    db = name.split(".", 1)[0] if "." in name else None
    if db:
        ensure_database(spark, db)
    finish_switch(spark, name)
    if table_exists(spark, name) and not replace_schema:
        problems = compare_schemas(spark.table(name).schema, df.schema)
        if problems:
            raise SchemaMismatchError(f"reload of {name} refused: " + "; ".join(problems))
    path = new_version_path(spark, name)
    write_folder(df, path, tuple(partition_by), files, max_files_per_partition, fmt=fmt, clustered=clustered)
    publish_version(spark, name, path, df.schema, tuple(partition_by), fmt)
    return path


def publish_version(spark: SparkSession, name: str, path: str, schema: StructType,
                    partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Show readers of a catalog table the rows that were written to one of its version folders."""
    _mark_committed(spark, path, schema, partition_by)
    register_version(spark, name, path, schema, partition_by, fmt=fmt)


def restore_version(spark: SparkSession, name: str, number: int) -> DataFrame:
    """Make the rows of an earlier version the table's rows again, as a new version.

    All versions stay as they are, so this can be undone in the same way. A version that is not there, or
    not any more, raises ``ValueError``, and the table stays as it is. Returns the table.
    """
    finish_switch(spark, name)
    path = versions(spark, name).get(number)
    if path is None:
        raise ValueError(f"{name} has no version {number}")
    note = read_marker(spark, f"{path}/_LAKELOAD_COMMITTED")
    rows = read_path(spark, path, StructType.fromJson(json.loads(note["schema"])))
    overwrite_table(rows, name, tuple(note["partition_by"]), replace_schema=True)
    return spark.table(name)


def register_folder(spark: SparkSession, folder: str, database: str = "bronze") -> list[str]:
    """Make every Parquet table in a folder a catalog table of its subfolder's name, where it lies.

    Partitions are found by listing, so a later run, or a refresh, picks up added and removed ones.
    Folders without data files are skipped, as are hidden ones. A table of that name elsewhere loses its
    catalog entry and keeps its files. Returns the names.
    """
    ensure_database(spark, database)
    names = []
    for path in sorted(list_dirs(spark, folder)):
        table = path.rstrip("/").rpartition("/")[2]
        if table[0] in "_." or not data_files(spark, path):
            continue
        names.append(f"{database}.{table}")
        before = spark.conf.get(CATALOG_PARTITIONS_KEY)
        spark.conf.set(CATALOG_PARTITIONS_KEY, "false")
        try:
            register_external(spark, names[-1], path)
        finally:
            spark.conf.set(CATALOG_PARTITIONS_KEY, before)
        spark.catalog.refreshTable(names[-1])
    return names


def _partition_columns_last(schema: StructType, partition_by: tuple[str, ...]) -> StructType:
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    return StructType(data + parts)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file (through Hadoop, so any cluster file system works)."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines)) if lines else {}


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()]


def _mark_committed(spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...]) -> None:
    write_marker(spark, f"{path}/_LAKELOAD_COMMITTED",
                 {"version": os.path.basename(path), "schema": schema.json(), "partition_by": list(partition_by)})


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files below a table folder (hidden and marker files excluded)."""
    fs, hpath = _hadoop_fs(spark, path)
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        rel = p.toString()
        if name.startswith(("_", ".")) or "/_" in rel[len(path):] or "/." in rel[len(path):]:
            continue
        out.append(rel)
    return out


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Register existing files as catalog table ``name`` without copying them.

    Any earlier definition of ``name`` is dropped (metadata only: the tables are external).
    """
    db = name.split(".", 1)[0] if "." in name else None
    if db:
        ensure_database(spark, db)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} USING {fmt} LOCATION '{path}'")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    cols = spark.catalog.listColumns(name)
    return [c.name for c in cols if c.isPartition]


def lists_partitions(spark: SparkSession, name: str) -> bool:
    """The catalog keeps an entry for each partition of the table, as for tables made elsewhere."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    return any(r["col_name"] == "Partition Provider" for r in rows)


def in_partitions(columns: list[str], rows: list) -> Column:
    """A filter of literals that keeps the partitions in ``rows``, so scans skip all others."""
    if not rows:
        return F.lit(False)
    *outer, inner = columns
    groups: dict[tuple, list] = {}
    for row in rows:
        groups.setdefault(tuple(row[c] for c in outer), []).append(row[inner])
    wanted = []
    for values, last in groups.items():
        one = F.col(inner).isin([v for v in last if v is not None])
        if None in last:
            one = one | F.col(inner).isNull()
        for c, v in zip(outer, values):
            one = one & (F.col(c).isNull() if v is None else F.col(c) == F.lit(v))
        wanted.append(one)
    return reduce(or_, wanted)


def _partition_literal(value, dtype: str) -> str:
    if value is None:
        return "NULL"
    if dtype in ("string",) or dtype.startswith(("varchar", "char")):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return f"{dtype.upper()} '{value}'"
    return str(value)


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, affected: list,
                       partition_cols: list[str], max_files_per_partition: int | None = None) -> None:
    """Give some partitions of a catalog table new rows; all others keep their files.

    Partitions that occur in ``rows`` get those rows, and the other ``affected`` ones disappear.
    ``rows`` may read from the table: they are complete in a staging folder before it is touched.
    From then on the change is noted, and :func:`finish_switch` can end it after a stop.
    """
    table_cols = [c.name for c in spark.catalog.listColumns(name)]
    staged = run_dir(spark, "staging/partitions")
    rows.select(*table_cols).write.parquet(staged)
    change = {"location": table_location(spark, name), "staged": staged, "columns": partition_cols,
              "affected": [[_plain(r[c]) for c in partition_cols] for r in affected],
              "files": max_files_per_partition}
    write_marker(spark, _partition_note(spark, name), change)
    _swap_partitions(spark, name, change)
    write_marker(spark, _partition_note(spark, name), {})
    refresh(spark, name, rows)
    remove_own(spark, staged)


def _plain(value) -> str | None:
    return None if value is None else str(value)


def _swap_partitions(spark: SparkSession, name: str, change: dict) -> None:
    """Carry out a noted change of partitions; doing it again changes nothing more."""
    partition_cols = change["columns"]
    columns = {c.name: c.dataType for c in spark.catalog.listColumns(name)}
    staged = spark.read.schema(spark.table(name).schema).parquet(change["staged"]).select(*columns)
    present = {tuple(_plain(v) for v in r) for r in staged.select(*partition_cols).distinct().collect()}
    if present:
        shaped = _files_layout(staged, tuple(partition_cols), None, change["files"])
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            shaped.write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(key, before)
    data_cols = [c for c in columns if c not in partition_cols]
    listed = lists_partitions(spark, name)
    empty_view = f"_empty_{uuid.uuid4().hex}"
    staged.select(*data_cols).limit(0).createOrReplaceTempView(empty_view)
    for values in map(tuple, change["affected"]):
        if values in present:
            continue
        spec = ", ".join(f"`{c}` = {_partition_literal(v, columns[c])}"
                         for c, v in zip(partition_cols, values))
        spark.sql(f"INSERT OVERWRITE TABLE {quote(name)} PARTITION ({spec}) "
                  f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {empty_view}")
        if listed:
            spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.dropTempView(empty_view)
    spark.catalog.refreshTable(name)


def append_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to a catalog table (new partitions are registered), then refresh this
    session's view of it: a micro-batch writes through its own session, and the job's session
    must not keep listing the table's earlier files."""
    table_cols = [c.name for c in spark.catalog.listColumns(name)]
    rows.select(*table_cols).write.insertInto(name, overwrite=False)
    refresh(spark, name, rows)


def refresh(spark: SparkSession, name: str, *frames: DataFrame) -> None:
    """Drop cached file listings of ``name`` in this session and in the sessions of ``frames``
    (a micro-batch's rows belong to a session of their own)."""
    sessions = {id(spark): spark}
    for f in frames:
        sessions.setdefault(id(f.sparkSession), f.sparkSession)
    for s in sessions.values():
        s.catalog.refreshTable(name)


def partition_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of data files per partition folder (relative path) below a table folder."""
    fs, hpath = _hadoop_fs(spark, path)
    it = fs.listFiles(hpath, True)
    root = hpath.toString().rstrip("/")
    sizes: dict[str, int] = {}
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        name = p.getName()
        if name.startswith(("_", ".")):
            continue
        rel = p.getParent().toString()[len(root):].strip("/")
        sizes[rel] = sizes.get(rel, 0) + st.getLen()
    return sizes


def compact_table(spark: SparkSession, name: str, target_file_bytes: int = 128 * 1024 * 1024,
                  rows: DataFrame | None = None) -> str:
    """Rewrite a partitioned catalog table so each partition is one file, or files of at least
    ``target_file_bytes`` where it is larger; rows and types are unchanged.

    File counts per partition come from the file listing (one number per partition, so the map
    is bounded by the partition count); rows are clustered by partition and a hash bucket below
    that count. The new layout goes to a fresh version folder and the table switches to it when
    it is complete, so readers keep the old files until then. ``rows`` are written instead of the
    table's own if given, such as these without repeats.
    """
    parts = partition_columns(spark, name)
    location = table_location(spark, name)
    sizes = partition_sizes(spark, location)
    df = spark.table(name) if rows is None else rows.select(*spark.table(name).columns)
    counts = []
    for rel, size in sizes.items():
        values = {}
        for piece in rel.split("/"):
            if "=" in piece:
                k, v = piece.split("=", 1)
                values[k] = None if v == "__HIVE_DEFAULT_PARTITION__" else v
        # Rows are split by hash; a tenth to spare keeps the smaller files above the target.
        files = max(1, int(size // (1.1 * target_file_bytes)))
        counts.append(tuple(values.get(c) for c in parts) + (int(files),))
    schema = ", ".join(f"`{c}` string" for c in parts) + ", _files int"
    plan = spark.createDataFrame(counts, schema)
    typed = plan.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in parts], "_files")
    on = [df[c].eqNullSafe(typed[c]) for c in parts]
    joined = df.join(F.broadcast(typed), on, "left").select(df["*"], typed["_files"])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]),
                  F.coalesce(F.col("_files"), F.lit(1)))
    shaped = joined.repartition(*[F.col(c) for c in parts], salt).drop("_files")
    path = new_version_path(spark, name)
    shaped.write.mode("overwrite").partitionBy(*parts).parquet(path)
    publish_version(spark, name, path, df.schema, tuple(parts))
    return path


def clear_leftovers(spark: SparkSession, name: str) -> None:
    """Remove version folders of loads that stopped before readers saw them, if this run made them; the
    others are named, so that they can be removed by hand."""
    left = [d for d in unfinished_versions(spark, name)
            if not remove_own(spark, f"{table_folder(spark, name)}/{os.path.basename(d)}")]
    if left:
        print(f"{name}: unfinished earlier loads, which no reader uses: {', '.join(left)}")


def unfinished_versions(spark: SparkSession, name: str) -> list[str]:
    """Version folders of a table left by a run that stopped before switching the table to
    them: uncommitted ones, and committed ones newer than the table's current folder."""
    base = table_folder(spark, name)
    current = table_location(spark, name).rstrip("/") if table_exists(spark, name) else None
    out = []
    fs, _ = _hadoop_fs(spark, base)
    cur_time = None
    if current:
        cfs, cpath = _hadoop_fs(spark, current)
        if cfs.exists(cpath):
            cur_time = cfs.getFileStatus(cpath).getModificationTime()
    for d in list_dirs(spark, base):
        if not os.path.basename(d).startswith("v-") or (current and d.rstrip("/").endswith(
                current.rsplit("/", 1)[-1])):
            continue
        committed = path_exists(spark, f"{d}/_LAKELOAD_COMMITTED")
        dfs, dpath = _hadoop_fs(spark, d)
        newer = cur_time is None or dfs.getFileStatus(dpath).getModificationTime() > cur_time
        if not committed or newer:
            out.append(d)
    return out
