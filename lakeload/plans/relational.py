"""Relational loads: copies of the shop's relational tables in the raw layer.

The relational source is a :class:`~lakeload.sources.relational.RelationalSource`: a JDBC table
in production, or a folder of Parquet exports of the same tables. Every function here takes
the folder of exports; :func:`source` builds the JDBC variant from a URL and options instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import columns, cursor, merge
from lakeload.operators.common import attach_totals
from lakeload.plans import loads
from lakeload.sinks import tables
from lakeload.sources.relational import KeyRanges, RelationalSource, even_ranges


def source(table: str, data_dir: str | None = None, url: str | None = None,
           **options: str) -> RelationalSource:
    """A relational table: over JDBC when ``url`` is given (credentials as ``options``),
    else from the Parquet export in ``data_dir``."""
    return RelationalSource(table=table, url=url, options=dict(options), export_dir=data_dir)


def raw_path(spark: SparkSession, table: str) -> str:
    """Path of a relational table's raw-layer copy: ``<lake root>/bronze/<table>``."""
    return f"{tables.lake_root(spark)}/bronze/{table}"


def relational_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all of ``movie_links`` to ``bronze/movie_links``, replacing it; nothing cleaned."""
    return loads.relational_full_load(spark, source("movie_links", data_dir),
                                      raw_path(spark, "movie_links"))


def relational_full_load_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``movie_meta`` to ``bronze/movie_meta`` with one partition per raw
    ``original_language`` value (case kept, nulls in one partition), replacing every earlier
    partition."""
    return loads.relational_full_load(spark, source("movie_meta", data_dir),
                                      raw_path(spark, "movie_meta"),
                                      partition_by=("original_language",))


def relational_full_load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``viewers`` without ``email`` to catalog table ``bronze.viewers`` as four files."""
    return loads.relational_full_load_table(spark, source("viewers", data_dir), "bronze.viewers",
                                            drop=("email",), files=4)


def relational_range_read(spark: SparkSession, data_dir: str, n: int = 4,
                          lower: int | None = None, upper: int | None = None) -> DataFrame:
    """``movie_meta`` read as ``n`` parallel ranges of ``id``; every row arrives once.

    Without bounds, the key's minimum and maximum (a one-row aggregate) place the cuts.
    """
    src = source("movie_meta", data_dir)
    if lower is None or upper is None:
        row = src.read(spark).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        lower = row["lo"] if lower is None else lower
        upper = row["hi"] if upper is None else upper
    if lower is None or upper is None:
        return src.read(spark)
    return src.read(spark, KeyRanges("id", int(lower), int(upper), n))


def relational_full_load_ranges(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Copy all of ``movie_links`` to ``bronze/movie_links``, read in ``n`` ranges of ``movie_id`` with about
    equally many rows each, and report them."""
    return load_in_ranges(spark, source("movie_links", data_dir), raw_path(spark, "movie_links"), "movie_id", n)


def load_in_ranges(spark: SparkSession, src: RelationalSource, path: str, key: str, n: int) -> DataFrame:
    """Replace the path table at ``path`` with the whole source, read side by side in ``n`` even ranges of
    its integer ``key``.

    One row per range: ``range_no`` from 1 in key order, ``first_id``, ``last_id``, ``range_rows``, and
    ``table_rows``, the row count of the table read back. A range without rows has no ids.
    """
    ranges = even_ranges(spark, src, key, n)
    loaded = loads.relational_full_load(spark, src, path, ranges=ranges)
    held = src.read(spark).groupBy(ranges.number(F.col(key)).alias("range_no")).agg(
        F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count(F.lit(1)).alias("range_rows"))
    numbers = spark.range(1, n + 1).select(F.col("id").cast("int").alias("range_no"))
    report = numbers.join(held, "range_no", "left").select(
        "range_no", "first_id", "last_id", F.coalesce("range_rows", F.lit(0)).alias("range_rows"))
    return attach_totals(report, loaded.agg(F.count(F.lit(1)).alias("table_rows")))


DROP_LIST = ("GENRES", "Budget", "no_such_column", "status.x")


def drop_columns(spark: SparkSession, data_dir: str, names: tuple[str, ...] = DROP_LIST
                 ) -> DataFrame:
    """``movie_meta`` without the named top-level columns (case ignored; unknown or nested
    names do nothing)."""
    return columns.drop_columns(source("movie_meta", data_dir).read(spark), names)


def _meta_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = source("movie_meta", data_dir).read(spark)
    tables.overwrite_table(df, name, replace_schema=True)
    return df


def schema_guarded_reload(spark: SparkSession, data_dir: str, name: str = "bronze.movie_meta"
                          ) -> DataFrame:
    """A reload without ``budget`` and without permission to replace the schema is refused,
    naming the missing column; the table keeps all its rows and columns."""
    full = _meta_table(spark, data_dir, name)
    try:
        tables.overwrite_table(full.drop("budget"), name)
    except tables.SchemaMismatchError as err:
        print(f"reload refused: {err}")
    return spark.table(name).select(*full.columns)


def schema_replacing_reload(spark: SparkSession, data_dir: str, name: str = "bronze.movie_meta"
                            ) -> DataFrame:
    """A reload without ``budget`` with permission to replace the schema: the column is gone."""
    full = _meta_table(spark, data_dir, name)
    smaller = full.drop("budget")
    tables.overwrite_table(smaller, name, replace_schema=True)
    return spark.table(name).select(*smaller.columns)


def overwrite_partitioned_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of ``movie_meta`` partitioned by ``original_language``, then reload only the
    rows with ``adult`` false: partitions the second load lacks disappear entirely."""
    src = source("movie_meta", data_dir)
    path = f"{raw_path(spark, 'movie_meta')}_reload"
    first = src.read(spark)
    tables.overwrite_path(first, path, ("original_language",))
    second = first.where(F.col("adult") == F.lit(False))
    tables.overwrite_path(second, path, ("original_language",))
    return tables.read_path(spark, path, first.schema).select(*first.columns)


def relational_upsert(spark: SparkSession, src: RelationalSource, name: str, key: str,
                      cursor_column: str, partition_by: tuple[str, ...] = (),
                      ranges: KeyRanges | None = None, files: int | None = None,
                      show: bool = True) -> DataFrame:
    """Merge source rows changed strictly after the target's newest ``cursor_column``.

    The mark is collected from the target and handed to the source as a typed literal, so a
    JDBC source filters in its own ``WHERE`` clause and only changed rows travel. With
    ``partition_by`` only the partitions the change touches are rewritten. ``ranges`` reads the
    source in parallel, and ``files`` bounds the files written, per partition if there are any.
    """
    target = spark.table(name)
    mark = cursor.high_water_mark(target, cursor_column)
    if mark.is_null:
        changed = src.read(spark, ranges)
    else:
        changed = src.read_where(spark, F.col(cursor_column) > mark.literal(), ranges)
    changed = merge.conform(changed, target.columns, target.schema)
    if partition_by:
        out, _ = loads.upsert_partitions(spark, name, changed, key, None, order=cursor_column,
                                         max_files_per_partition=files, show=show)
    else:
        out, _ = loads.upsert_table(spark, name, changed, key, None, order=cursor_column,
                                    files=files, show=show)
    return out


# Reference SQL (DuckDB) for the loads above, over the source tables registered as views.
MOVIE_LINKS_SQL = "SELECT * FROM movie_links"
MOVIE_META_SQL = "SELECT * FROM movie_meta"
MOVIE_META_WITHOUT_BUDGET_SQL = "SELECT * EXCLUDE (budget) FROM movie_meta"
MOVIE_META_NOT_ADULT_SQL = "SELECT * FROM movie_meta WHERE adult = false"
MOVIE_META_DROPPED_SQL = "SELECT * EXCLUDE (genres, budget) FROM movie_meta"
VIEWERS_WITHOUT_EMAIL_SQL = "SELECT * EXCLUDE (email) FROM viewers"
VIEWERS_CHANGE_CAPTURE_SQL = """WITH target AS (
  SELECT viewer_id, email, display_name, country, 'unknown' AS plan, created_at, updated_at,
         marketing_opt_in
  FROM viewers WHERE updated_at < TIMESTAMP '2024-01-01 00:00:00'
), changed AS (
  SELECT * FROM viewers WHERE updated_at > (SELECT max(updated_at) FROM target)
)
SELECT * FROM changed
UNION ALL
SELECT * FROM target WHERE viewer_id NOT IN (SELECT viewer_id FROM changed)"""
