"""Entity resolution: records that are probably one movie or one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeload.functions import text
from lakeload.operators import graph
from lakeload.plans import inputs
from lakeload.sinks import tables


def movie_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies connected, transitively, through a shared normalised imdb id or tmdb id; each
    with the smallest movie id of its component and the component's size."""
    links = inputs.table(spark, data_dir, "movie_links").select(
        "movie_id", text.imdb_norm("imdb_id").alias("imdb"), "tmdb_id")
    edges = graph.star_edges(links, "movie_id", "imdb").unionByName(
        graph.star_edges(links, "movie_id", "tmdb_id"))
    comps = graph.connected_components(links.select("movie_id"), edges, node="movie_id")
    return graph.with_sizes(comps, "movie_id", "component_id", "component_size")


MERGED_MOVIES, MERGED_TRANSACTIONS = "bronze.movie_catalogue", "bronze.transaction_by_movie"
_MERGED_FIELDS = ("title", "original_language", "genres", "release_date", "runtime_min")


def movie_catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies entered twice as one record each, written with their transactions.

    Each field comes from the group's most recently updated row that has it. Transactions of merged movies
    name the surviving one, the smallest id. Returns the merged movies with their number of transactions.
    """
    groups = movie_link_components(spark, data_dir).select(F.col("movie_id").alias("id"), "component_id")
    meta = inputs.table(spark, data_dir, "movie_meta").join(groups, "id", "left").withColumn(
        "group", F.struct(F.col("component_id").isNull(), F.coalesce("component_id", "id")))
    # Newest first, a missing change time last, then the smaller id.
    rank = F.struct(F.col("updated_at"), -F.col("id"))
    merged = meta.groupBy("group").agg(
        F.min("id").alias("movie_id"), F.sort_array(F.collect_list("id")).alias("merged_ids"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in _MERGED_FIELDS]).drop("group")
    tables.overwrite_table(merged, MERGED_MOVIES, replace_schema=True)
    movies = spark.table(MERGED_MOVIES)
    ids = movies.select(F.explode("merged_ids").alias("movie_id"), F.col("movie_id").alias("survivor"))
    txns = inputs.txn_bronze(spark, data_dir)
    renamed = txns.join(ids, "movie_id", "left").withColumn("movie_id", F.coalesce("survivor", "movie_id"))
    tables.overwrite_table(renamed.select(*txns.columns), MERGED_TRANSACTIONS, replace_schema=True)
    counts = spark.table(MERGED_TRANSACTIONS).groupBy("movie_id").agg(F.count(F.lit(1)).alias("txns"))
    return movies.join(counts, "movie_id", "left").select(
        "movie_id", "merged_ids", *_MERGED_FIELDS, F.coalesce("txns", F.lit(0)).alias("txns"))


@F.pandas_udf(StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation then lower case, Arrow-batched; null stays null."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def viewer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer accounts linked by a shared mailbox (trimmed, lower-cased, non-empty) or by equal
    display name (trimmed, NFC-normalised, case ignored) and country (trimmed, upper-cased);
    clusters are the transitive closure, named by their smallest viewer id."""
    v = inputs.table(spark, data_dir, "viewers").select(
        "viewer_id",
        text.email_norm("email").alias("mailbox"),
        nfc_casefold(F.trim("display_name")).alias("name"),
        text.trim_upper("country").alias("country"),
    )
    person = F.when(F.col("name").isNotNull() & F.col("country").isNotNull(),
                    F.struct("name", "country"))
    keyed = v.withColumn("person", person)
    edges = graph.star_edges(keyed, "viewer_id", "mailbox").unionByName(
        graph.star_edges(keyed, "viewer_id", "person"))
    comps = graph.connected_components(v.select("viewer_id"), edges, node="viewer_id")
    return graph.with_sizes(comps, "viewer_id", "cluster_id", "cluster_size")


def _components_sql(nodes: str, memberships: str) -> str:
    """Reference SQL (DuckDB): connected components of ``nodes(node)`` linked through shared
    keys of ``memberships(node, k)``, by a recursive walk over the links."""
    return f"""WITH RECURSIVE nodes AS ({nodes}), mem AS ({memberships}),
links AS (
  SELECT DISTINCT a.node AS src, b.node AS dst FROM mem a JOIN mem b ON a.k = b.k AND a.node <> b.node
), walk(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, l.dst FROM walk w JOIN links l ON w.reach = l.src
), comp AS (SELECT node, min(reach) AS component FROM walk GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


_IMDB_NORM_SQL = """CASE WHEN regexp_matches(
    CASE WHEN regexp_matches(lower(trim(imdb_id)), '^[0-9]{7,8}$') THEN 'tt' || lower(trim(imdb_id))
         ELSE lower(trim(imdb_id)) END, '^tt[0-9]{7,8}$')
  THEN CASE WHEN regexp_matches(lower(trim(imdb_id)), '^[0-9]{7,8}$') THEN 'tt' || lower(trim(imdb_id))
            ELSE lower(trim(imdb_id)) END END"""

MOVIE_LINK_COMPONENTS_SQL = _components_sql(
    "SELECT movie_id AS node FROM movie_links",
    f"SELECT movie_id AS node, 'i' || ({_IMDB_NORM_SQL}) AS k FROM movie_links "
    f"WHERE ({_IMDB_NORM_SQL}) IS NOT NULL "
    "UNION ALL SELECT movie_id, 't' || CAST(tmdb_id AS VARCHAR) FROM movie_links WHERE tmdb_id IS NOT NULL",
).replace("SELECT node, component, count(*)",
          "SELECT node AS movie_id, component AS component_id, count(*)").replace(
    "AS size FROM comp", "AS component_size FROM comp")

VIEWER_IDENTITY_CLUSTERS_SQL = _components_sql(
    "SELECT viewer_id AS node FROM viewers",
    "SELECT viewer_id AS node, 'e' || lower(trim(email)) AS k FROM viewers "
    "WHERE email IS NOT NULL AND lower(trim(email)) <> '' "
    "UNION ALL SELECT viewer_id, 'p' || lower(nfc_normalize(trim(display_name))) || chr(1) || upper(trim(country)) "
    "FROM viewers WHERE display_name IS NOT NULL AND country IS NOT NULL",
).replace("SELECT node, component, count(*)",
          "SELECT node AS viewer_id, component AS cluster_id, count(*)").replace(
    "AS size FROM comp", "AS cluster_size FROM comp")

_MERGED_FIELDS_SQL = ", ".join(
    f"first({c} ORDER BY updated_at DESC NULLS LAST, id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _MERGED_FIELDS)
MOVIE_CATALOGUE_MERGE_SQL = f"""WITH comps AS (SELECT * FROM ({MOVIE_LINK_COMPONENTS_SQL}) AS c(movie_id, component_id, n)),
merged AS (
  SELECT min(id) AS movie_id, list(id ORDER BY id) AS merged_ids, {_MERGED_FIELDS_SQL}
  FROM movie_meta LEFT JOIN comps ON id = comps.movie_id
  GROUP BY component_id, CASE WHEN component_id IS NULL THEN id END
), counts AS (
  SELECT ids.movie_id, count(*) AS txns
  FROM (SELECT movie_id, unnest(merged_ids) AS old_id FROM merged) ids JOIN txn_bronze t ON t.movie_id = ids.old_id
  GROUP BY ids.movie_id
)
SELECT merged.*, coalesce(txns, 0) AS txns FROM merged LEFT JOIN counts USING (movie_id)"""
