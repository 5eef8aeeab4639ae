"""Jobs that run each text operator over the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    knn_join,
    license_scan,
    packing,
    passage_dedup,
    piece_codec,
    pseudonyms,
    quality_rules,
    ranked_search,
    shard_tree,
    simhash_dedup,
    suffix_dedup,
    toxicity,
)
from lakeload.session import read_parquet_table

PSEUDONYM_KEY = "lakeload.pseudonym.key"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by the checksum of their id: no model learns from them."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out quarter."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_parquet_table(spark, data_dir, "labels").select("doc_id", "toxic")
    known = docs.join(labels.where(~held_out(F.col("doc_id"))), "doc_id")
    scored = toxicity.score(docs, toxicity.train(known))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep decision for every document."""
    return quality_rules.repetition_coverage(read_parquet_table(spark, data_dir, "documents"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms.

    The key comes from the setting ``lakeload.pseudonym.key``; without it a fixed one is used, which
    protects nothing and only serves trial runs.
    """
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, spark.conf.get(PSEUDONYM_KEY, "trial"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicates(read_parquet_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, a tenth of the merges skipped, checked to decode losslessly."""
    return piece_codec.encode_documents(read_parquet_table(spark, data_dir, "documents"),
                                        tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices carried by each document."""
    return license_scan.scan_licenses(read_parquet_table(spark, data_dir, "documents"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because the passage stands earlier in the corpus, and a
    digest of the words that stay, joined by single spaces."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = passage_dedup.remove_repeated_passages(docs)
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies after packing the corpus into 1,024-token windows."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=False)


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because the same 100 bytes stand earlier in the corpus, and a
    digest of the bytes that stay."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = suffix_dedup.remove_repeated_strings(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth embedding among all others, by inner product of the
    components in 64ths, rounded down."""
    rows = read_parquet_table(spark, data_dir, "embeddings")
    x = F.col("embedding").cast("array<double>")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * 64).cast("long"))
    return knn_join.top_k(rows.where(finite).select("vec_id", whole.alias("vector")), every=20, k=20)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and the slot in it of every document, by its id, and where it goes with one more shard."""
    tree = shard_tree.even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    rows = shard_tree.deal(read_parquet_table(spark, data_dir, "documents"), tree).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard",
        shard_tree.shard_of(F.col("doc_id"), shard_tree.with_new_shard(tree)).alias("grown_shard"))
    return shard_tree.with_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into the corpus."""
    return ranked_search.search(read_parquet_table(spark, data_dir, "documents"),
                                read_parquet_table(spark, data_dir, "benchmark"))


# Reference SQL (DuckDB) over the tables ``documents`` and ``benchmark``: every document is scored for
# every item.
BENCHMARK_MATCHES_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, term, count(*) AS tf FROM (
    SELECT doc_id, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents)
  GROUP BY ALL
), item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM doc_terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM doc_terms, corpus GROUP BY term, docs
), scores AS (
  SELECT item_id, doc_id, CAST(sum(w * (1000000000 * tf
    // (1000 * tf + 8 * (25 + 75 * n * docs // corpus.terms)))) AS BIGINT) AS score
  FROM item_terms JOIN doc_terms USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
  GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
