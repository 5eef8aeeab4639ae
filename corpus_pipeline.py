"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame that is written before
the next one reads it, so a lost executor or a stopped run costs one stage at most.

Rows may lack an id or share one. An empty table passes through all stages and gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import packing, passage_dedup, pseudonyms, quality_rules, simhash_dedup
from lakeload.llm.queries import PSEUDONYM_KEY, tokenizer_file
from lakeload.session import read_parquet_table, run_dir


def _as_documents(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the character count of the new text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*like.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or full of symbols; null and empty texts are too short."""
    return quality_rules.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, one with the smallest id.

    Ids can be missing or shared, so rows are told apart by a number of their own. It is written with
    them, since it could differ each time it is computed. Documents without words form one group.
    """
    path = f"{run_dir(spark, 'corpus')}/numbered"
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id").hint("merge"), "row").groupBy("component_id").agg(
        F.min(place).alias("first")).select("first.row")
    return rows.join(first.hint("merge"), "row", "left_semi").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of twenty or more words that stand earlier in the corpus; all rows stay."""
    return _as_documents(passage_dedup.remove_repeated_passages(docs), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format; all rows stay."""
    return _as_documents(pseudonyms.with_pseudonyms(docs, spark.conf.get(PSEUDONYM_KEY, "trial")), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into windows of 1,024 tokens with an even mixture of sources. A null text counts
    as empty and leaves its closing token."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
