"""The source tables of the streaming-video shop and the datasets every job derives from them.

Each function takes the folder holding the Parquet tables (``<folder>/<name>.parquet``): the
relational tables' exports, the document collection's export, the raw-layer transaction table
and the collection's change stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import extjson, text, timeparts
from lakeload.operators import dedup
from lakeload.session import read_parquet_table
from lakeload.sources import documents


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, name)


def txn_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection export: one document text per row, column ``doc``."""
    return table(spark, data_dir, "txn_docs")


def unwrapped(spark: SparkSession, data_dir: str, keep_doc: bool = False) -> DataFrame:
    """Typed rows of every export document that is a JSON object, repeats kept."""
    return documents.unwrap(txn_docs(spark, data_dir), keep_doc=keep_doc)


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per ``_id``: greatest ``updated_at``, ties to the smallest raw text;
    ``copies`` counts the export rows of the ``_id``."""
    rows = unwrapped(spark, data_dir, keep_doc=True)
    out = dedup.latest_version(rows, key="_id", order="updated_at", tie="doc")
    return out.select(*extjson.UNWRAPPED_COLUMNS, "copies")


def with_calendar(df: DataFrame, column: str = "Date") -> DataFrame:
    """Add integer ``year`` and ``month`` of an instant column, in UTC."""
    return df.withColumns({
        "year": timeparts.utc_year(column),
        "month": timeparts.utc_month(column),
    })


def bronze_shape(df: DataFrame) -> DataFrame:
    """Unwrapped rows shaped like the raw-layer table: calendar from ``Date`` first, then
    ``note``, ``device_type`` and ``tags`` dropped, columns in the table's order."""
    return with_calendar(df).select(*extjson.BRONZE_COLUMNS)


def txn_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "txn_bronze")


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest versions with ``currency`` trimmed and upper-cased, the form reports group by."""
    return latest_versions(spark, data_dir).withColumn("currency", text.trim_upper("currency"))


def completed_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current completed transactions with an amount and a currency."""
    return current_transactions(spark, data_dir).where(
        (F.col("status") == "completed") & F.col("amount").isNotNull()
        & F.col("currency").isNotNull()
    )
