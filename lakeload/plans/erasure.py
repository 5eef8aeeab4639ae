"""Erasing viewers from the raw layer on a privacy request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans import loads
from lakeload.sinks import tables
from lakeload.sources import documents

VIEWERS, TRANSACTIONS, EVENTS = "bronze.viewers", loads.BRONZE_TXN, "bronze.transaction_events"


def viewers_documents(spark: SparkSession, ids: DataFrame) -> DataFrame:
    """``_id`` of every document that belongs, or at some time belonged, to one of the viewers in ``ids``
    (column ``viewer_id``): by the transaction table or by the whole document in a change event."""
    now = spark.table(TRANSACTIONS).join(ids, "viewer_id", "left_semi").select("_id")
    events = spark.table(EVENTS).where("full_doc IS NOT NULL")
    # The event names the document; what the text says about the viewer is read as in every load.
    texts = events.select(F.col("doc_id").alias("_event_doc"), "full_doc")
    then = documents.unwrap(texts, "full_doc", keep=("_event_doc",)).join(ids, "viewer_id", "left_semi").select(
        F.col("_event_doc").alias("_id"))
    return now.union(then).where("_id IS NOT NULL").distinct()


def erase_viewers(spark: SparkSession, viewer_ids: list[int]) -> DataFrame:
    """Remove the accounts of the given viewers, all rows of their documents, and all change events of
    these. Per table: ``table_name``, ``rows_before``, ``rows_removed``, ``rows_after``.

    A transaction without an ``_id`` goes if it names one of the viewers. Partitions and tables without such
    rows are not written again. Earlier versions of the tables go too; folders that another run wrote are
    printed, since they have to be removed by hand. A second run removes nothing more.
    """
    for name in (VIEWERS, TRANSACTIONS, EVENTS):
        tables.finish_switch(spark, name)
    # A request names its viewers in the call, so they are few enough for every task.
    ids = F.broadcast(spark.createDataFrame([(int(i),) for i in viewer_ids], "viewer_id bigint").distinct())
    counts = {}
    with tables.staged(viewers_documents(spark, ids), "erasure") as gone:
        counts[VIEWERS] = loads.remove_rows(spark, VIEWERS, ids, "viewer_id")
        counts[EVENTS] = loads.remove_rows(spark, EVENTS, gone.withColumnRenamed("_id", "doc_id"), "doc_id")
        before, _ = loads.remove_rows(spark, TRANSACTIONS, gone, "_id")
        # What is left of the viewers has no _id. This comes last: the documents are found by their viewers.
        _, after = loads.remove_rows(spark, TRANSACTIONS, ids, "viewer_id")
        counts[TRANSACTIONS] = before, after
    for name in counts:
        left = tables.clean_versions(spark, name, keep=1)
        if left:
            print(f"{name}: remove these folders of earlier runs, they may hold erased rows: {', '.join(left)}")
    return spark.createDataFrame(
        [(name, before, before - after, after) for name, (before, after) in counts.items()],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
