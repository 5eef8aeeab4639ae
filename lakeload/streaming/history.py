"""Keeping the change history of a collection, and the status intervals that follow from it.

The history holds every event and is partitioned by a hash bucket of the document, so a batch only
reads the buckets it touches. Events that come late find their place among the earlier ones there: the
intervals of the documents a batch touches are worked out anew from their whole history. They are stored
as the batch's own layer, and readers use a view that takes each document from its latest layer. So a
batch writes only intervals of documents that it touches.

A batch adds small files to its buckets. :func:`compact_history` writes each bucket again as few files, and
joins the layers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sinks import tables
from lakeload.streaming import changes


# The layer of intervals that holds the documents as they were before the stream.
START = -1
INTERVAL_COLUMNS = "_id, status, valid_from, valid_to, is_current"


@dataclass
class HistoryTables:
    """Catalog tables of the job, partitioned by ``bucket``. If ``intervals`` is named, the ``snapshot`` of
    the documents before the stream is kept too, and ``intervals`` is a view over the table
    ``<intervals>_layers``. That one belongs to one checkpoint, since it knows batches by number."""

    history: str = "bronze.transaction_change_history"
    snapshot: str = "bronze.transaction_snapshot"
    intervals: str | None = None
    buckets: int | None = None

    @property
    def layers(self) -> str:
        return f"{self.intervals}_layers"

    def bucket_count(self, documents: int) -> int:
        """Buckets of about a million documents each (at most 4096), unless set."""
        return self.buckets or max(1, min(4096, -(-documents // 1_000_000)))


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    bucket: Column = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    return df.withColumn("bucket", bucket)


def _init(spark: SparkSession, start: DataFrame | None, t: HistoryTables) -> None:
    """Create the missing tables. The bucket count is noted beside the history, so that later runs put
    documents into the same buckets."""
    note = f"{tables.table_folder(spark, t.history)}/_LAKELOAD_BUCKETS"
    empty = spark.createDataFrame([], changes.CHANGE_SCHEMA)
    if tables.table_exists(spark, t.history):
        t.buckets = tables.read_marker(spark, note)["buckets"]
    else:
        t.buckets = t.bucket_count(start.count() if start is not None and not t.buckets else 0)
        tables.write_marker(spark, note, {"buckets": t.buckets})
        tables.overwrite_table(_bucketed(empty, "doc_id", t.buckets), t.history, ("bucket",), replace_schema=True)
    if not t.intervals:
        return
    if not tables.table_exists(spark, t.snapshot):
        tables.overwrite_table(_bucketed(start.select(*changes.DOC_COLUMNS), "_id", t.buckets), t.snapshot,
                               ("bucket",), replace_schema=True)
    if not tables.table_exists(spark, t.layers):
        first = changes.start_intervals(spark.table(t.snapshot))
        tables.overwrite_table(_layer(first, START), t.layers, ("batch",), clustered=False)
    spark.sql(f"CREATE OR REPLACE VIEW {tables.quote(t.intervals)} AS {latest_sql(tables.quote(t.layers))}")


def _layer(intervals: DataFrame, batch_id: int) -> DataFrame:
    return intervals.withColumn("batch", F.lit(batch_id).cast("long"))


def latest_sql(layers: str) -> str:
    """SQL for the intervals of each document in its latest layer. Every layer that has a document has all
    its intervals, and a document that once had intervals never loses all of them."""
    return (f"SELECT {INTERVAL_COLUMNS} FROM (SELECT *, max(batch) OVER (PARTITION BY _id) AS latest "
            f"FROM {layers}) WHERE batch = latest")


def store_batch(batch: DataFrame, batch_id: int, t: HistoryTables,
                hook: Callable[[int, str], None] | None = None) -> None:
    """Store one micro-batch of change events; safe to run again for the same batch."""
    spark = batch.sparkSession
    hook = hook or (lambda *_: None)
    first = changes.first_deliveries(batch.select(*changes.EVENT_COLUMNS))
    # A compaction may have moved the table since this session last read it.
    spark.catalog.refreshTable(t.history)
    with tables.staged(_bucketed(first, "doc_id", t.buckets), "events") as fresh:
        touched = fresh.groupBy("bucket").agg(F.min("cluster_time").alias("low"), F.max("cluster_time").alias("high")).collect()
        if not touched:
            return
        in_buckets = F.col("bucket").isin([r["bucket"] for r in touched])
        # A repeated delivery has the same commit time, so files of other times are skipped.
        near = F.col("cluster_time").between(min(r["low"] for r in touched), max(r["high"] for r in touched))
        stored = spark.table(t.history).where(in_buckets & near).groupBy("event_id").agg(
            F.min("arrived_at").alias("seen"))
        # A delivery that arrived before the stored one is stored too; readers take the first.
        new = fresh.join(stored, "event_id", "left").where("seen IS NULL OR arrived_at < seen").drop("seen")
        tables.append_partitions(spark, t.history, new)
        hook(batch_id, "logged")
        if t.intervals:
            _add_layer(spark, t, fresh.select("doc_id").distinct(), in_buckets, batch_id)
    hook(batch_id, "applied")


def _add_layer(spark: SparkSession, t: HistoryTables, docs: DataFrame, in_buckets: Column, batch_id: int) -> None:
    """Store the intervals of ``docs`` as this batch's layer, in place of one of an attempt that stopped."""
    tables.finish_switch(spark, t.layers)
    spark.catalog.refreshTable(t.layers)
    events = changes.first_deliveries(
        spark.table(t.history).where(in_buckets).drop("bucket").join(docs, "doc_id", "left_semi"))
    known = spark.table(t.snapshot).where(in_buckets).select("_id", "status", "updated_at")
    with tables.staged(known.join(docs, known["_id"] == docs["doc_id"], "left_semi"), "start") as start:
        rows = _layer(changes.status_history(start, events), batch_id)
        tables.replace_partitions(spark, t.layers, rows, [{"batch": batch_id}], ["batch"])


def event_history(spark: SparkSession, t: HistoryTables) -> DataFrame:
    """Every event once, as in its first delivery."""
    spark.catalog.refreshTable(t.history)
    return changes.first_deliveries(spark.table(t.history).drop("bucket"))


def compact_history(spark: SparkSession, t: HistoryTables) -> None:
    """Write each bucket again as one file, or several of at least 128 MB. No event is lost: the new files
    replace the old ones in one step when they are complete, and the stream goes on from there."""
    rows = _bucketed(event_history(spark, t), "doc_id", t.buckets)
    tables.compact_table(spark, t.history, rows=rows)
    if t.intervals:
        _join_layers(spark, t)


def _join_layers(spark: SparkSession, t: HistoryTables) -> None:
    """Make one layer of all but that of the last batch, which may still run again."""
    tables.finish_switch(spark, t.layers)
    spark.catalog.refreshTable(t.layers)
    stored = spark.table(t.layers)
    last = stored.agg(F.max("batch")).first()[0]
    if last is None or last == START:
        return
    older = spark.sql(latest_sql("{layers}"), layers=stored.where(F.col("batch") < last))
    tables.overwrite_table(_layer(older, last - 1).unionByName(stored.where(F.col("batch") == last)), t.layers,
                           ("batch",))


def run_history(spark: SparkSession, landing: str, checkpoint: str, t: HistoryTables | None = None,
                start: DataFrame | None = None, max_files_per_trigger: int | None = None,
                hook: Callable[[int, str], None] | None = None) -> DataFrame:
    """Store everything that has landed, then stop; returns the history.

    ``start``, the unwrapped documents before the stream, is needed for status intervals.
    """
    t = t or HistoryTables()
    _init(spark, start, t)
    stream = changes.read_change_stream(spark, landing, max_files_per_trigger)
    (stream.writeStream.foreachBatch(lambda b, i: store_batch(b, i, t, hook))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    if t.intervals:
        spark.catalog.refreshTable(t.layers)
    return event_history(spark, t)
