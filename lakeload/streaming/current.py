"""Keeping a collection's current state, and revenue totals over it, up to date with its change stream.

A batch of events appends one small record per document it touches; nothing that is stored is read or
written again. Readers use a view that merges the records (see :mod:`lakeload.streaming.changes`), and
:func:`compact_records` merges them for good from time to time. Since records can be merged any number of
times, a batch that runs again after a stop does no harm.

Revenue totals are kept as changes too: a batch takes back what its documents counted before it and adds
what they count now. These changes belong to their batch and replace those of an attempt that stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import text, timeparts
from lakeload.sinks import tables
from lakeload.streaming import changes

# The layer of records that holds the documents as they were before the stream.
START = -1


@dataclass
class CurrentTables:
    """``records`` is partitioned by the batch that wrote them, and ``state`` is the view over them.
    With ``revenue``, a view of that name sums the table ``<revenue>_changes``. They belong to one
    checkpoint, since they know batches by number."""

    records: str = "bronze.transaction_records"
    state: str = "bronze.transaction_current"
    revenue: str | None = None

    @property
    def revenue_changes(self) -> str:
        return f"{self.revenue}_changes"


def revenue_parts(records: DataFrame) -> DataFrame:
    """Records with only those fields of the documents that totals depend on."""
    doc = F.struct(*[F.col(f"anchor.doc.{c}").alias(c) for c in ("Date", "amount", "currency", "status")])
    anchor = F.when(F.col("anchor").isNotNull(), F.struct("anchor.seq", "anchor.deletes", doc.alias("doc")))
    return records.select("doc_id", anchor.alias("anchor"), "status", "updated")


def counted(records: DataFrame) -> DataFrame:
    """``(day, currency, amount)`` of every present document that is completed and has all three."""
    now = changes.merge_records(records)
    status = F.when(F.col("status.seq") > F.col("anchor.seq"), F.col("status.value")).otherwise(
        F.col("anchor.doc.status"))
    return now.where(~F.col("anchor.deletes") & (status == "completed")).select(
        timeparts.utc_date(F.col("anchor.doc.Date")).alias("day"),
        text.trim_upper(F.col("anchor.doc.currency")).alias("currency"),
        F.col("anchor.doc.amount").alias("amount")).dropna()


def revenue_changes(before: DataFrame, new: DataFrame) -> DataFrame:
    """How totals per day and currency change when records are added to those of the same documents. Both
    come from :func:`revenue_parts`."""
    gone = counted(before).select("day", "currency", F.lit(-1).alias("txns"), (-F.col("amount")).alias("amount"))
    come = counted(before.unionByName(new)).select("day", "currency", F.lit(1).alias("txns"), "amount")
    return gone.union(come).groupBy("day", "currency").agg(
        F.sum("txns").alias("txns"), F.sum("amount").cast("decimal(22,2)").alias("amount_total")).where(
        "txns <> 0 OR amount_total <> 0")


def _init(spark: SparkSession, start: DataFrame, t: CurrentTables) -> None:
    if not tables.table_exists(spark, t.records):
        rows = changes.start_records(start).withColumn("batch", F.lit(START).cast("long"))
        tables.overwrite_table(rows, t.records, ("batch",), clustered=False)
    if not tables.table_exists(spark, t.state):
        spark.sql(f"CREATE VIEW {tables.quote(t.state)} AS {changes.state_sql(tables.quote(t.records))}")
    if t.revenue and not tables.table_exists(spark, t.revenue_changes):
        records = revenue_parts(spark.table(t.records).where(F.col("batch") == START))
        first = revenue_changes(records.limit(0), records).withColumn("batch", F.lit(START).cast("long"))
        tables.overwrite_table(first, t.revenue_changes, ("batch",))
    if t.revenue and not tables.table_exists(spark, t.revenue):
        spark.sql(f"""CREATE VIEW {tables.quote(t.revenue)} AS
            SELECT day, currency, sum(txns) AS txns, CAST(sum(amount_total) AS DECIMAL(22,2)) AS amount_total
            FROM {tables.quote(t.revenue_changes)} GROUP BY day, currency HAVING sum(txns) > 0""")


def apply_batch(batch: DataFrame, batch_id: int, t: CurrentTables,
                hook: Callable[[int, str], None] | None = None) -> None:
    """Add one micro-batch of change events; safe to run again for the same batch."""
    spark = batch.sparkSession
    hook = hook or (lambda *_: None)
    with tables.staged(changes.event_records(batch.select(*changes.EVENT_COLUMNS)), "records") as new:
        if t.revenue:
            tables.finish_switch(spark, t.revenue_changes)
            # Records of this batch may be there already, if an attempt stopped after adding them.
            spark.catalog.refreshTable(t.records)
            stored = revenue_parts(spark.table(t.records).where(F.col("batch") < batch_id))
            before = stored.join(new.select("doc_id"), "doc_id", "left_semi")
            change = revenue_changes(before, revenue_parts(new)).withColumn("batch", F.lit(batch_id).cast("long"))
            tables.replace_partitions(spark, t.revenue_changes, change, [{"batch": batch_id}], ["batch"])
        hook(batch_id, "counted")
        tables.append_partitions(spark, t.records, new.withColumn("batch", F.lit(batch_id).cast("long")))
    hook(batch_id, "applied")


def compact_records(spark: SparkSession, t: CurrentTables) -> None:
    """Merge all records but those of the last batch, which may still run again, into one per document."""
    spark.catalog.refreshTable(t.records)
    stored = spark.table(t.records)
    last = stored.agg(F.max("batch")).first()[0]
    if last is None or last == START:
        return
    older = changes.merge_records(stored.where(F.col("batch") < last)).withColumn(
        "batch", F.lit(last - 1).cast("long"))
    tables.overwrite_table(older.unionByName(stored.where(F.col("batch") == last)), t.records, ("batch",))


def run_current(spark: SparkSession, start: DataFrame, landing: str, checkpoint: str,
                t: CurrentTables | None = None, max_files_per_trigger: int | None = None,
                hook: Callable[[int, str], None] | None = None) -> DataFrame:
    """Add everything that has landed to the state, then stop; returns the state.

    ``start`` holds the unwrapped documents, one per ``_id``, as they were before the stream; it is read
    on the first run only. The checkpoint remembers which files are done, so a stopped job goes on there.
    """
    t = t or CurrentTables()
    _init(spark, start, t)
    stream = changes.read_change_stream(spark, landing, max_files_per_trigger)
    (stream.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, t, hook))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    # The batches wrote through their own session.
    for name in (t.records, t.revenue_changes if t.revenue else t.records):
        spark.catalog.refreshTable(name)
    return spark.table(t.state)
