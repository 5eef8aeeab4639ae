"""What change events do to the documents of a collection.

An event fixes a whole document, removes it, or sets some of its fields. Per document, the result only
depends on the last event of each sort in commit order. So events become *records* that keep just these,
and records merge in any order and any number of times: a late event, a repeated delivery or a batch that
runs again gives the same state. Merging is an aggregation that Spark starts inside every task.

The jobs that keep tables current with a stream are in :mod:`lakeload.streaming.current` and
:mod:`lakeload.streaming.history`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeload.functions import extjson
from lakeload.sources import documents

CHANGE_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("operation", StringType()),
    StructField("doc_id", StringType()),
    StructField("cluster_time", TimestampType()),
    StructField("tick", IntegerType()),
    StructField("arrived_at", TimestampType()),
    StructField("full_doc", StringType()),
    StructField("updated_fields", StringType()),
])
EVENT_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]
DOC_COLUMNS = extjson.UNWRAPPED_COLUMNS
ANCHOR_OPS = ("insert", "replace")


def read_change_stream(spark: SparkSession, landing: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of change events landing as Parquet files under ``landing``."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def bucket_of(key: Column | str, buckets: int) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery (smallest ``arrived_at``).

    Repeated deliveries differ only in ``arrived_at``; ``min_by`` is an aggregate with a
    map-side partial step, so redelivery storms are reduced before the shuffle.
    """
    others = [c for c in events.columns if c not in ("event_id",)]
    agg = events.groupBy("event_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col("arrived_at")).alias("e"))
    return agg.select("event_id", *[F.col(f"e.{c}").alias(c) for c in others])


def commit_order(prefix: str = "") -> Column:
    """The order events were committed in: ``(cluster_time, tick, event_id)``."""
    return F.struct(F.col(f"{prefix}cluster_time").alias("t"), F.col(f"{prefix}tick").alias("k"),
                    F.col(f"{prefix}event_id").alias("e"))


def event_facts(events: DataFrame) -> DataFrame:
    """Events with what they do to a document.

    ``anchor``: the event fixes the whole document (insert, replace, or an update carrying a
    full document that is a JSON object); ``deletes``: it removes the document; otherwise it is
    a partial update carrying ``status`` / ``updated_at`` in ``updated_fields``.
    """
    documents.accept_repeated_fields(events.sparkSession)
    parsed = events.select(
        *EVENT_COLUMNS,
        F.inline(F.array(F.struct(
            extjson.parse_raw(F.col("full_doc")).alias("_r"),
            extjson.parse_document(F.col("updated_fields")).alias("_u"),
        ))),
    )
    has_full = extjson.raw_is_object(F.col("_r"))
    doc = F.struct(*extjson.unwrap_raw_columns(F.col("_r")))
    is_delete = F.col("operation") == "delete"
    anchor = is_delete | (F.col("operation").isin(*ANCHOR_OPS) & has_full) | (
        (F.col("operation") == "update") & has_full)
    partial = (F.col("operation") == "update") & ~has_full
    return parsed.select(
        *EVENT_COLUMNS,
        commit_order().alias("seq"),
        anchor.alias("anchor"),
        is_delete.alias("deletes"),
        partial.alias("partial"),
        F.when(has_full & ~is_delete, doc).alias("doc"),
        *extjson.status_update_columns(F.col("_u")),
    )


_SEQ = "struct<t:timestamp,k:int,e:string>"
_STATUS, _UPDATED = f"struct<seq:{_SEQ},value:string>", f"struct<seq:{_SEQ},value:timestamp>"


def start_records(start: DataFrame, key: str = "_id") -> DataFrame:
    """Records of unwrapped documents, one per ``key``, that were there before any event."""
    whole = F.struct(F.lit(None).cast(_SEQ).alias("seq"), F.lit(False).alias("deletes"),
                     F.struct(*DOC_COLUMNS).alias("doc"))
    # A place in commit order before all others: its parts are null, but it is not.
    first = F.struct(F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("int").alias("k"),
                     F.lit(None).cast("string").alias("e"))
    return start.select(F.col(key).alias("doc_id"), whole.withField("seq", first).alias("anchor"),
                        F.lit(None).cast(_STATUS).alias("status"), F.lit(None).cast(_UPDATED).alias("updated"))


def event_records(events: DataFrame) -> DataFrame:
    """One record per document of ``events``: the last event that fixes or removes it whole (``anchor``),
    and the last partial updates of its ``status`` and change time (``updated``)."""
    ev = event_facts(events)
    return merge_records(ev.select(
        "doc_id", F.when(F.col("anchor"), F.struct("seq", "deletes", "doc")).alias("anchor"),
        F.when(F.col("partial") & F.col("has_status"), F.struct(
            "seq", F.col("upd_status").alias("value"))).alias("status"),
        F.when(F.col("partial") & F.col("has_updated_at"), F.struct(
            "seq", F.col("upd_updated_at").alias("value"))).alias("updated")))


def merge_records(records: DataFrame) -> DataFrame:
    """One record per document: the latest of each part."""
    return records.groupBy("doc_id").agg(
        *[F.max_by(part, F.col(part)["seq"]).alias(part) for part in ("anchor", "status", "updated")])


def state_sql(records: str) -> str:
    """SQL for the documents present according to a table of records, in the unwrapped columns.

    A partial update counts if it is later than the event that fixed the document.
    """
    later = {"status": "status", "updated_at": "updated"}
    columns = [f"IF({later[c]}.seq > anchor.seq, {later[c]}.value, anchor.doc.{c}) AS {c}" if c in later
               else f"anchor.doc.`{c}` AS `{c}`" for c in DOC_COLUMNS if c != "_id"]
    parts = [f"max_by({part}, {part}.seq) AS {part}" for part in ("anchor", "status", "updated")]
    return (f"SELECT doc_id AS _id, {', '.join(columns)} FROM (SELECT doc_id, {', '.join(parts)} "
            f"FROM {records} GROUP BY doc_id) WHERE NOT anchor.deletes")


def fold_state(start: DataFrame, events: DataFrame, key: str = "_id") -> DataFrame:
    """The documents present after applying ``events`` to ``start``, in commit order.

    ``start`` holds unwrapped documents, one per ``key``. Repeated deliveries change nothing.
    """
    records = start_records(start, key).unionByName(event_records(events))
    return start.sparkSession.sql(state_sql("{records}"), records=records)


def timeline(start: DataFrame, events: DataFrame, key: str = "_id") -> DataFrame:
    """Per event, in commit order per document: whether the document existed just before and
    just after it, and its status before and after.

    Existence after an event is decided by the last anchor up to it (a delete removes; without
    an anchor, presence in ``start``). The status after it is the value of the last status
    setter up to it: anchors that leave the document present, and partial updates carrying a
    status applied while it exists.
    """
    # Of the document only its status is carried along.
    ev = event_facts(events).withColumn("doc_status", F.col("doc.status")).drop("doc")
    s = start.select(F.col(key).alias("doc_id"), F.lit(True).alias("in_start"),
                     F.col("status").alias("start_status"))
    ev = ev.join(s, "doc_id", "left")
    w = Window.partitionBy("doc_id").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_anchor_keeps = F.last(F.when(F.col("anchor"), ~F.col("deletes")), ignorenulls=True).over(upto)
    in_start = F.coalesce(F.col("in_start"), F.lit(False))
    ev = ev.withColumn("exists_after", F.coalesce(last_anchor_keeps, in_start))
    ev = ev.withColumn("exists_before", F.coalesce(
        F.lag("exists_after").over(w), in_start))
    setter = (F.when(F.col("anchor") & ~F.col("deletes"), F.struct(F.col("doc_status").alias("v")))
              .when(F.col("partial") & F.col("has_status") & F.col("exists_before"),
                    F.struct(F.col("upd_status").alias("v"))))
    last_set = F.last(setter, ignorenulls=True).over(upto)
    start_set = F.when(F.col("in_start"), F.struct(F.col("start_status").alias("v")))
    ev = ev.withColumn("_set", F.coalesce(last_set, start_set))
    ev = ev.withColumn("status_after", F.when(F.col("exists_after"), F.col("_set.v")))
    ev = ev.withColumn("status_before", F.when(
        F.col("exists_before"), F.coalesce(F.lag(F.col("_set")).over(w), start_set).getField("v")))
    return ev.drop("_set")


def start_intervals(start: DataFrame, key: str = "_id") -> DataFrame:
    """The intervals of :func:`status_history` before any event."""
    return start.select(F.col(key).alias("_id"), "status", F.col("updated_at").alias("valid_from"),
                        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))


def status_history(start: DataFrame, events: DataFrame, key: str = "_id") -> DataFrame:
    """Validity intervals of each document's status.

    Each start document opens an interval at its ``updated_at``; an applied event that creates
    the document, or changes its status, opens one at its ``cluster_time``; an interval closes
    where the next one opens or where the document is deleted.
    """
    tl = timeline(start, events, key)
    opens = F.col("exists_after") & (
        ~F.col("exists_before") | ~F.col("status_after").eqNullSafe(F.col("status_before")))
    closes = F.col("deletes") & F.col("exists_before")
    # A document does not exist after the event that removes it, so no event does both.
    changed = tl.where(opens | closes).select(
        F.col("doc_id").alias("_id"), F.col("status_after").alias("status"),
        F.col("cluster_time").alias("at"), F.col("seq"), F.col("exists_after").alias("opens"))
    first = start.select(
        F.col(key).alias("_id"), "status", F.col("updated_at").alias("at"),
        F.struct(F.col("updated_at").alias("t"), F.lit(None).cast("int").alias("k"),
                 F.lit(None).cast("string").alias("e")).alias("seq"),
        F.lit(True).alias("opens"))
    marks = first.unionByName(changed)
    w = Window.partitionBy("_id").orderBy("seq")
    out = marks.withColumn("valid_to", F.lead("at").over(w)).where("opens")
    return out.select("_id", "status", F.col("at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def orphan_events(start: DataFrame, events: DataFrame, key: str = "_id") -> DataFrame:
    """Update, replace and delete events for documents absent just before them."""
    tl = timeline(start, events, key)
    return tl.where(F.col("operation").isin("update", "replace", "delete") & ~F.col("exists_before")
                    ).select("event_id", "doc_id", "operation", "cluster_time",
                             F.col("full_doc").isNotNull().alias("has_full_doc"))
