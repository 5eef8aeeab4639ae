"""Document-collection sources: exports of a document database, one JSON text per row or line.

A collection export is read as text and parsed into Spark's VARIANT type, then unwrapped with
the column expressions of :mod:`lakeload.functions.extjson`. Reading text first keeps every
document, whatever its shape; Spark's JSON reader would widen or stringify fields whose type
drifted between documents. Where a connector for the database is installed, ``read_collection``
passes its options through instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from lakeload.functions import extjson
from lakeload.operators.common import attach_totals


def read_collection(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Read a collection through a Spark connector (for example ``format="mongodb"``).

    Credentials travel as reader options only; nothing here prints or logs them.
    """
    return spark.read.format(fmt).options(**options).load()


def read_json_lines(spark: SparkSession, path: str, doc_column: str = "doc") -> DataFrame:
    """Read JSON-lines files as one text row per line, column ``doc``; nothing is parsed yet.

    Line text is read as UTF-8 and kept byte for byte, so non-ASCII notes arrive unchanged.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", doc_column)


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let VARIANT values keep the last of several fields of one name, as the text reader does; by
    default Spark refuses the whole document. The setting counts when a query runs, so it stays."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed(docs: DataFrame, doc_column: str = "doc", parsed: str = "_v") -> DataFrame:
    """Add the VARIANT of each document (null where the text is not a JSON object)."""
    accept_repeated_fields(docs.sparkSession)
    return docs.withColumn(parsed, extjson.parse_document(F.col(doc_column)))


def unwrap(docs: DataFrame, doc_column: str = "doc", keep_doc: bool = False,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transaction rows from document text: one row per text that is a JSON object.

    Repeats are kept. ``keep_doc`` also keeps the raw text (for tie-breaks and reports), and ``keep``
    other columns of ``docs``.

    Each document is parsed once, by a single streaming JSON pass into text fields; the parse
    sits in a generator so the object filter and the column expressions share it instead of
    parsing again (see :func:`lakeload.functions.extjson.parse_raw`).
    """
    parsed = docs.select(
        *keep, F.col(doc_column).alias("_doc"),
        F.inline(F.array(F.struct(extjson.parse_raw(F.col(doc_column)).alias("_r")))),
    )
    cols = [*keep, *extjson.unwrap_raw_columns(F.col("_r"))]
    if keep_doc:
        cols = cols + [F.col("_doc").alias("doc")]
    return parsed.where(extjson.raw_is_object(F.col("_r"))).select(*cols)


def count_unparsed(docs: DataFrame, doc_column: str = "doc") -> Column:
    """Aggregate expression: rows whose text is not a JSON object."""
    accept_repeated_fields(docs.sparkSession)
    return F.count_if(extjson.parse_document(F.col(doc_column)).isNull())


def parse_ddl(spark: SparkSession, ddl: str) -> StructType:
    """A schema from caller-supplied DDL text; no document is looked at."""
    return spark.createDataFrame([], ddl).schema


_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DECIMAL", "DOUBLE", "FLOAT")


def _typed_value(v: Column, dtype: DataType) -> Column:
    """The value at ``v`` as ``dtype`` when its JSON kind fits the type, else null."""
    schema = F.schema_of_variant(v)
    head = F.regexp_extract(schema, r"^([A-Z]+)", 1)
    target = dtype.simpleString()
    if isinstance(dtype, StringType):
        fits = head == "STRING"
    elif isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        fits = head.isin(*_INTEGER_KINDS)
    elif isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        fits = head.isin(*_NUMBER_KINDS)
    elif isinstance(dtype, BooleanType):
        fits = head == "BOOLEAN"
    elif isinstance(dtype, TimestampType):
        return extjson.as_instant(v)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
        fits = schema.isin("ARRAY<STRING>", "ARRAY<VOID>")
    elif isinstance(dtype, ArrayType):
        fits = head == "ARRAY"
    elif isinstance(dtype, StructType):
        fits = head == "OBJECT"
    else:
        fits = F.lit(True)
    return F.when(fits, F.try_variant_get(v, "$", target))


def read_with_schema(docs: DataFrame, schema: StructType, doc_column: str = "doc") -> DataFrame:
    """Rows with exactly the declared top-level fields, one per document that is a JSON object.

    A field takes the document's value of that name when its JSON kind fits the declared type;
    a missing field, a JSON null or a value of another kind gives null for that field only.
    Undeclared fields are ignored, and text is kept exactly.
    """
    parsed = with_parsed(docs, doc_column)
    v = F.col("_v")
    cols = [
        _typed_value(extjson.field(v, f.name), f.dataType).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return parsed.where(v.isNotNull()).select(*cols)


def inferred_field_types(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """One schema for a collection whose documents differ in shape, one row per top-level field.

    Each field's type is the merge of its types over all documents, computed by a distributed
    aggregate (partial per task, merged after the shuffle), so no sample or single task sees the
    whole collection. ``docs_present`` tells how many documents hold the field; a field missing
    from some documents reads as null there.
    """
    parsed = with_parsed(docs, doc_column).where(F.col("_v").isNotNull())
    fields = explode_fields(parsed, [])
    per_field = fields.groupBy("field").agg(
        F.expr("schema_of_variant_agg(value)").alias("merged_type"),
        F.count("*").alias("docs_present"),
    )
    total = parsed.agg(F.count("*").alias("docs_total"))
    return attach_totals(per_field, total)


def explode_fields(parsed: DataFrame, keep: list[str], parsed_column: str = "_v") -> DataFrame:
    """One row per top-level field of each parsed document: ``keep`` columns, ``field`` and
    ``value`` (VARIANT). Runs Spark's ``variant_explode`` generator, row by row, in the tasks."""
    view = f"_fields_{uuid.uuid4().hex}"
    parsed.createOrReplaceTempView(view)
    kept = "".join(f"d.`{c}`, " for c in keep)
    return parsed.sparkSession.sql(
        f"SELECT {kept}e.key AS field, e.value AS value "
        f"FROM {view} d, LATERAL variant_explode(d.`{parsed_column}`) e"
    )
