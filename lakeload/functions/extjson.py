"""Column expressions that turn Extended-JSON documents into typed rows.

Documents arrive as text, one JSON object per row, in the shapes a document-database export
writes (``{"$oid": ...}``, ``{"$date": ...}``, ``{"$numberDecimal": ...}``) and with shapes that
drifted over time. Everything here is a built-in Spark expression, evaluated in the tasks next
to the data; there is no Python UDF.

Two readers share the same rules. The VARIANT reader (``parse_document`` and the ``as_*``
functions) sees each value's JSON kind and serves the profiling jobs that need kinds. The text
reader (``parse_raw`` and the ``raw_*`` functions) parses each document once into text fields
and is the fast path for unwrapping whole collections.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of an unwrapped transaction document, in order.
UNWRAPPED_SCHEMA = StructType(
    [
        StructField("_id", StringType()),
        StructField("Date", TimestampType()),
        StructField("viewer_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("kind", StringType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("device_type", StringType()),
        StructField("note", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)
UNWRAPPED_COLUMNS = [f.name for f in UNWRAPPED_SCHEMA.fields]

# Columns of the raw-layer transaction table: the unwrapped columns without note, device_type
# and tags, plus the calendar partition columns.
BRONZE_COLUMNS = [
    "_id", "Date", "viewer_id", "movie_id", "amount", "currency", "kind", "status",
    "updated_at", "year", "month",
]

# Extended-JSON date text: ISO-8601 with a Z or a numeric offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
# Zone-less text that exports wrote for some documents; it is meant as UTC.
_PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_SIGNED_DIGITS = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_document(text: Column | str) -> Column:
    """VARIANT of a document's text, or null when it is not a JSON object."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(is_object(text), F.try_parse_json(text))


def is_object(text: Column) -> Column:
    """The text is one JSON object: white space around it is allowed, other text is not.

    As the only item of an array the text must give one item, and two with another one behind it. A text
    that closes the array itself hides what follows and gives the same number both times.
    """
    def items(behind: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(behind)))

    alone = text.rlike(r"^[ \t\r\n]*\{") & (items("]") == 1) & (items(",0]") == 2)
    return F.coalesce(alone, F.lit(False))


def _path(parts: list[str]) -> str:
    return "$" + "".join(f"['{p}']" for p in parts)


def field(v: Column, *parts: str) -> Column:
    """The sub-value at a path of field names, as VARIANT (SQL null when absent)."""
    return F.try_variant_get(v, _path(list(parts)), "variant")


def json_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string.

    SQL null (an absent field) gives SQL null.
    """
    head = F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(head == "OBJECT", "object")
        .when(head == "ARRAY", "array")
        .when(head == "STRING", "string")
        .when(head == "BOOLEAN", "boolean")
        .when(head == "VOID", "null")
        .otherwise("number")
    )


def _is_integer_kind(v: Column) -> Column:
    head = F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)
    return head.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def _text(v: Column) -> Column:
    """String value of a VARIANT that holds a JSON string, else null."""
    return F.when(
        F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1) == "STRING",
        F.try_variant_get(v, "$", "string"),
    )


def as_text(v: Column) -> Column:
    """Text exactly as given when the value is a JSON string; null for any other kind."""
    return _text(v)


def as_instant(v: Column) -> Column:
    """A UTC instant from ``{"$date": ISO text}``, ``{"$date": {"$numberLong": ms}}`` or
    zone-less ``YYYY-MM-DD HH:MM:SS`` text read as UTC; anything else is null.

    Every accepted form carries its zone, so the result never depends on the session time zone.
    """
    iso = _text(field(v, "$date"))
    millis = _text(field(v, "$date", "$numberLong"))
    millis_num = F.when(_is_integer_kind(field(v, "$date", "$numberLong")),
                        F.try_variant_get(v, "$['$date']['$numberLong']", "bigint"))
    plain = _text(v)
    return (
        F.when(iso.rlike(_ISO_INSTANT), F.try_to_timestamp(iso))
        .when(millis.rlike(_SIGNED_DIGITS), F.timestamp_millis(millis.try_cast(LongType())))
        .when(millis_num.isNotNull(), F.timestamp_millis(millis_num))
        .when(plain.rlike(_PLAIN_UTC),
              F.try_to_timestamp(F.concat(plain, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .cast(TimestampType())
    )


def as_identifier(v: Column) -> Column:
    """The ``$oid`` text of ``{"$oid": ...}``, else the plain string; else null."""
    return F.coalesce(_text(field(v, "$oid")), _text(v))


def status_update_columns(v: Column) -> list[Column]:
    """Fields a partial update may carry: ``status`` text and ``updated_at`` instant."""
    return [
        as_text(field(v, "status")).alias("upd_status"),
        as_instant(field(v, "updated_at")).alias("upd_updated_at"),
        field(v, "status").isNotNull().alias("has_status"),
        field(v, "updated_at").isNotNull().alias("has_updated_at"),
    ]


# --------------------------------------------------------------------------------------------
# Fast path: one streaming JSON parse per document into text fields.
#
# ``from_json`` with text-typed fields returns a JSON string's value, or the compact JSON text
# of any other value (objects, arrays, numbers), in a single Jackson pass per document. The
# wrapped forms (``{"$oid"}``, ``{"$date"}``, ``{"$numberDecimal"}``) are then read from those
# short texts with built-in string and JSON functions, all inside generated code.

_RAW_FIELDS = ["_id", "Date", "viewer", "viewer_id", "movie_id", "kind", "amount", "currency",
               "status", "device", "note", "updated_at"]
RAW_DOC_SCHEMA = StructType(
    [StructField(f, StringType()) for f in [*_RAW_FIELDS, "tags", "_corrupt"]]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_raw(text: Column | str) -> Column:
    """Struct of a document's top-level fields as text (``RAW_DOC_SCHEMA``), or null when the text is
    not a JSON object; see :func:`raw_is_object` for those found out while parsing."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(is_object(text), F.from_json(text, RAW_DOC_SCHEMA, _JSON_OPTIONS))


def raw_is_object(raw: Column) -> Column:
    """The document text was a JSON object that parsed."""
    return raw.isNotNull() & raw["_corrupt"].isNull()


def _is_wrapped(t: Column) -> Column:
    return t.startswith("{")


def raw_member(t: Column, name: str) -> Column:
    """Text of member ``name`` of the JSON object text ``t`` (string value or compact JSON)."""
    return F.from_json(t, StructType([StructField(name, StringType())]))[name]


def _simple(t: Column, pattern: str) -> Column:
    """Group 1 of ``pattern`` in ``t``, or null when it does not match."""
    return F.nullif(F.regexp_extract(t, pattern, 1), F.lit(""))


# Compact wrapper texts as exports write them; other shapes take the JSON-parse fallback.
_OID = r'^\{"\$oid":"([^"\\]*)"\}$'
_DATE_ISO = r'^\{"\$date":"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2}))"\}$'
_DATE_TEXT = r'^\{"\$date":"[^"\\]*"\}$'
_DATE_MILLIS = r'^\{"\$date":\{"\$numberLong":"(-?[0-9]+)"\}\}$'
_DECIMAL_WRAPPED = r'^\{"\$numberDecimal":"([^"\\]*)"\}$'


def raw_identifier(t: Column) -> Column:
    return (F.when(~_is_wrapped(t), t)
            .when(t.rlike(_OID), F.regexp_extract(t, _OID, 1))
            .otherwise(raw_member(t, "$oid")))


def raw_long(t: Column) -> Column:
    """A JSON integer or digit text as a long (both arrive as digit text); else null."""
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast(LongType()))


def raw_amount(t: Column, precision: int = 12, scale: int = 2) -> Column:
    dtype = DecimalType(precision, scale)
    inner = (F.when(t.rlike(_DECIMAL_WRAPPED), F.regexp_extract(t, _DECIMAL_WRAPPED, 1))
             .otherwise(raw_member(t, "$numberDecimal")))
    return (F.when(_is_wrapped(t), F.when(inner.rlike(_DECIMAL_TEXT), inner.try_cast(dtype)))
            .when(t.rlike(_NUMBER_TEXT), t.try_cast(dtype)))


def _instant_general(t: Column) -> Column:
    date = raw_member(t, "$date")
    millis = F.when(_is_wrapped(date), raw_member(date, "$numberLong"))
    return (F.when(date.rlike(_ISO_INSTANT), F.try_to_timestamp(date))
            .when(millis.rlike(_SIGNED_DIGITS), F.timestamp_millis(millis.try_cast(LongType()))))


def raw_instant(t: Column) -> Column:
    """Instant of a date field given as text (see :func:`as_instant` for the accepted forms)."""
    return (
        F.when(t.rlike(_DATE_ISO), F.try_to_timestamp(F.regexp_extract(t, _DATE_ISO, 1)))
        .when(t.rlike(_DATE_MILLIS),
              F.timestamp_millis(F.regexp_extract(t, _DATE_MILLIS, 1).try_cast(LongType())))
        .when(t.rlike(_DATE_TEXT), F.lit(None))
        .when(_is_wrapped(t), _instant_general(t))
        .when(t.rlike(_PLAIN_UTC),
              F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .cast(TimestampType())
    )


_VIEWER_ID = r'^\{"id":(?:"(-?[0-9]+)"|(-?[0-9]+))[,}]'
_FIRST_ID = r'^\{"id":'
_DEVICE_TYPE = r'^\{"type":"([^"\\]*)"[,}]'


def raw_viewer_id(t: Column) -> Column:
    """``id`` of a viewer object text as a long (digit text or integer); else null."""
    digits = F.coalesce(_simple(t, _VIEWER_ID),
                        F.nullif(F.regexp_extract(t, _VIEWER_ID, 2), F.lit("")))
    return (F.when(~_is_wrapped(t), F.lit(None).cast(LongType()))
            .when(t.rlike(_VIEWER_ID), digits.try_cast(LongType()))
            .when(t.rlike(_FIRST_ID), F.lit(None).cast(LongType()))
            .otherwise(raw_long(raw_member(t, "id"))))


def raw_device_type(t: Column) -> Column:
    return (F.when(~_is_wrapped(t), F.lit(None).cast(StringType()))
            .when(t.rlike(_DEVICE_TYPE), F.regexp_extract(t, _DEVICE_TYPE, 1))
            .otherwise(raw_member(t, "type")))


def unwrap_raw_columns(raw: Column) -> list[Column]:
    """The typed transaction columns from ``parse_raw`` output, named as ``UNWRAPPED_COLUMNS``."""
    return [
        raw_identifier(raw["_id"]).alias("_id"),
        raw_instant(raw["Date"]).alias("Date"),
        F.coalesce(raw_viewer_id(raw["viewer"]), raw_long(raw["viewer_id"])).alias("viewer_id"),
        raw_long(raw["movie_id"]).alias("movie_id"),
        raw["kind"].alias("kind"),
        raw_amount(raw["amount"]).alias("amount"),
        raw["currency"].alias("currency"),
        raw["status"].alias("status"),
        F.when(raw["tags"].startswith("["), F.from_json(raw["tags"], ArrayType(StringType()))).alias("tags"),
        raw_device_type(raw["device"]).alias("device_type"),
        raw["note"].alias("note"),
        raw_instant(raw["updated_at"]).alias("updated_at"),
    ]
