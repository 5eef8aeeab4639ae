"""Reading a document collection of any shape with a schema inferred from all its documents.

The merged type of the whole collection comes from one distributed aggregate, so no sample decides
it. Values that an export wraps (``{"$oid": ...}``, ``{"$date": ...}``, ``{"$numberDecimal": ...}``,
``{"$numberLong": ...}``) become plain text, instants and numbers at any depth. Where documents
disagree on a field's type, the field is text: strings as they are, other values as JSON.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, LongType, StringType, StructField, StructType

from lakeload.functions import extjson
from lakeload.sources import documents

# A quoted field name, or a type that no table column can have, unless it is a field's name.
_NAME_OR_TYPE = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<>|\bOBJECT(?=<)|\b(?:VARIANT|VOID)\b(?!:)")

_UNWRAP = {
    "$oid": extjson.raw_identifier,
    "$date": extjson.raw_instant,
    "$numberDecimal": lambda text: extjson.raw_amount(text, 38, 10),
    "$numberLong": lambda text: extjson.raw_member(text, "$numberLong").try_cast(LongType()),
}


def _column_type(found: re.Match) -> str:
    text = found.group()
    if text.startswith("`"):
        return text
    return "STRUCT" if text == "OBJECT" else "STRING"


def collection_type(docs: DataFrame, doc_column: str = "doc") -> StructType:
    """The merged type of all documents; no fields if none is a JSON object with fields."""
    merged = documents.with_parsed(docs, doc_column).agg(F.expr("schema_of_variant_agg(_v)")).first()[0]
    ddl = _NAME_OR_TYPE.sub(_column_type, merged)
    return DataType.fromDDL(ddl) if ddl.startswith("STRUCT<") else StructType()


def _wrapper(dtype: DataType) -> str | None:
    name = dtype.fieldNames()[0] if isinstance(dtype, StructType) and len(dtype) == 1 else None
    return name if name in _UNWRAP else None


def _read_type(dtype: DataType) -> DataType:
    """The type to parse with: wrapped values are taken as their JSON text first."""
    if _wrapper(dtype):
        return StringType()
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _read_type(f.dataType)) for f in dtype])
    if isinstance(dtype, ArrayType):
        return ArrayType(_read_type(dtype.elementType))
    # Numbers of one field differ in digits; a common width loses none of them.
    return DecimalType(38, dtype.scale) if isinstance(dtype, DecimalType) else dtype


def _plain(value: Column, dtype: DataType) -> Column:
    if _read_type(dtype) == dtype:
        return value
    if _wrapper(dtype):
        return _UNWRAP[_wrapper(dtype)](value)
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda item: _plain(item, dtype.elementType))
    if isinstance(dtype, StructType):
        fields = [_plain(value.getField(f.name), f.dataType).alias(f.name) for f in dtype]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def read_inferred(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """One row per document that is a JSON object, with a column per top-level field of any of them.

    A field that a document lacks is null there. Repeats are kept. Raises ``ValueError`` if no
    document has a field, since a table needs a column.
    """
    schema = collection_type(docs, doc_column)
    if not len(schema):
        raise ValueError("no document with fields to infer a schema from")
    parse = F.from_json(F.col(doc_column), _read_type(schema))
    # The generator makes all columns share one parse.
    rows = docs.where(extjson.is_object(F.col(doc_column))).select(
        F.inline(F.array(F.struct(parse.alias("_row")))))
    return rows.select(*[_plain(F.col("_row").getField(f.name), f.dataType).alias(f.name) for f in schema])


def widened(old: StructType, new: StructType) -> StructType:
    """The fields of both types, nested ones too; where they disagree on a type, the old one stays."""
    fields = []
    for f in old:
        other = new[f.name].dataType if f.name in new.fieldNames() else None
        both = isinstance(f.dataType, StructType) and isinstance(other, StructType)
        fields.append(StructField(f.name, widened(f.dataType, other) if both else f.dataType))
    return StructType(fields + [f for f in new if f.name not in old.fieldNames()])


def as_type(value: Column, have: DataType, want: DataType) -> Column:
    """A value in a wider type: fields that it lacks are null. What does not fit the type is null too."""
    if isinstance(have, StructType) and isinstance(want, StructType):
        fields = [(as_type(value.getField(f.name), have[f.name].dataType, f.dataType)
                   if f.name in have.fieldNames() else F.lit(None).cast(f.dataType)).alias(f.name) for f in want]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value if have == want else value.try_cast(want)
