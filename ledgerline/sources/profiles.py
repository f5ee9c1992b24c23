"""JSON lines without a declared schema: which fields they have, and of which types."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def plain_type(kind: T.DataType) -> T.DataType:
    """A type for columns: text where lines differ in type or hold only nulls, double for fractions."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, plain_type(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(plain_type(kind.elementType))
    if isinstance(kind, (T.VariantType, T.NullType)):
        return T.StringType()
    return T.DoubleType() if isinstance(kind, T.DecimalType) else kind


def inferred_fields(lines: DataFrame, value: Column) -> dict[str, T.DataType]:
    """Top-level fields of all JSON objects in ``value`` (a variant; null for other lines), by name.

    Each task merges the types that it sees, and only these schemas are brought together.
    """
    text = lines.where(value.isNotNull()).agg(F.schema_of_variant_agg(value)).first()[0]
    if not text or not text.startswith("OBJECT<"):
        return {}
    ddl = re.sub(r"(^|: |ARRAY<)OBJECT<", r"\1STRUCT<", text)
    return {f.name: plain_type(f.dataType) for f in T._parse_datatype_string(ddl)}


def field_path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
