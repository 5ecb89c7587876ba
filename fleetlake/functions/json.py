"""Lenient JSON decoding under a declared schema.

Feeds send a bare ``NaN`` token where a number is missing and sometimes write
integers with a fraction (``4.0``).  Records are decoded under a *lenient*
schema, where every integral field is read as text, and restored to the
declared types: a whole-valued number becomes that integer and anything else
becomes null.  Nothing raises.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_INTEGRAL = (LongType, IntegerType, ShortType)
# Everything up to the next bare NaN, whole strings included, so that NaN inside a string is
# passed over; \G continues where the last match ended.  All loops are possessive: long
# texts need no backtracking and no deep recursion.
_TO_NEXT_NAN = r"""(?s)\G((?:[^"N+\-]++|"(?:[^"\\]++|\\.)*+"|[+\-](?!NaN)|N(?!aN))*+)[+\-]?NaN(?!\w)"""


def without_nan(text: Column) -> Column:
    """Replace bare ``NaN`` values (optionally signed) by ``null``; strings keep their text.

    Text without the letters ``NaN`` is returned as is, without running the pattern.
    """
    return F.when(text.contains("NaN"), F.regexp_replace(text, _TO_NEXT_NAN, "$1null")).otherwise(text)


def parse_variant(text: Column) -> Column:
    """The text as a variant, or null when it is not one complete JSON value."""
    return F.try_parse_json(without_nan(text))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (bare NaN allowed)."""
    return parse_variant(text).isNotNull() & F.ltrim(text).startswith("{")


def lenient(dt: DataType) -> DataType:
    """The schema with every integral field read as text."""
    if isinstance(dt, _INTEGRAL):
        return StringType()
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, lenient(f.dataType), True) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(lenient(dt.elementType), True)
    if isinstance(dt, MapType):
        return MapType(dt.keyType, lenient(dt.valueType), True)
    return dt


def integer_from_text(text: Column, dt: DataType = LongType()) -> Column:
    """A whole number written as text (``4`` or ``4.0``) as an integer, else null."""
    return F.when(
        text.rlike(r"^\s*[-+]?\d+(\.0*)?\s*$"),
        F.regexp_extract(text, r"^\s*([-+]?\d+)", 1).try_cast(dt),
    )


def restore(col: Column, dt: DataType) -> Column:
    """Turn a column decoded under ``lenient(dt)`` back into type ``dt``."""
    if isinstance(dt, _INTEGRAL):
        return integer_from_text(col, dt)
    if isinstance(dt, StructType):
        return F.when(
            col.isNotNull(),
            F.struct(*[restore(col[f.name], f.dataType).alias(f.name) for f in dt.fields]),
        )
    if isinstance(dt, ArrayType):
        if _needs_restore(dt.elementType):
            return F.transform(col, lambda x: restore(x, dt.elementType))
        return col
    return col


def _needs_restore(dt: DataType) -> bool:
    if isinstance(dt, _INTEGRAL):
        return True
    if isinstance(dt, StructType):
        return any(_needs_restore(f.dataType) for f in dt.fields)
    if isinstance(dt, ArrayType):
        return _needs_restore(dt.elementType)
    return False


def decode_json(text: Column, schema: DataType) -> Column:
    """Decode JSON text under ``schema``; absent fields and bad values are null."""
    return restore(F.from_json(without_nan(text), lenient(schema)), schema)


def json_text(value: Column) -> Column:
    """Render a value as JSON, writing null fields as ``null`` instead of omitting them."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def infer_schema(df: DataFrame, text: Column) -> StructType:
    """The union of the fields of JSON objects in ``text``, as a Spark schema.

    The schema is inferred by one aggregation over the parsed values (not by a
    pass in Python): whole numbers become ``bigint``, other numbers ``double``,
    nested objects structs, and fields whose type varies between records text.
    Values that are not one complete JSON value are ignored.
    """
    ddl = df.select(F.schema_of_variant_agg(parse_variant(text)).alias("s")).first()["s"]
    if ddl is None or not ddl.startswith("OBJECT<"):
        return StructType([])
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", ddl)
    ddl = re.sub(r"\bDECIMAL\(\d+,\s*0\)", "BIGINT", ddl)
    ddl = re.sub(r"\bDECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    ddl = re.sub(r"\bVARIANT\b", "STRING", ddl)
    return StructType.fromDDL(ddl[len("STRUCT<") : -1])


def flatten_struct(df: DataFrame, col: str, sep: str = ".") -> DataFrame:
    """Replace struct column ``col`` by one column per leaf field, named with dotted paths.

    Nested objects become ``col.a.b`` columns; arrays stay whole.
    """
    dt = df.schema[col].dataType
    leaves: list[Column] = []

    def walk(c: Column, t: DataType, name: str) -> None:
        if isinstance(t, StructType):
            for f in t.fields:
                walk(c[f.name], f.dataType, f"{name}{sep}{f.name}")
        else:
            leaves.append(c.alias(name))

    walk(F.col(col), dt, col)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != col], *leaves)
