"""Nested records as three-level delimited text (Hive's default text layout).

Fields are separated by ``\\u0001``, struct members and collection items by
``\\u0002`` and map keys from values by ``\\u0003``; a null is written as
``\\N``.  Backslashes, line breaks and the three delimiters inside values are
escaped with a backslash, so every string survives the round trip, including
one that reads ``\\N``.  A struct is written member by member, so a null
struct reads back as a struct of nulls.  Encoders and decoders are built from the schema as
Spark expressions, so both directions run as plain projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

FIELD_SEP = "\u0001"
ITEM_SEP = "\u0002"
KEY_SEP = "\u0003"
NULL_MARK = "\\N"

# Characters escaped inside values, and the letter written after the backslash.
_ESCAPES = (("\n", "n"), ("\r", "r"), (FIELD_SEP, "1"), (ITEM_SEP, "2"), (KEY_SEP, "3"))


def _escape(c: Column) -> Column:
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for ch, letter in _ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit("\\" + letter))
    return out


def _unescape(c: Column) -> Column:
    def piece(p):
        for ch, letter in _ESCAPES:
            p = F.replace(p, F.lit("\\" + letter), F.lit(ch))
        return p

    return F.array_join(F.transform(F.split(c, r"\\\\", -1), piece), "\\")


def _encode_scalar(c: Column) -> Column:
    return F.coalesce(_escape(c.cast("string")), F.lit(NULL_MARK))


def _decode_scalar(c: Column, dtype: DataType) -> Column:
    text = F.when(c != F.lit(NULL_MARK), _unescape(c))
    return text if isinstance(dtype, StringType) else text.try_cast(dtype)


def _encode(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        parts = [_encode_scalar(c[f.name]) for f in dtype.fields]
        return F.concat_ws(ITEM_SEP, *parts)
    if isinstance(dtype, ArrayType):
        items = F.transform(c, _encode_scalar)
        return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(F.array_join(items, ITEM_SEP))
    if isinstance(dtype, MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.concat(_encode_scalar(e["key"]), F.lit(KEY_SEP), _encode_scalar(e["value"])),
        )
        return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(F.array_join(entries, ITEM_SEP))
    return _encode_scalar(c)


def _decode(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        parts = F.split(c, ITEM_SEP, -1)
        members = [
            _decode_scalar(F.get(parts, i), f.dataType).alias(f.name) for i, f in enumerate(dtype.fields)
        ]
        return F.struct(*members)
    if isinstance(dtype, ArrayType):
        items = F.when(c == F.lit(""), F.array()).otherwise(F.split(c, ITEM_SEP, -1))
        return F.when(c != F.lit(NULL_MARK), F.transform(items, lambda x: _decode_scalar(x, dtype.elementType)))
    if isinstance(dtype, MapType):
        entries = F.when(c == F.lit(""), F.array()).otherwise(F.split(c, ITEM_SEP, -1))
        pairs = F.transform(entries, lambda e: F.split(e, KEY_SEP, 2))
        return F.when(
            c != F.lit(NULL_MARK),
            F.map_from_arrays(
                F.transform(pairs, lambda p: _decode_scalar(F.get(p, 0), dtype.keyType)),
                F.transform(pairs, lambda p: _decode_scalar(F.get(p, 1), dtype.valueType)),
            ),
        )
    return _decode_scalar(c, dtype)


def encode_lines(df: DataFrame) -> DataFrame:
    """One text line per row in the three-level layout."""
    fields = [_encode(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(FIELD_SEP, *fields).alias("value"))


def decode_lines(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Rows of ``schema`` from three-level delimited lines."""
    parts = F.split(F.col(column), FIELD_SEP, -1)
    return lines.select(
        *[_decode(F.get(parts, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def write_nested_text(df: DataFrame, folder: str) -> str:
    encode_lines(df).write.mode("overwrite").text(folder)
    return folder


def read_nested_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return decode_lines(spark.read.option("lineSep", "\n").text(folder), schema)
