"""Strict reading of delimited text files with a header.

Columns are matched by their names in the header, wherever they stand. A field
without anything is NULL and a quoted empty one is empty text, as :func:`write_csv`
writes them; quotes inside quotes are doubled, and quoted text may hold delimiters
and line breaks. Every other value is kept to the last space.

As text may span lines, one task reads a file from start to end. Deliver large
tables as many files in one folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.sources.sinks import CSV_FORMAT

#: What a value of each type looks like; Spark's casts would let more through, such as a year for a date.
PATTERNS: dict[type[T.DataType], str] = {
    T.IntegerType: r"[+-]?\d+",
    T.LongType: r"[+-]?\d+",
    T.DoubleType: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
    T.BooleanType: r"(?i)true|false",
    T.DateType: r"\d{4,6}-\d{2}-\d{2}",
    T.TimestampNTZType: r"\d{4,6}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?",
}


class MissingColumns(ValueError):
    """The files lack declared columns, or name one twice."""


def typed(column: str, dtype: T.DataType, table: str) -> Column:
    """The column's text as ``dtype``; a value that doesn't fit fails the job that reads it."""
    text = F.col(f"`{column}`")
    if isinstance(dtype, T.StringType):
        return text.alias(column)
    value = F.when(text.rlike(f"^({PATTERNS[type(dtype)]})$"), text.try_cast(dtype))
    message = F.concat(F.lit(f"{table}.{column}: not a {dtype.simpleString()}: "), F.substring(text, 1, 100))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(message).cast(dtype)).alias(column)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """The rows of the delimited files at ``path`` with the columns and types of ``schema``.

    All files have the same header; further columns are left out. A missing
    column is an error at once. A row with too many or too few fields, a file
    with another header, and a value that doesn't fit its type are errors when
    they are read.
    """
    # a value of its own for NULL, which no text can equal
    reader = spark.read.options(**CSV_FORMAT).options(nullValue=uuid.uuid4().hex, emptyValue="", multiLine=True, mode="FAILFAST", enforceSchema=False, maxCharsPerColumn=-1)
    names = [row[0] for row in reader.options(header=False).csv(path).limit(1).select(F.explode(F.array("*"))).collect()]
    missing = [name for name in schema.names if names.count(name) != 1]
    if missing:
        raise MissingColumns(f"{table}: {', '.join(missing)} must stand once in the header {names}")
    rows = reader.options(header=True).schema(T.StructType([T.StructField(name or f"_{k}", T.StringType()) for k, name in enumerate(names)])).csv(path)
    return rows.select(*(typed(field.name, field.dataType, table) for field in schema.fields))
