"""Typing the all-text staging form of the post table.

Staging files hold every column as text: nulls as empty fields, whole numbers sometimes
with a ``.0`` fraction (as a float-typed writer leaves them), booleans in any case.
The cast never fails: text that fits no rule becomes null.  Whole numbers are read
from their digits, never through a floating-point value, so 64-bit ids stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import POSTS

WHOLE = r"^\s*([+-]?\d+)(\.0*)?\s*$"


def whole_number(text: Column, to: str) -> Column:
    """Integer text, or decimal text whose fraction is zero, as ``to`` (``int``/``bigint``)."""
    digits = F.regexp_extract(text, WHOLE, 1)
    return F.when(text.rlike(WHOLE), digits.try_cast(to))


def boolean(text: Column) -> Column:
    lowered = F.lower(F.trim(text))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def cast_column(text: Column, dtype: T.DataType) -> Column:
    """One staging text column as ``dtype``; empty text is null."""
    value = F.when(text != "", text)
    if isinstance(dtype, T.LongType):
        return whole_number(value, "bigint")
    if isinstance(dtype, T.IntegerType):
        return whole_number(value, "int")
    if isinstance(dtype, T.DoubleType):
        return value.try_cast("double")
    if isinstance(dtype, T.BooleanType):
        return boolean(value)
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
    if isinstance(dtype, T.DateType):
        return F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    return value


def cast_staging(strings: DataFrame, schema: T.StructType = POSTS) -> DataFrame:
    """The typed table from its all-text staging form (same column names and order)."""
    return strings.select(*[cast_column(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
