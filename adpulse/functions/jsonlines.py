"""Column builders that classify raw archive lines without failing on any input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import WHITE_SPACE


# Settings under which Spark's JSON reader accepts only what the JSON standard does.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def single_value(value: Column) -> Column:
    """True when the whole line is exactly one JSON value (surrounding white space aside).

    Spark's JSON readers stop after the first value and ignore what follows, so the line
    is read as the first of two elements of an array, with a hash of the line as the second.
    Anything before or after the value breaks the array or changes its length, and a line
    that closes the array itself does not know the hash.
    """
    check = F.xxhash64(value).cast("string")
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(","), check, F.lit("]")), "array<string>", STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == check), F.lit(False))


def text_value(field: Column) -> Column:
    """The text of a variant field; null for a value of any other JSON type."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def top_level_key_count(value: Column) -> Column:
    """Number of distinct top-level keys of a line that is one JSON object, else null.

    ``json_object_keys`` returns null for invalid JSON and for arrays and scalars; the
    single-value test rejects an object followed by anything but white space.
    """
    return F.array_size(F.array_distinct(F.json_object_keys(F.when(single_value(value), value))))


def is_blank(value: Column) -> Column:
    """True for a null or empty line, or one of white space only."""
    return F.coalesce(value.rlike(f"^{WHITE_SPACE}*$"), F.lit(True))


def is_json(value: Column) -> Column:
    """True when the line is some valid JSON value (object, array, string, number, literal)."""
    return single_value(value)
