"""The current state of the archive: each post in its latest version, without withdrawn ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.jsonlines import top_level_key_count


def withdrawn_ids(lines: DataFrame) -> DataFrame:
    """``id`` of every post that a delete notice among the archive ``lines`` names.

    A notice is an object whose only key is ``delete``, with the id as a whole number in
    ``delete.status.id``.  Only lines that can hold that key (perhaps written with escapes) are parsed.
    """
    value = F.col("value")
    able = lines.where(value.contains("delete") | value.contains("\\u"))
    notices = able.where((top_level_key_count(value) == 1) & (F.json_object_keys(value)[0] == "delete"))
    named = F.from_json(value, "delete struct<status: struct<id: variant>>")["delete"]["status"]["id"]
    return (notices.select(F.when(F.schema_of_variant(named) == "BIGINT", named.cast("bigint")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def latest_versions(messages: DataFrame) -> DataFrame:
    """One row per non-null ``id``: the version in the greatest ``file_name``.

    Ties go to the greatest ``retweet_count`` (null lowest), then to the smallest ``value`` (the
    delivered line).  The newest file and count of each id are found first, from narrow rows
    with partial sums, so texts of outdated versions are not kept.
    """
    rows = messages.where(F.col("id").isNotNull())
    newest = rows.groupBy("id").agg(F.max(F.struct("file_name", "retweet_count")).alias("newest"))
    tied = (rows.join(newest, "id")
            .where(F.struct("file_name", "retweet_count").eqNullSafe(F.col("newest"))).drop("newest"))
    others = [c for c in messages.columns if c not in ("id", "value")]
    return (tied.groupBy("id").agg(F.min_by(F.struct(*others), "value").alias("version"))
            .select("id", "version.*"))
