"""Archive lines to flat posts: scan, tolerant parse, control-notice filter and flattening.

Also the line-level monitoring reports (rejected lines, control notices, redeliveries,
late arrivals) and hashtag counts, which read the same parsed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.jsonlines import is_blank, is_json, text_value, top_level_key_count
from adpulse.functions.text import mention_label, strip_newlines
from adpulse.functions.times import bucket_columns, parse_post_time
from adpulse.operators.ranking import top_k
from adpulse.schemas import RAW_MESSAGE
from adpulse.sources.files import ARCHIVE_MARKER

FLAT_COLUMNS = (
    "created_at", "id", "text", "place", "retweet_count", "user_geo_enabled", "user_id",
    "user_location", "user_name", "user_screen_name",
)


def archive_lines(lines: DataFrame, marker: str = ARCHIVE_MARKER) -> DataFrame:
    """Lines of message archive files: ``file_name`` contains ``marker`` (case-sensitive).

    The test is a plain substring filter, so it is pushed to the Parquet scan.
    """
    return lines.where(F.col("file_name").contains(marker))


def parse_tolerant(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object, with their number of distinct top-level keys.

    Blank, truncated, array and scalar lines are dropped; no line can fail the job.
    """
    return (lines.withColumn("top_level_keys", top_level_key_count(F.col("value")))
            .where(F.col("top_level_keys").isNotNull()))


def message_objects(lines: DataFrame, min_keys: int = 2) -> DataFrame:
    """Archive lines that are messages: JSON objects with more than two top-level keys.

    A single filter, so each line's JSON is walked once.
    """
    return lines.where(top_level_key_count(F.col("value")) > min_keys)


def parse_message(lines: DataFrame) -> DataFrame:
    """Adds ``msg``: the message parsed with the narrow raw schema (wrong types read as null)."""
    return lines.withColumn("msg", F.from_json("value", RAW_MESSAGE))


def flat_columns() -> list:
    m = F.col("msg")
    return [
        text_value(m["created_at"]).alias("created_at"),
        m["id"].alias("id"),
        text_value(m["text"]).alias("text"),
        text_value(m["place"]["full_name"]).alias("place"),
        m["retweet_count"].alias("retweet_count"),
        m["user"]["geo_enabled"].alias("user_geo_enabled"),
        m["user"]["id"].alias("user_id"),
        text_value(m["user"]["location"]).alias("user_location"),
        text_value(m["user"]["name"]).alias("user_name"),
        text_value(m["user"]["screen_name"]).alias("user_screen_name"),
    ]


def flatten(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten post fields of each message object; anything missing is null.

    ``keep`` names input columns (such as ``file_name`` or ``value``) to carry along.
    """
    return parse_message(messages).select(*keep, *flat_columns())


def flat_posts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive lines straight to flattened posts (scan, tolerant parse, notice filter, flatten)."""
    return flatten(message_objects(archive_lines(lines)), keep)


STAGED_COLUMNS = (
    "file_name", *FLAT_COLUMNS, "clean_text", "candidate", "date_time", "date", "five_minute_interval",
    "ten_minute_interval", "fifteen_minute_interval", "hashtags",
)


def stage_messages(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staging form of the archive: every message object of the archive files,
    flattened, with its line-break-free text, contender label, UTC time, minute buckets
    and distinct lower-cased hashtags.

    ``text`` stays as delivered; ``clean_text`` has each CR and LF replaced by a space.
    The JSON of each line is walked twice (key count, then the narrow parse), and
    nothing else needs the raw line, so jobs downstream of the stored staging table
    never parse JSON again.
    """
    parsed = parse_message(message_objects(archive_lines(lines)))
    entries = F.try_variant_get(F.col("msg.entities.hashtags"), "$", "array<variant>")
    names = F.transform(entries, lambda h: F.lower(text_value(F.try_variant_get(h, "$.text", "variant"))))
    tags = F.array_distinct(F.filter(names, lambda t: t.isNotNull()))
    flat = parsed.select(*keep, "file_name", *flat_columns(),
                         strip_newlines(text_value(F.col("msg.text"))).alias("clean_text"),
                         parse_post_time(text_value(F.col("msg.created_at"))).alias("date_time"),
                         tags.alias("hashtags"))
    return flat.select(*keep, "file_name", *FLAT_COLUMNS, "clean_text",
                       mention_label(F.col("clean_text")).alias("candidate"), "date_time",
                       F.to_date("date_time").alias("date"),
                       *[c.alias(n) for n, c in bucket_columns(F.col("date_time"), "floor").items()],
                       "hashtags")


def with_label(posts: DataFrame) -> DataFrame:
    """Adds the line-break-free text and the contender label."""
    return (posts.withColumn("text", strip_newlines(F.col("text")))
            .withColumn("candidate", mention_label(F.col("text"))))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Every scanned line the post jobs skip, with why: blank, malformed, not_object, control."""
    keys = F.col("_keys")
    reason = (F.when(is_blank(F.col("value")), "blank")
              .when(keys.isNull() & ~is_json(F.col("value")), "malformed")
              .when(keys.isNull(), "not_object")
              .when(keys <= 2, "control"))
    return (lines.withColumn("_keys", top_level_key_count(F.col("value")))
            .where(F.col("_keys").isNull() | (F.col("_keys") <= 2))
            .select("file_name", "value", reason.alias("reason")))


def control_notice_tally(parsed: DataFrame) -> DataFrame:
    """Per file: limit and delete notices, and the largest undelivered count of a limit notice."""
    notices = (parsed.where(F.col("top_level_keys") == 1)
               .withColumn("only_key", F.json_object_keys("value")[0])
               .where(F.col("only_key").isin("limit", "delete")))
    track = F.from_json("value", "limit struct<track: variant>")["limit"]["track"]
    whole = F.schema_of_variant(track) == "BIGINT"
    return (notices.groupBy("file_name").agg(
        F.count_if(F.col("only_key") == "limit").alias("limit_notices"),
        F.count_if(F.col("only_key") == "delete").alias("delete_notices"),
        F.max(F.when((F.col("only_key") == "limit") & whole, track.cast("bigint"))).alias("max_undelivered"),
    ))


def duplicate_ids(flat: DataFrame) -> DataFrame:
    """Post ids delivered more than once, verbatim or with updated counts."""
    return (flat.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("deliveries"),
        F.countDistinct(F.md5("value")).alias("distinct_lines"),
        F.countDistinct("file_name").alias("files"),
        F.max("retweet_count").alias("max_retweet_count"),
    ).where(F.col("deliveries") > 1))


def late_arrivals(lines: DataFrame, posts_with_time: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per archive file: lines, posts, posts created more than ``late_seconds`` before the
    file was opened (its name's 14-digit UTC stamp), and the largest lateness."""
    per_file_lines = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    stamp = F.regexp_extract("file_name", r"(\d{14})\.tweets", 1)
    opened = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")))
    lateness = F.col("opened").cast("long") - F.col("date_time").cast("long")
    per_file_posts = (posts_with_time.withColumn("opened", opened).groupBy("file_name").agg(
        F.count("*").alias("posts"),
        F.count_if(lateness > late_seconds).alias("late_posts"),
        F.max(lateness).alias("max_lateness_seconds"),
    ))
    return (per_file_lines.join(per_file_posts, "file_name", "left")
            .select("file_name", opened.alias("opened"), "lines",
                    F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("late_posts", F.lit(0)).alias("late_posts"),
                    "max_lateness_seconds"))


def top_hashtags(staged: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hashtags per contender label and day among relevant, dated posts.

    A line counts once per distinct lower-cased hashtag.  Hashtags are counted per
    (label, day, hashtag) with partial aggregation before the ranking, which is done in
    salted sub-groups first so a day with very many hashtags is not ranked in one task.
    """
    posts = staged.where((F.col("candidate") != "none") & F.col("date").isNotNull())
    counts = (posts.select("candidate", "date", F.explode("hashtags").alias("hashtag"))
              .groupBy("candidate", "date", "hashtag").agg(F.count("*").alias("posts")))
    order = [F.col("posts").desc(), F.col("hashtag").asc()]
    return (top_k(counts, ["candidate", "date"], order, top, salt_by=["hashtag"])
            .select("candidate", "date", "rank", "hashtag", "posts"))
