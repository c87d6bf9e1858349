"""Explicit schemas of the raw inputs and the produced tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One line of the raw stream archive.
MESSAGE_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The fields of a raw message the jobs use.  Only these are parsed; Catalyst prunes the
# ones a given job does not read.  Text fields are variants, which keep their JSON type, so
# that numbers and objects in their place are told from text.
RAW_MESSAGE = """
    created_at variant, id bigint, text variant, retweet_count int, lang variant,
    place struct<full_name: variant>,
    user struct<id: bigint, name: variant, screen_name: variant, location: variant, geo_enabled: boolean>,
    entities struct<hashtags: variant>
"""

# The ad feed as delivered: 19 text columns.
FEED_COLUMNS = (
    "id", "wp_identifier", "network", "location", "program", "program_type", "start_time",
    "end_time", "archive_id", "embed_url", "sponsors", "sponsor_types", "race", "cycle",
    "subjects", "candidates", "type", "message", "date_created",
)
AIRING_FEED = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

GAZETTEER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("dma_key", T.IntegerType()),
    T.StructField("dma_name", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("state_abbrev", T.StringType()),
])

SCORE_CATEGORIES = (
    "content_classification", "temporal_classification", "network_classification",
    "friend_classification", "sentiment_classification", "user_classification",
)
BOT_SCORES = T.StructType(
    [T.StructField("screen_name", T.StringType()), T.StructField("score", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in SCORE_CATEGORIES]
)

# Response of the external bot scorer.
SCORER_RESPONSE = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("score", T.DoubleType()),
    T.StructField("categories", T.StructType([T.StructField(c, T.DoubleType()) for c in SCORE_CATEGORIES])),
])

MARKET_CROSSWALK = T.StructType([
    T.StructField("addata_dma", T.StringType()),
    T.StructField("masterdata_dma", T.StringType()),
])

# The staged archive: flattened message objects with label, time, buckets and hashtags.
STAGED_MESSAGES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("user_geo_enabled", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_screen_name", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("five_minute_interval", T.IntegerType()),
    T.StructField("ten_minute_interval", T.IntegerType()),
    T.StructField("fifteen_minute_interval", T.IntegerType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

# The enriched post table, in its column order.
POST_COLUMNS = (
    "id", "place", "retweet_count", "text", "user_geo_enabled", "user_id", "user_location",
    "user_name", "user_screen_name", "candidate", "subjectivity", "polarity", "date_time",
    "city", "state", "dma_name", "five_minute_interval", "ten_minute_interval",
    "fifteen_minute_interval", "date",
)
POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("place", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_geo_enabled", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_screen_name", T.StringType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("dma_name", T.StringType()),
    T.StructField("five_minute_interval", T.IntegerType()),
    T.StructField("ten_minute_interval", T.IntegerType()),
    T.StructField("fifteen_minute_interval", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

# The typed airing table, in its column order.
AIRING_COLUMNS = (
    "id", "wp_identifier", "network", "location", "program", "program_type", "start_time",
    "five_minute_interval", "ten_minute_interval", "fifteen_minute_interval", "end_time",
    "archive_id", "embed_url", "sponsors", "sponsor_types", "race", "cycle", "subjects",
    "candidates", "type", "message", "date_created", "ad_date",
)

AIRING_ROLLUP_KEYS = ("dma_name", "candidate", "ad_date", "five_minute_interval")
POST_ROLLUP_KEYS = ("dma_name", "candidate", "tweet_date", "five_minute_interval")
