"""Jobs over the stream archive: parsing, labelling, sentiment, the enriched post table,
its exports and the line-level monitoring reports.

Every job takes the Spark session and the folder holding the input tables and returns
a DataFrame; jobs that keep a table also write it (under the session's warehouse) and
return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import trim_blanks
from adpulse.operators import accounts as acc
from adpulse.operators import messages as msg
from adpulse.operators import sentiment as sen
from adpulse.operators.homes import home_markets, with_home_markets
from adpulse.operators.posts import attach_location, enrich_posts, enrich_staged
from adpulse.operators.staging import cast_staging
from adpulse.operators.versions import latest_versions, withdrawn_ids
from adpulse.plans.common import archive, build_post_table, inputs, posts, staged_messages
from adpulse.schemas import POST_COLUMNS, POSTS
from adpulse.session import materialize, output_dir
from adpulse.sources.escaped import read_escaped_csv
from adpulse.sources.files import first_archive_file, write_headerless_csv
from adpulse.sources.sinks import replace_table
from adpulse.sources.tables import spread


def raw_message_scan(spark: SparkSession, tables_dir: str, marker: str = ".tweets") -> DataFrame:
    """Every line of the message archive files, with the file it came from."""
    return msg.archive_lines(inputs(spark, tables_dir).message_lines, marker)


def message_parse_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that are JSON objects, with their number of top-level keys."""
    lines = archive(spark, tables_dir)
    return msg.parse_tolerant(lines).select("file_name", "value", F.col("top_level_keys").cast("int"))


def control_message_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message objects without the stream's control notices."""
    return msg.message_objects(archive(spark, tables_dir)).select("file_name", "value")


def post_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten post fields of every message object, null for anything missing."""
    return staged_messages(spark, tables_dir).select(*msg.FLAT_COLUMNS)


def post_mention_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's line-break-free text and the contender it mentions."""
    staged = staged_messages(spark, tables_dir)
    return staged.select("id", F.col("clean_text").alias("text"), "candidate")


def post_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's UTC creation time, calendar day and minute buckets."""
    return staged_messages(spark, tables_dir).select(
        "id", "created_at", "date_time", "date", "five_minute_interval", "ten_minute_interval",
        "fifteen_minute_interval")


def sentence_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of each distinct post."""
    return sen.split_sentences(sen.post_texts(staged_messages(spark, tables_dir)), ["id"]).select(
        "id", F.col("pos").cast("int"), "sentence")


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity, subjectivity and lexicon hits of every sentence."""
    t = inputs(spark, tables_dir)
    sentences = sen.split_sentences(sen.post_texts(staged_messages(spark, tables_dir)), ["id"])
    return sen.score_sentences(sentences, t.sentiment_lexicon, ["id"]).select(
        "id", F.col("pos").cast("int"), "polarity", "subjectivity", "hits")


def post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's maximum sentence polarity and maximum sentence subjectivity."""
    t = inputs(spark, tables_dir)
    return sen.post_scores(staged_messages(spark, tables_dir), t.sentiment_lexicon)


def lexicon_miss_tokens_top(spark: SparkSession, tables_dir: str, top: int = 200) -> DataFrame:
    """The most frequent tokens of relevant posts that the lexicon does not know."""
    t = inputs(spark, tables_dir)
    texts = sen.post_texts(staged_messages(spark, tables_dir))
    relevant = msg.with_label(texts).where(F.col("candidate") != "none").select("id", "text")
    sentences = sen.split_sentences(relevant, ["id"])
    return sen.lexicon_misses(sentences, t.sentiment_lexicon, ["id"], top)


def post_enrich_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the enriched post table from the whole archive, replacing the previous one.

    The table is stored partitioned by day, with the signature of the inputs it was
    built from, so the reports that read it know it is current.
    """
    return build_post_table(spark, tables_dir)


def post_enrich_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table with the legacy location choice, market fan-out and placeholders."""
    return posts(spark, tables_dir, prefer="profile", fan_out=True, sentinels=True)


def post_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table as it should stand now: each post once, in its latest version and scored
    from that version's text, without posts that a delete notice withdraws.

    The table is replaced whole, so a post withdrawn since the last run leaves it.
    """
    t = inputs(spark, tables_dir)
    lines = archive(spark, tables_dir)
    current = latest_versions(msg.stage_messages(lines, keep=("value",))).join(withdrawn_ids(lines), "id", "left_anti")
    table = enrich_staged(materialize(current), t.gazetteer, t.sentiment_lexicon)
    return replace_table(table, output_dir(spark, tables_dir, "current_posts"), ["date"])


def post_home_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets of posts, with the account's home market for posts that name no usable place.

    Writes the post table with the added markets, as ``posts_home_market``.  Home markets are learnt
    from all posts of the archive, whatever they are about.
    """
    messages = staged_messages(spark, tables_dir).select("id", "user_id", "place", "user_location")
    located = attach_location(messages, inputs(spark, tables_dir).gazetteer)
    table = with_home_markets(posts(spark, tables_dir), home_markets(located))
    stored = replace_table(table, output_dir(spark, tables_dir, "posts_home_market"), ["date"])
    return stored.select("id", "user_id", "date", "dma_name", "market_source")


def load_staged_posts(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load posts staged as quoted, backslash-escaped text files into the typed table at ``target``."""
    return replace_table(cast_staging(read_escaped_csv(spark, path, POST_COLUMNS)), target, ["date"])


def post_trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table with surrounding blanks stripped from every text column."""
    table = posts(spark, tables_dir)
    text_columns = {f.name for f in POSTS.fields if f.dataType.typeName() == "string"}
    return table.select(*[trim_blanks(F.col(c)).alias(c) if c in text_columns else F.col(c)
                          for c in POST_COLUMNS])


def posts_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the post table as headerless UTF-8 CSV (replacing any previous export) and
    return the export as read back with the post schema."""
    path = output_dir(spark, tables_dir, "posts_csv")
    write_headerless_csv(posts(spark, tables_dir), path, mode="overwrite")
    return read_posts_csv(spark, path)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless post CSV files read back with the 20-column post schema."""
    return (spark.read.schema(POSTS).option("header", "false").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def post_first_file_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich only the first archive file (ignoring any recorded progress) and write its
    posts as headerless delimited text."""
    t = inputs(spark, tables_dir)
    first = spread(first_archive_file(t.message_lines))
    enriched = enrich_posts(first, t.gazetteer, t.sentiment_lexicon)
    write_headerless_csv(enriched, output_dir(spark, tables_dir, "bootstrap_posts_csv"), mode="overwrite")
    return enriched


def message_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every archive line the post jobs skip, with the reason."""
    rejects = msg.line_rejects(archive(spark, tables_dir))
    return replace_table(rejects, output_dir(spark, tables_dir, "message_line_rejects"))


def undelivered_message_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, the control notices the stream sent."""
    return msg.control_notice_tally(msg.parse_tolerant(archive(spark, tables_dir)))


def post_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered more than once, verbatim or with updated counts."""
    flat = msg.flat_posts(archive(spark, tables_dir), keep=("file_name", "value"))
    return msg.duplicate_ids(flat)


def stream_late_arrival_report(spark: SparkSession, tables_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per archive file, how many posts arrived late and how late."""
    return msg.late_arrivals(raw_message_scan(spark, tables_dir), staged_messages(spark, tables_dir), late_seconds)


def top_hashtags_by_candidate_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most used hashtags per contender label and day."""
    return msg.top_hashtags(staged_messages(spark, tables_dir), top)


def flat_labelled_timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flattened post with its label, time and buckets."""
    return staged_messages(spark, tables_dir).withColumn("raw_text", F.col("text"))


def account_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account posting behaviour over the whole archive."""
    return acc.activity_features(flat_labelled_timed(spark, tables_dir))


def coordinated_account_groups(spark: SparkSession, tables_dir: str, min_length: int = 30) -> DataFrame:
    """Groups of accounts linked by posting identical texts."""
    return acc.coordinated_groups(staged_messages(spark, tables_dir), min_length)


# Reference SQL (DuckDB, input tables registered as views under their names).

RAW_MESSAGE_SCAN_SQL = "SELECT file_name, value FROM message_lines WHERE contains(file_name, '.tweets')"

MESSAGE_PARSE_TOLERANT_SQL = """
SELECT file_name, value, CAST(len(list_distinct(json_keys(value))) AS INTEGER) AS top_level_keys
FROM message_lines
WHERE contains(file_name, '.tweets') AND json_valid(value) AND json_type(value) = 'OBJECT'
"""

CONTROL_MESSAGE_FILTER_SQL = """
SELECT file_name, value FROM message_lines
WHERE contains(file_name, '.tweets') AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND len(list_distinct(json_keys(value))) > 2
"""
