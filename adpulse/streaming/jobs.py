"""Structured Streaming jobs over the archive.

* ``enrich_incrementally`` - enriches each arriving file once into the post table.
* ``filter_tracked`` / ``archive_tracked`` - the capture side: keep English messages
  about the contenders (plus control notices) and archive them in capped files.
* ``merge_post_rollup`` / ``merge_mention_counts`` - keep aggregated tables current as
  files arrive by merging what each micro-batch changed into the stored groups.

Progress lives in the streaming checkpoint: a file is handed to exactly one committed
micro-batch, and a restart resumes after the last committed one.  Batch writes are
idempotent (a retried batch replaces its own output), which turns the at-least-once
``foreachBatch`` into exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.jsonlines import text_value, top_level_key_count
from adpulse.functions.text import track_match
from adpulse.operators.messages import stage_messages
from adpulse.operators.rollups import BOT_THRESHOLD, relevant_located
from adpulse.schemas import POST_ROLLUP_KEYS, POSTS
from adpulse.sources.files import ARCHIVE_MARKER
from adpulse.sources.tables import spread
from adpulse.streaming.stores import add_posts, merge_partials, merged_sums, post_changes, stored_posts


@contextmanager
def staged_batch(batch: DataFrame):
    """The micro-batch's messages parsed and staged, kept for the length of the batch.

    Sentiment, the rows and the location pairs all read the staged messages; they are
    persisted (memory, then disk) while the batch runs and released at its end.  A lost
    executor's share is recomputed from the micro-batch, which the source can replay.
    """
    staged = stage_messages(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield staged
    finally:
        staged.unpersist()


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- incremental enrichment

def enrich_incrementally(lines: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, target: str,
                         checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Enrich each arriving archive file once and add its posts to the table at ``target``.

    The result is the same as if all files had been enriched together.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged_batch(batch) as staged:
            add_posts(staged, gazetteer, lexicon, target, batch_id)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_incremental_posts(spark: SparkSession, target: str) -> DataFrame:
    """The post table written by ``enrich_incrementally`` (all batches), 20 columns."""
    return stored_posts(spark, target).drop("batch_id")


# ---------------------------------------------------------------- capture side

def tracked_messages(lines: DataFrame, terms: Sequence[str] | None = None) -> DataFrame:
    """English JSON-object messages of archive files whose text mentions a tracked term."""
    kept = lines.where(F.col("file_name").contains(ARCHIVE_MARKER) & top_level_key_count(F.col("value")).isNotNull())
    msg = F.from_json("value", "lang variant, text variant")
    text = text_value(msg["text"])
    match = track_match(text) if terms is None else track_match(text, terms)
    return kept.where((text_value(msg["lang"]) == "en") & match).select("file_name", "value")


def filter_tracked(lines: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep tracked messages of a line stream in a Parquet table (exactly-once file sink)."""
    writer = (tracked_messages(lines).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


def capture_lines(lines: DataFrame) -> DataFrame:
    """What the capture archives: control notices (objects with at most two keys) and
    tracked English messages; each line unchanged."""
    keys = top_level_key_count(F.col("value"))
    msg = F.from_json("value", "lang variant, text variant")
    tracked = F.col("file_name").contains(ARCHIVE_MARKER) & (text_value(msg["lang"]) == "en") & track_match(text_value(msg["text"]))
    keep = (keys <= 2) | ((keys > 2) & tracked)
    return lines.where(keep).select("value")


def archive_tracked(lines: DataFrame, target: str, checkpoint: str, max_records: int = 10_000,
                    trigger_once: bool = True) -> StreamingQuery:
    """Archive captured lines as text files of at most ``max_records`` lines each.

    The text file sink commits each batch's files in its metadata log, so a restart
    neither loses nor repeats a line, and each batch is flushed to files as it ends.
    """
    writer = (capture_lines(lines).writeStream.format("text")
              .option("path", target).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records).option("lineSep", "\n"))
    return _run(writer, trigger_once)


# ---------------------------------------------------------------- merged aggregates

def _merge_changes(lines: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, target: str, checkpoint: str,
                   trigger_once: bool, partials: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                   sums: Sequence[str], partition: str) -> StreamingQuery:
    """Add each batch to the posts at ``{target}_posts`` and merge sums of what that changed."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged_batch(batch) as staged:
            add_posts(staged, gazetteer, lexicon, f"{target}_posts", batch_id)
        changes = post_changes(batch.sparkSession, f"{target}_posts", batch_id)
        merge_partials(partials(changes), target, keys, sums, partition, batch_id)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def _weighted(condition: Column) -> Column:
    """The number of posts that meet a condition; those taken back count against it."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def _weighted_sum(name: str) -> Column:
    return F.sum(F.col(name) * F.col("weight"))


ROLLUP_SUMS = ("n", "n_pos", "n_neg", "sum_p", "cnt_p", "sum_s", "cnt_s", "bot_n", "bot_sum_p", "bot_cnt_p",
               "human_n", "human_sum_p", "human_cnt_p")


MERGED_ROLLUP = T.StructType([
    T.StructField("dma_name", T.StringType()), T.StructField("candidate", T.StringType()),
    T.StructField("tweet_date", T.DateType()), T.StructField("five_minute_interval", T.IntegerType()),
    *[T.StructField(c, T.DoubleType() if "sum" in c else T.LongType()) for c in ROLLUP_SUMS]])


def rollup_partials(changes: DataFrame, scores: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Post-rollup partial sums per group: counts and sums that add up across batches."""
    keyed = relevant_located(changes).withColumnRenamed("date", "tweet_date")
    per_account = keyed.groupBy(*POST_ROLLUP_KEYS, "user_screen_name").agg(
        F.sum("weight").alias("n"),
        _weighted(F.col("polarity") > 0).alias("n_pos"),
        _weighted(F.col("polarity") < 0).alias("n_neg"),
        _weighted_sum("polarity").alias("sum_p"), _weighted(F.col("polarity").isNotNull()).alias("cnt_p"),
        _weighted_sum("subjectivity").alias("sum_s"), _weighted(F.col("subjectivity").isNotNull()).alias("cnt_s"))
    pairs = scores.select(F.col("screen_name").alias("user_screen_name"), "score").distinct()
    joined = per_account.join(pairs, "user_screen_name", "left")
    bot, human = F.col("score") > threshold, F.col("score") < threshold

    def when_sum(cond, c):
        return F.sum(F.when(cond, F.col(c)).otherwise(F.lit(0)))

    return joined.groupBy(*POST_ROLLUP_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("n", "n_pos", "n_neg", "sum_p", "cnt_p", "sum_s", "cnt_s")],
        when_sum(bot, "n").alias("bot_n"), when_sum(bot, "sum_p").alias("bot_sum_p"),
        when_sum(bot, "cnt_p").alias("bot_cnt_p"),
        when_sum(human, "n").alias("human_n"), when_sum(human, "sum_p").alias("human_sum_p"),
        when_sum(human, "cnt_p").alias("human_cnt_p"),
    )


def merge_post_rollup(lines: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, scores: DataFrame,
                      target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the post rollup at ``target`` current: each batch's changes are merged into its groups."""
    return _merge_changes(lines, gazetteer, lexicon, target, checkpoint, trigger_once,
                          lambda changes: rollup_partials(changes, scores), POST_ROLLUP_KEYS, ROLLUP_SUMS, "tweet_date")


def read_merged_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The stored post rollup as its 13 dashboard columns."""
    t = merged_sums(spark, target, MERGED_ROLLUP, "tweet_date")

    def ratio(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return t.select(
        *POST_ROLLUP_KEYS,
        F.col("n").alias("tweetcount"), F.col("n_pos").alias("positive_tweet_count"),
        F.col("n_neg").alias("negative_tweet_count"),
        ratio("sum_p", "cnt_p").alias("avg_polarity"), ratio("sum_s", "cnt_s").alias("avg_subjectivity"),
        ratio("bot_sum_p", "bot_cnt_p").alias("avg_bot_polarity"),
        ratio("human_sum_p", "human_cnt_p").alias("avg_non_bot_polarity"),
        F.col("bot_n").alias("bot_tweet_count"), F.col("human_n").alias("non_bot_tweet_count"),
    )


MENTION_KEYS = ("candidate", "window_start", "window_date")
MENTION_SUMS = ("posts", "sum_p", "cnt_p")
MENTION_COUNTS = T.StructType([
    T.StructField("candidate", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_date", T.DateType()), T.StructField("posts", T.LongType()),
    T.StructField("sum_p", T.DoubleType()), T.StructField("cnt_p", T.LongType())])


def mention_partials(changes: DataFrame) -> DataFrame:
    """Posts and polarity sums per contender label and five-minute window."""
    window_start = F.timestamp_seconds(F.floor(F.col("date_time").cast("long") / 300) * 300)
    return (changes.where(F.col("date_time").isNotNull())
            .groupBy("candidate", window_start.alias("window_start"))
            .agg(F.sum("weight").alias("posts"), _weighted_sum("polarity").alias("sum_p"),
                 _weighted(F.col("polarity").isNotNull()).alias("cnt_p"))
            .withColumn("window_date", F.to_date("window_start")))


def merge_mention_counts(lines: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, target: str,
                         checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running post counts and polarity per contender and five-minute window.

    Late lines (days after their window) are merged into their window's stored group,
    so nothing is dropped; there is no watermark because the state is the stored table.
    """
    return _merge_changes(lines, gazetteer, lexicon, target, checkpoint, trigger_once, mention_partials,
                          MENTION_KEYS, MENTION_SUMS, "window_date")


def read_mention_counts(spark: SparkSession, target: str) -> DataFrame:
    t = merged_sums(spark, target, MENTION_COUNTS, "window_date")
    return t.select("candidate", "window_start", "posts",
                    F.when(F.col("cnt_p") > 0, F.col("sum_p") / F.col("cnt_p")).alias("avg_polarity"))
