"""The ad feed: time parsing, campaign window, contender labels, crosswalk upkeep and the
typed airing snapshot.

The crosswalk (feed spelling -> master market name) is a small hand-kept dimension, so
every join with it is a hash join against a broadcast copy, chosen by the planner's
size check; the feed itself is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import feed_candidate_label
from adpulse.functions.times import bucket_columns, parse_feed_time
from adpulse.schemas import AIRING_COLUMNS

TIME_COLUMNS = ("start_time", "end_time", "date_created")

# The campaign window the dashboards cover (UTC, inclusive).
CAMPAIGN_START = "2016-10-01 00:00:00"
CAMPAIGN_END = "2016-12-31 23:59:59"


def parse_times(feed: DataFrame) -> DataFrame:
    """Feed times as whole-second UTC timestamps (null for anything unreadable)."""
    return feed.withColumns({c: parse_feed_time(F.col(c)) for c in TIME_COLUMNS})


def time_parts(feed: DataFrame) -> DataFrame:
    """``(id, start_time, end_time, date_created, ad_date, hours, minutes)``."""
    parsed = parse_times(feed)
    return parsed.select(
        "id", *TIME_COLUMNS,
        F.to_date("start_time").alias("ad_date"),
        F.hour("start_time").alias("hours"),
        F.minute("start_time").alias("minutes"),
    )


def within_window(feed: DataFrame, start: str = CAMPAIGN_START, end: str = CAMPAIGN_END) -> DataFrame:
    """Feed rows (unchanged text) whose start time lies in ``[start, end]``."""
    ts = parse_feed_time(F.col("start_time"))
    return feed.where(ts.between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))))


def label_candidates(feed: DataFrame) -> DataFrame:
    """``(id, candidates, candidate)``: the contender label of each airing."""
    return feed.select("id", "candidates", feed_candidate_label(F.col("candidates")).alias("candidate"))


def distinct_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk with repeated rows removed."""
    return crosswalk.select("addata_dma", "masterdata_dma").distinct()


def annotate(feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``(id, location, masterdata_dma)``: each airing beside every master name its spelling maps to."""
    cw = distinct_crosswalk(crosswalk)
    return (feed.join(cw, feed["location"] == cw["addata_dma"], "left")
            .select("id", "location", "masterdata_dma"))


def renames(feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``(old_location, new_location)``: per airing, each rename the crosswalk would make."""
    cw = distinct_crosswalk(crosswalk)
    return (feed.join(cw, (feed["location"] == cw["addata_dma"]) & (cw["masterdata_dma"] != feed["location"]))
            .select(F.col("location").alias("old_location"), F.col("masterdata_dma").alias("new_location")))


def apply_crosswalk(feed: DataFrame, crosswalk: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Replace feed spellings by master names (one row per distinct master of a spelling).

    ``keep_unmatched`` leaves unmapped spellings unchanged; otherwise they become null.
    """
    cw = distinct_crosswalk(crosswalk)
    joined = feed.join(cw, feed["location"] == cw["addata_dma"], "left")
    fallback = F.col("location") if keep_unmatched else F.lit(None).cast("string")
    new_location = F.when(F.col("addata_dma").isNotNull(), F.col("masterdata_dma")).otherwise(fallback)
    return joined.select(*[new_location.alias(c) if c == "location" else F.col(c) for c in feed.columns])


def unmatched_markets(feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Feed spellings no crosswalk row covers, with their airings and start-time range."""
    cw = crosswalk.select(F.col("addata_dma").alias("location")).distinct()
    return (feed.where(F.col("location").isNotNull())
            .join(cw, "location", "left_anti")
            .withColumn("start", parse_feed_time(F.col("start_time")))
            .groupBy("location").agg(
                F.count("*").alias("airings"),
                F.min("start").alias("first_start"),
                F.max("start").alias("last_start"),
            ))


def snapshot(feed: DataFrame, crosswalk: DataFrame, race: str = "PRES", rounding: str = "nearest") -> DataFrame:
    """The typed airing table: one race, master market names, parsed times, contender
    label, whole-number cycle, ``ad_date`` and rounded minute buckets.

    One scan of the feed and a broadcast crosswalk join; no shuffle.
    """
    one_race = feed.where(F.col("race") == race)
    mapped = apply_crosswalk(one_race, crosswalk, keep_unmatched=False)
    typed = (parse_times(mapped)
             .withColumn("candidates", feed_candidate_label(F.col("candidates")))
             .withColumn("cycle", F.trim(F.col("cycle")).try_cast("int")))
    return (typed.withColumns(bucket_columns(F.col("start_time"), rounding))
            .withColumn("ad_date", F.to_date("start_time"))
            .select(*AIRING_COLUMNS))


def rejects(feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``(id, location, race, problems)`` for feed rows with unreadable times, missing or
    unmapped markets, or no contender label (any race; the snapshot is unaffected)."""
    known = crosswalk.select(F.col("addata_dma").alias("_known")).distinct()
    flagged = feed.join(known, feed["location"] == known["_known"], "left")
    missing = F.col("location").isNull() | (F.trim(F.col("location")) == "")
    checks = [
        F.when(parse_feed_time(F.col("start_time")).isNull(), F.lit("start_time_unparsed")),
        F.when(parse_feed_time(F.col("end_time")).isNull(), F.lit("end_time_unparsed")),
        F.when(missing, F.lit("location_missing")),
        F.when(~missing & F.col("_known").isNull(), F.lit("location_unmapped")),
        F.when(feed_candidate_label(F.col("candidates")).isNull(), F.lit("candidate_unlabelled")),
    ]
    problems = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (flagged.select("id", "location", "race", problems.alias("problems"))
            .where(F.size("problems") > 0))
