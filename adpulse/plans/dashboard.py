"""Dashboard jobs: both rollups, the ad-sentiment alignment and the reports beside it,
and ``dashboard_rebuild``, which rebuilds every dashboard table in dependency order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reports
from adpulse.operators import rollups as ru
from adpulse.operators import trends
from adpulse.operators.accounts import market_scores
from adpulse.operators.audiences import account_summaries, audience_overlap, telling_word_pairs
from adpulse.operators.echo import subject_echo
from adpulse.operators.exposure import on_screen, peak_effect
from adpulse.plans.airings import AIRING_SNAPSHOT_SQL
from adpulse.plans.common import airings, build_post_table, inputs, post_table_path, posts, staged_messages
from adpulse.schemas import AIRING_COLUMNS, POSTS
from adpulse.session import output_dir
from adpulse.sources.sinks import publish, replace_table
from adpulse.sources.tables import read_table


def airing_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airings per market, contender, day and nearest five-minute bucket (table replaced)."""
    rollup = ru.airing_rollup(airings(spark, tables_dir))
    return replace_table(rollup, output_dir(spark, tables_dir, "airing_rollup"))


def airing_rollup_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airing rollup on floor buckets, which line up with post buckets."""
    return ru.airing_rollup(airings(spark, tables_dir), buckets="floor")


def airing_rollup_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airing rollup with the legacy tone comparison."""
    return ru.airing_rollup(airings(spark, tables_dir), compare="greater")


def post_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post volume, tone and bot split per market, contender, day and bucket (table replaced)."""
    t = inputs(spark, tables_dir)
    rollup = ru.post_rollup(posts(spark, tables_dir), ru.distinct_scores(t.bot_scores))
    return replace_table(rollup, output_dir(spark, tables_dir, "post_rollup"))


def post_rollup_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rollup with the legacy market test and the per-market score join."""
    t = inputs(spark, tables_dir)
    table = posts(spark, tables_dir)
    scores = market_scores(t.bot_scores, table).select("screen_name", "score")
    return ru.post_rollup(table, scores, keep_blank=True)


def ad_sentiment_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: ad volume beside post sentiment per market, contender, day and five-minute
    bucket (floor buckets on both sides), written as the alignment table."""
    t = inputs(spark, tables_dir)
    post_side = ru.post_rollup(posts(spark, tables_dir), ru.distinct_scores(t.bot_scores))
    ad_side = ru.airing_rollup(airings(spark, tables_dir), buckets="floor")
    return replace_table(ru.alignment(post_side, ad_side), output_dir(spark, tables_dir, "alignment"))


def ad_sentiment_alignment_wide(spark: SparkSession, tables_dir: str, width: int = 15) -> DataFrame:
    """Ad volume beside post tone in wider buckets (15 minutes by default)."""
    t = inputs(spark, tables_dir)
    post_rows = ru.score_joined_posts(posts(spark, tables_dir), t.bot_scores)
    return ru.wide_alignment(airings(spark, tables_dir), post_rows, width)


def ad_sentiment_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and contender, post tone in buckets with and without ads."""
    t = inputs(spark, tables_dir)
    post_side = ru.post_rollup(posts(spark, tables_dir), ru.distinct_scores(t.bot_scores))
    ad_side = ru.airing_rollup(airings(spark, tables_dir), buckets="floor")
    return ru.correlation(ru.alignment(post_side, ad_side))


def market_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per market and day: airings by tone beside relevant located posts."""
    return reports.market_daily(airings(spark, tables_dir), posts(spark, tables_dir))


def candidate_share_by_market_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of voice per market and day."""
    return reports.share_of_voice(posts(spark, tables_dir))


def hourly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationwide hourly volume and tone per contender."""
    return reports.hourly_trend(posts(spark, tables_dir))


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate polarity percentiles per contender and day."""
    return reports.approx_quantiles(posts(spark, tables_dir))


def market_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in mean polarity per market and contender from the day before to the day after each debate."""
    return reports.sentiment_shift(posts(spark, tables_dir), read_table(spark, tables_dir, "debate_dates"))


def mention_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours in which talk about a contender surges, with peak and leading hashtag."""
    return trends.mention_surges(staged_messages(spark, tables_dir))


def market_tone_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which contender is spoken of more favourably per market, by sentences about one alone."""
    lexicon = inputs(spark, tables_dir).sentiment_lexicon
    return trends.tone_margin(staged_messages(spark, tables_dir), posts(spark, tables_dir), lexicon)


def ad_effect_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift in post polarity that comes with one more pro or con airing, per contender label."""
    return trends.ad_effects(posts(spark, tables_dir), airings(spark, tables_dir))


def ad_subject_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often posts mention each ad subject where and when such ads air, and elsewhere."""
    return subject_echo(airings(spark, tables_dir), posts(spark, tables_dir))


def airings_on_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ads were on screen per market and day, and how many ran at once."""
    return on_screen(airings(spark, tables_dir))


def ad_peak_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift in tone after a market's heaviest day of ads, against similar markets without ads."""
    return peak_effect(posts(spark, tables_dir), airings(spark, tables_dir))


def contender_audience_overlap(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Accounts per market that talk about each contender and about both, over the last ``days``.

    Stores a summary per market and day, from which any other span can be answered too.
    """
    summaries = replace_table(account_summaries(posts(spark, tables_dir)), output_dir(spark, tables_dir, "account_summaries"))
    return audience_overlap(summaries, days)


def contender_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that set posts about one contender apart from posts about the other."""
    return telling_word_pairs(staged_messages(spark, tables_dir))


def airing_post_response(spark: SparkSession, tables_dir: str, window_minutes: int = 30) -> DataFrame:
    """Post volume and tone in the half hour before and after each airing."""
    return reports.airing_response(airings(spark, tables_dir), posts(spark, tables_dir), window_minutes)


def account_market_spread(spark: SparkSession, tables_dir: str, min_markets: int = 2) -> DataFrame:
    """Accounts posting about the contenders from several markets on the same day."""
    return reports.account_market_spread(posts(spark, tables_dir), min_markets)


def airing_prime_slots(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Per market and station, the five-minute slots of the day that carry most airings."""
    return reports.prime_slots(airings(spark, tables_dir), top)


def airing_response_lift(spark: SparkSession, tables_dir: str, window_minutes: int = 30) -> DataFrame:
    """Per market and contender, how post volume after airings compares with before."""
    response = reports.airing_response(airings(spark, tables_dir), posts(spark, tables_dir), window_minutes)
    return reports.response_lift(response)


def _rebuild(spark: SparkSession, tables_dir: str, post_table: DataFrame) -> dict[str, DataFrame]:
    """Replace every dashboard table but the posts; the stored tables by folder name."""
    t = inputs(spark, tables_dir)
    done: dict[str, DataFrame] = {}

    def store(name: str, table: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        done[name] = replace_table(table, output_dir(spark, tables_dir, name), partition_by)
        return done[name]

    airing_table = store("airings", airings(spark, tables_dir), ("ad_date",)).select(*AIRING_COLUMNS)
    store("account_market_scores", market_scores(t.bot_scores, post_table))
    store("airing_rollup", ru.airing_rollup(airing_table))
    post_side = store("post_rollup", ru.post_rollup(post_table, ru.distinct_scores(t.bot_scores)))
    store("alignment", ru.alignment(post_side, ru.airing_rollup(airing_table, buckets="floor")))
    return done


def dashboard_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the post table, the airing table, the account-market scores, both rollups
    and the alignment, each from the stored output of the step before.

    Every table is replaced, never appended, so a rerun gives the same tables.  Returns
    the alignment table.
    """
    post_table = build_post_table(spark, tables_dir).select(*POSTS.fieldNames())
    return _rebuild(spark, tables_dir, post_table)["alignment"]


# Names under which dashboards open the tables, by the folder each is stored in.
PUBLISHED_NAMES = {
    "posts": "tweetdata",
    "airings": "addata",
    "account_market_scores": "user_dma_bot_scores",
    "airing_rollup": "addata_analysis",
    "post_rollup": "tweet_analysis",
    "alignment": "ad_sentiment_alignment",
}


def dashboard_tables_publish(spark: SparkSession, tables_dir: str,
                             names: Mapping[str, str] = MappingProxyType(PUBLISHED_NAMES)) -> DataFrame:
    """Bring the dashboard tables up to date and publish them under stable names.

    Returns one row per table, read by its name: rows, and first and last day.  A rerun
    replaces the tables and keeps the names; the post table is only built again when its
    inputs have changed.
    """
    posts_path = post_table_path(spark, tables_dir)
    publish(spark, names["posts"], posts_path, POSTS)
    for folder, table in _rebuild(spark, tables_dir, posts(spark, tables_dir)).items():
        publish(spark, names[folder], output_dir(spark, tables_dir, folder), table.schema)

    def facts(name: str) -> DataFrame:
        table = spark.table(name)
        day = next((F.col(c) for c in ("date", "ad_date", "tweet_date") if c in table.columns), F.lit(None)).cast("date")
        return table.agg(F.count("*").alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(
            F.lit(name).alias("table_name"), "row_count", "first_date", "last_date")

    return reduce(DataFrame.unionByName, [facts(names[folder]) for folder in PUBLISHED_NAMES])


# Reference SQL (DuckDB, input tables registered as views under their names), used to
# test the rollups above.

AIRING_ROLLUP_SQL = f"""
SELECT location AS dma_name, candidates AS candidate, ad_date, five_minute_interval,
  count(*) AS ad_count,
  CAST(count(*) FILTER (WHERE message = 'pro') AS BIGINT) AS pro_ads_count,
  CAST(count(*) FILTER (WHERE message = 'con') AS BIGINT) AS con_ads_count
FROM ({AIRING_SNAPSHOT_SQL}) s
GROUP BY location, candidates, ad_date, five_minute_interval
"""

AIRING_ROLLUP_FLOOR_SQL = f"""
SELECT location AS dma_name, candidates AS candidate, ad_date,
  CAST((hour(start_time) * 60 + minute(start_time)) // 5 AS INTEGER) AS five_minute_interval,
  count(*) AS ad_count,
  CAST(count(*) FILTER (WHERE message = 'pro') AS BIGINT) AS pro_ads_count,
  CAST(count(*) FILTER (WHERE message = 'con') AS BIGINT) AS con_ads_count
FROM ({AIRING_SNAPSHOT_SQL}) s
GROUP BY ALL
"""

AIRING_ROLLUP_AS_WRITTEN_SQL = f"""
SELECT location AS dma_name, candidates AS candidate, ad_date, five_minute_interval,
  count(*) AS ad_count,
  CAST(count(*) FILTER (WHERE message > 'pro') AS BIGINT) AS pro_ads_count,
  CAST(count(*) FILTER (WHERE message > 'con') AS BIGINT) AS con_ads_count
FROM ({AIRING_SNAPSHOT_SQL}) s
GROUP BY location, candidates, ad_date, five_minute_interval
"""
