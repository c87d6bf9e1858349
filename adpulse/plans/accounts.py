"""Jobs about accounts: heavy posters, bot-score loads and lookups, per-market scores,
bot shares, top posters, behaviour features and the learnt bot score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import accounts as acc
from adpulse.operators import reports
from adpulse.operators.audiences import posting_rhythm
from adpulse.operators.rollups import relevant_located
from adpulse.plans.common import inputs, posts, staged_messages
from adpulse.plans.posts import flat_labelled_timed
from adpulse.schemas import BOT_SCORES, SCORE_CATEGORIES
from adpulse.session import output_dir
from adpulse.sources.files import read_headerless_csv, write_text_list
from adpulse.sources.sinks import append_table, read_back, replace_table
from adpulse.sources.tables import INPUT_TABLES, read_table


def heavy_account_export(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    """Accounts with more than ``threshold`` enriched posts, written as a one-name-per-line
    list for the external bot scorer."""
    heavy = acc.heavy_accounts(posts(spark, tables_dir), threshold)
    stored = replace_table(heavy, output_dir(spark, tables_dir, "heavy_accounts"))
    write_text_list(stored, "user_screen_name", output_dir(spark, tables_dir, "heavy_accounts_list"),
                    mode="overwrite")
    return stored


def heavy_account_coverage(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    """Which heavy accounts already have a bot score."""
    t = inputs(spark, tables_dir)
    heavy = acc.heavy_accounts(posts(spark, tables_dir), threshold)
    return acc.heavy_coverage(heavy, t.bot_scores)


def account_market_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account, per-market bot scores (table replaced on each run)."""
    t = inputs(spark, tables_dir)
    scores = acc.market_scores(t.bot_scores, posts(spark, tables_dir))
    return replace_table(scores, output_dir(spark, tables_dir, "account_market_scores"))


def account_point_lookup(spark: SparkSession, tables_dir: str, screen_name: str | None = None) -> DataFrame:
    """The score rows of one account (exact name), or the whole score table."""
    scores = inputs(spark, tables_dir).bot_scores
    return scores if screen_name is None else scores.where(F.col("screen_name") == screen_name)


def bot_score_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """A reproducible preview: the first ``n`` score rows in a total order, with their rank."""
    scores = inputs(spark, tables_dir).bot_scores
    order = [F.col(c).asc_nulls_first() for c in ("screen_name", "score", *SCORE_CATEGORIES)]
    head = scores.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *scores.columns)


def account_posting_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strictly each busy account posts to a fixed rhythm, and to which."""
    return posting_rhythm(staged_messages(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load check: the row count of every input table."""
    counts = [read_table(spark, tables_dir, name).agg(F.count("*").alias("n"))
              .select(F.lit(name).alias("table_name"), "n") for name in INPUT_TABLES]
    union = counts[0]
    for df in counts[1:]:
        union = union.unionByName(df)
    return union


def bot_share_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of relevant located posts written by likely bot accounts, per market and contender."""
    t = inputs(spark, tables_dir)
    return acc.bot_share(relevant_located(posts(spark, tables_dir)), t.bot_scores)


def top_accounts_by_market(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The accounts posting most about the contenders in each market."""
    return reports.top_accounts(posts(spark, tables_dir), top)


def approx_distinct_accounts_by_market_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct posting accounts per market and day."""
    return reports.approx_accounts(posts(spark, tables_dir))


def bot_score_model(spark: SparkSession, tables_dir: str, min_posts: int = 20) -> DataFrame:
    """Learn bot scores from posting behaviour and predict one for every active account."""
    t = inputs(spark, tables_dir)
    features = acc.activity_features(flat_labelled_timed(spark, tables_dir))
    return acc.learn_bot_scores(features, t.bot_scores, min_posts)


def heavy_account_scores(spark: SparkSession, tables_dir: str, scorer: Callable[[str], dict],
                         threshold: int = 500, partitions: int = 8) -> DataFrame:
    """Send every heavy account (``@``-prefixed) to ``scorer`` and store the responses once,
    with the failures, so retried tasks never repeat calls for later readers."""
    heavy = acc.heavy_accounts(posts(spark, tables_dir), threshold)
    responses = acc.score_accounts(heavy, scorer, partitions)
    return replace_table(responses, output_dir(spark, tables_dir, "scorer_responses"))


def load_score_files(spark: SparkSession, files: str, table_path: str) -> DataFrame:
    """Append headerless score CSV files to the score table; returns the loaded row count
    of the whole table after the load, as a load check."""
    loaded = read_headerless_csv(spark, files, BOT_SCORES)
    append_table(loaded, table_path)
    return read_back(spark, table_path, BOT_SCORES).agg(F.count("*").alias("n"))


# Reference SQL (DuckDB, input tables registered as views under their names).

TABLE_ROW_COUNTS_SQL = """
SELECT 'message_lines' AS table_name, count(*) AS n FROM message_lines
UNION ALL SELECT 'ad_airings', count(*) FROM ad_airings
UNION ALL SELECT 'bot_scores', count(*) FROM bot_scores
UNION ALL SELECT 'gazetteer', count(*) FROM gazetteer
UNION ALL SELECT 'market_master', count(*) FROM market_master
UNION ALL SELECT 'market_crosswalk', count(*) FROM market_crosswalk
UNION ALL SELECT 'sentiment_lexicon', count(*) FROM sentiment_lexicon
"""

BOT_SCORE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY screen_name NULLS FIRST, score NULLS FIRST,
    content_classification NULLS FIRST, temporal_classification NULLS FIRST,
    network_classification NULLS FIRST, friend_classification NULLS FIRST,
    sentiment_classification NULLS FIRST, user_classification NULLS FIRST) AS INTEGER) AS rank, *
FROM bot_scores
QUALIFY rank <= 100
"""

ACCOUNT_POINT_LOOKUP_SQL = "SELECT * FROM bot_scores"
