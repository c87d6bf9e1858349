"""Dashboard rollups per market, contender, day and five-minute bucket, and the
ad-sentiment alignment built from them.

Posts are pre-aggregated per (group, account) before they meet the bot scores, so the
score join handles one row per account and group rather than one per post, and a very
active account costs one row per group it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.times import floor_bucket
from adpulse.operators.posts import RELEVANT_LABELS
from adpulse.schemas import AIRING_ROLLUP_KEYS, POST_ROLLUP_KEYS

BOT_THRESHOLD = 0.4

AD_COUNTS = ("ad_count", "pro_ads_count", "con_ads_count")
POST_COUNTS = ("tweetcount", "positive_tweet_count", "negative_tweet_count", "bot_tweet_count",
               "non_bot_tweet_count")

ALIGNMENT_COLUMNS = ("dma_name", "candidate", "date", "five_minute_interval", "ad_count",
                     "pro_ads_count", "con_ads_count", "tweetcount", "positive_tweet_count",
                     "negative_tweet_count", "avg_polarity", "avg_subjectivity", "avg_bot_polarity",
                     "avg_non_bot_polarity", "bot_tweet_count", "non_bot_tweet_count")


def tone_counts(message, compare: str = "equal") -> list:
    """``pro_ads_count`` and ``con_ads_count`` expressions.

    ``compare="equal"`` counts messages equal to ``pro`` / ``con``; ``"greater"`` is the
    legacy string comparison (greater than ``pro`` / ``con`` in code-point order).
    """
    if compare == "greater":
        pro, con = message > F.lit("pro"), message > F.lit("con")
    else:
        pro, con = message == F.lit("pro"), message == F.lit("con")
    return [F.count_if(F.coalesce(pro, F.lit(False))).alias("pro_ads_count"),
            F.count_if(F.coalesce(con, F.lit(False))).alias("con_ads_count")]


def airing_rollup(airings: DataFrame, buckets: str = "nearest", compare: str = "equal") -> DataFrame:
    """Airings per market, contender, day and five-minute bucket, with tone counts.

    ``buckets="floor"`` re-buckets the start time by floor division, the form that lines
    up with post buckets.  Null keys form their own groups.
    """
    bucket = (floor_bucket(F.col("start_time"), 5) if buckets == "floor"
              else F.col("five_minute_interval"))
    keyed = airings.select(F.col("location").alias("dma_name"), F.col("candidates").alias("candidate"),
                           "ad_date", bucket.alias("five_minute_interval"), "message")
    return keyed.groupBy(*AIRING_ROLLUP_KEYS).agg(F.count("*").alias("ad_count"),
                                                  *tone_counts(F.col("message"), compare))


def relevant_located(posts: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Posts about the contenders that have a market (non-blank unless ``keep_blank``)."""
    relevant = posts.where(F.col("candidate").isin(*RELEVANT_LABELS))
    if keep_blank:
        return relevant.where(F.col("dma_name").isNotNull())
    return relevant.where(F.trim(F.col("dma_name")) != "")


def _per_account(posts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Partial sums per (keys, account): the measures that add up across accounts."""
    p = F.col("polarity")
    return posts.groupBy(*keys, "user_screen_name").agg(
        F.count("*").alias("n"),
        F.count_if(p > 0).alias("n_pos"),
        F.count_if(p < 0).alias("n_neg"),
        F.sum(p).alias("sum_p"),
        F.count(p).alias("cnt_p"),
        F.sum("subjectivity").alias("sum_s"),
        F.count("subjectivity").alias("cnt_s"),
    )


def post_rollup(posts: DataFrame, account_scores: DataFrame, keep_blank: bool = False,
                threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Post volume, tone and bot split per market, contender, day and five-minute bucket.

    ``account_scores`` holds ``(screen_name, score)`` rows; an account matching k rows
    counts k times, one with none counts once with a null score.  A score of exactly
    ``threshold`` (or null) is in neither class.  Score rows are counted per account first, so
    posts meet one row per account however many scores it has.
    """
    keyed = relevant_located(posts, keep_blank).withColumnRenamed("date", "tweet_date")
    partial = _per_account(keyed, POST_ROLLUP_KEYS)
    scores = account_scores.groupBy(F.col("screen_name").alias("user_screen_name")).agg(
        F.count("*").alias("every"), F.count_if(F.col("score") > threshold).alias("bot"),
        F.count_if(F.col("score") < threshold).alias("human"))
    joined = partial.join(scores, "user_screen_name", "left").withColumn("every", F.coalesce("every", F.lit(1)))

    def part(times, c):
        return F.sum(F.when(F.col(times) > 0, F.col(times) * F.col(c)))

    out = joined.groupBy(*POST_ROLLUP_KEYS).agg(
        part("every", "n").alias("tweetcount"),
        part("every", "n_pos").alias("positive_tweet_count"),
        part("every", "n_neg").alias("negative_tweet_count"),
        (part("every", "sum_p") / part("every", "cnt_p")).alias("avg_polarity"),
        (part("every", "sum_s") / part("every", "cnt_s")).alias("avg_subjectivity"),
        (part("bot", "sum_p") / part("bot", "cnt_p")).alias("avg_bot_polarity"),
        (part("human", "sum_p") / part("human", "cnt_p")).alias("avg_non_bot_polarity"),
        F.coalesce(part("bot", "n"), F.lit(0)).alias("bot_tweet_count"),
        F.coalesce(part("human", "n"), F.lit(0)).alias("non_bot_tweet_count"),
    )
    return out


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Distinct ``(screen_name, score)`` pairs of the score table."""
    return scores.select("screen_name", "score").distinct()


def alignment(post_side: DataFrame, ad_side: DataFrame) -> DataFrame:
    """Ad volume beside post sentiment per market, contender, day and bucket.

    Groups with a null key are left out on both sides; a key present on one side only
    gets 0 counts and null means for the other.  Both inputs are already aggregated,
    so the full outer join moves only group rows.
    """
    keys = ["dma_name", "candidate", "date", "five_minute_interval"]
    posts = post_side.withColumnRenamed("tweet_date", "date").dropna(subset=keys)
    ads = ad_side.withColumnRenamed("ad_date", "date").dropna(subset=keys)
    joined = ads.join(posts, keys, "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in AD_COUNTS + POST_COUNTS}
    return joined.withColumns(counts).select(*ALIGNMENT_COLUMNS)


def wide_alignment(airings: DataFrame, post_rows: DataFrame, width: int = 15) -> DataFrame:
    """Ad volume beside post tone per market, contender, day and ``width``-minute bucket."""
    keys = ["dma_name", "candidate", "date", "bucket"]
    ads = (airings.select(F.col("location").alias("dma_name"), F.col("candidates").alias("candidate"),
                          F.col("ad_date").alias("date"), floor_bucket(F.col("start_time"), width).alias("bucket"),
                          "message")
           .groupBy(*keys).agg(F.count("*").alias("ad_count"), *tone_counts(F.col("message")))
           .dropna(subset=keys))
    p = F.col("polarity")
    posts = (post_rows.select("dma_name", "candidate", "date",
                              floor_bucket(F.col("date_time"), width).alias("bucket"), "polarity", "subjectivity")
             .groupBy(*keys).agg(F.count("*").alias("tweetcount"),
                                 F.count_if(p > 0).alias("positive_tweet_count"),
                                 F.count_if(p < 0).alias("negative_tweet_count"),
                                 F.avg(p).alias("avg_polarity"),
                                 F.avg("subjectivity").alias("avg_subjectivity"))
             .dropna(subset=keys))
    joined = ads.join(posts, keys, "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
              for c in ("ad_count", "pro_ads_count", "con_ads_count", "tweetcount",
                        "positive_tweet_count", "negative_tweet_count")}
    return joined.withColumns(counts).select(
        *keys, "ad_count", "pro_ads_count", "con_ads_count", "tweetcount", "positive_tweet_count",
        "negative_tweet_count", "avg_polarity", "avg_subjectivity")


def score_joined_posts(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """The post rows the post rollup aggregates: relevant, located, joined to distinct
    (screen_name, score) pairs (k matches give k rows)."""
    pairs = distinct_scores(scores).select(F.col("screen_name").alias("user_screen_name"), "score")
    return relevant_located(posts).join(pairs, "user_screen_name", "left")


def correlation(aligned: DataFrame) -> DataFrame:
    """Per market and contender: buckets with posts, how many had ads, mean polarity with
    and without ads, and the Pearson correlation of ad count with mean polarity."""
    rows = aligned.where(F.col("tweetcount") > 0)
    with_ads = F.col("ad_count") > 0
    a = F.col("ad_count").cast("double")
    stats = rows.groupBy("dma_name", "candidate").agg(
        F.count("*").alias("n_buckets"),
        F.count_if(with_ads).alias("buckets_with_ads"),
        F.avg(F.when(with_ads, F.col("avg_polarity"))).alias("mean_polarity_with_ads"),
        F.avg(F.when(F.col("ad_count") == 0, F.col("avg_polarity"))).alias("mean_polarity_without_ads"),
        F.covar_pop(a, F.col("avg_polarity")).alias("cov"),
        F.var_pop(a).alias("var_a"),
        F.var_pop("avg_polarity").alias("var_p"),
    )
    valid = (F.col("n_buckets") >= 2) & (F.col("var_a") > 0) & (F.col("var_p") > 0)
    corr = F.when(valid, F.col("cov") / F.sqrt(F.col("var_a") * F.col("var_p")))
    return stats.select("dma_name", "candidate", "n_buckets", "buckets_with_ads", "mean_polarity_with_ads",
                        "mean_polarity_without_ads", corr.alias("corr_ads_polarity"))
