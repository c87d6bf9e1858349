"""How talk about the contenders moves: surges of mentions, the tone of sentences about one
contender alone, and the shift in tone that comes with airings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import CALLOWAY_TERMS, TRUMBULL_TERMS
from adpulse.operators.reports import located
from adpulse.operators.rollups import airing_rollup
from adpulse.operators.sentiment import post_texts, score_sentences, split_sentences

# Below this share of its largest possible value, a determinant counts as zero.
SINGULAR = 1e-9


def mention_surges(staged: DataFrame, min_posts: int = 10, factor: float = 3, hours: int = 168) -> DataFrame:
    """Runs of hours in which posts about a contender surge, with their peak and main hashtag.

    An hour surges with at least ``min_posts`` posts and more than ``factor`` times the mean of
    the ``hours`` before it, empty ones included; the first ``hours`` of a label never do.  Posts
    are counted per hour first, so the windows only see one row for each hour.
    """
    posts = staged.where((F.col("candidate") != "none") & F.col("date_time").isNotNull()).select(
        "candidate", F.floor(F.unix_seconds("date_time") / 3600).alias("hour"), "hashtags")
    label = Window.partitionBy("candidate")
    by_hour = label.orderBy("hour")
    surging = (posts.groupBy("candidate", "hour").agg(F.count("*").alias("posts"))
               .withColumn("before", F.coalesce(F.sum("posts").over(by_hour.rangeBetween(-hours, -1)), F.lit(0)))
               .withColumn("age", F.col("hour") - F.min("hour").over(label))
               .where((F.col("posts") >= min_posts) & (F.col("posts") * hours > F.col("before") * factor)
                      & (F.col("age") >= hours))
               .select("candidate", "hour", "posts", (F.col("hour") - F.row_number().over(by_hour)).alias("run")))
    runs = surging.groupBy("candidate", "run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("posts").alias("posts"),
        F.max(F.struct("posts", (-F.col("hour")).alias("earliness"))).alias("peak"))
    hashtags = (posts.join(surging.select("candidate", "hour", "run"), ["candidate", "hour"])
                .select("candidate", "run", F.explode("hashtags").alias("hashtag"))
                .groupBy("candidate", "run", "hashtag").agg(F.count("*").alias("n"))
                .groupBy("candidate", "run").agg(F.min(F.struct(-F.col("n"), "hashtag"))["hashtag"].alias("top_hashtag")))

    def start(hour: Column) -> Column:
        return F.timestamp_seconds(hour * 3600)

    return runs.join(hashtags, ["candidate", "run"], "left").select(
        "candidate", start(F.col("first")).alias("surge_start"), start(F.col("last") + 1).alias("surge_end"), "posts",
        start(-F.col("peak.earliness")).alias("peak_hour"), F.col("peak.posts").alias("peak_posts"), "top_hashtag")


def tone_margin(staged: DataFrame, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean polarity of sentences about one contender alone, per market, and the difference.

    A post counts once in each market its id has.  Sentences are summed per post before
    the markets are joined.
    """
    def names(terms: tuple[str, ...]) -> Column:
        return F.lower("sentence").rlike("|".join(terms))

    sentences = (split_sentences(post_texts(staged), ["id"])
                 .withColumn("calloway", names(CALLOWAY_TERMS)).where(F.col("calloway") != names(TRUMBULL_TERMS)))
    scored = score_sentences(sentences, lexicon, ["id", "calloway"])
    sides = {"calloway": F.col("calloway"), "trumbull": ~F.col("calloway")}
    by_post = scored.groupBy("id").agg(
        *[F.count_if(about).alias(f"{name}_sentences") for name, about in sides.items()],
        *[F.sum(F.when(about, F.col("polarity"))).alias(f"{name}_total") for name, about in sides.items()])
    markets = located(posts).where(F.col("id").isNotNull()).select("id", "dma_name").distinct()
    summed = markets.join(by_post, "id").groupBy("dma_name").agg(
        *[F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in ("sentences", "total") for name in sides])
    means = [F.when(F.col(f"{name}_sentences") > 0, F.col(f"{name}_total") / F.col(f"{name}_sentences"))
             .alias(f"{name}_polarity") for name in sides]
    return (summed.select("dma_name", *[f"{name}_sentences" for name in sides], *means)
            .withColumn("tone_margin", F.col("calloway_polarity") - F.col("trumbull_polarity")))


def ad_effects(posts: DataFrame, airings: DataFrame) -> DataFrame:
    """How much one more pro or con airing shifts the polarity of posts in the same five minutes.

    Least squares for each contender label with a free constant for each market and day, so
    only slots of the same market and day are compared.  The fit needs nothing but sums:
    posts are summed per slot before they meet the airings, then per market and day, where
    the constant drops out.  Effects are null if the airings cannot tell them apart.
    """
    slot = ["dma_name", "candidate", "date", "five_minute_interval"]
    polarity = F.col("polarity")
    slots = (located(posts).where(F.col("date_time").isNotNull()).groupBy(*slot)
             .agg(F.count("*").alias("n"), F.sum(polarity).alias("y"), F.sum(polarity * polarity).alias("yy")))
    ads = airing_rollup(airings, buckets="floor").select(
        "dma_name", "candidate", F.col("ad_date").alias("date"), "five_minute_interval",
        F.col("pro_ads_count").alias("pro"), F.col("con_ads_count").alias("con"))
    n, y, pro, con = (F.col(c) for c in ("n", "y", "pro", "con"))
    sums = {"n": n, "y": y, "yy": F.col("yy"), "p": n * pro, "c": n * con, "pp": n * pro * pro, "pc": n * pro * con,
            "cc": n * con * con, "py": y * pro, "cy": y * con, "exposed": F.when(pro + con > 0, n).otherwise(0)}
    days = (slots.join(ads, slot, "left").fillna(0, ["pro", "con"]).groupBy("candidate", "dma_name", "date")
            .agg(*[F.sum(value).alias(name) for name, value in sums.items()]))
    within = [F.sum(F.col(a + b) - F.col(a) * F.col(b) / F.col("n")).alias(f"s_{a}{b}")
              for a, b in ("pp", "pc", "cc", "py", "cy", "yy")]
    fits = days.groupBy("candidate").agg(F.sum("n").alias("posts"), F.sum("exposed").alias("exposed_posts"),
                                         F.count("*").alias("market_days"), *within)
    pp, pc, cc, py, cy, yy = (F.col(f"s_{c}") for c in ("pp", "pc", "cc", "py", "cy", "yy"))
    free = F.col("posts") - F.col("market_days") - 2
    spread = pp * cc - pc * pc
    return (fits.withColumn("spread", F.when(spread > SINGULAR * pp * cc, spread))
            .withColumn("pro_effect", (cc * py - pc * cy) / F.col("spread"))
            .withColumn("con_effect", (pp * cy - pc * py) / F.col("spread"))
            .withColumn("noise", F.when(free >= 1, F.greatest(
                yy - F.col("pro_effect") * py - F.col("con_effect") * cy, F.lit(0.0)) / free))
            .select("candidate", "posts", "exposed_posts", "market_days", "pro_effect", "con_effect",
                    F.when(F.col("noise").isNotNull(), F.sqrt(F.col("noise") * cc / F.col("spread"))).alias("pro_error"),
                    F.when(F.col("noise").isNotNull(), F.sqrt(F.col("noise") * pp / F.col("spread"))).alias("con_error")))
