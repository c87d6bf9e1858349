"""Who talks about the contenders, how regularly, and in which words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import CALLOWAY_TERMS, TRUMBULL_TERMS, mention_label
from adpulse.operators.reports import located
from adpulse.operators.sentiment import SENTENCE_PATTERN, TOKEN_PATTERN, post_texts

CONTENDERS = ("calloway", "trumbull")
SKETCH_SIZE = 12  # log2 of the accounts a sketch keeps; below that counts are exact


def account_summaries(posts: DataFrame) -> DataFrame:
    """``(dma_name, date, calloway, trumbull)``: per market and day, a sketch of the accounts that
    post about each contender.  Sketches can be merged and intersected later.

    Each account first becomes one row per market and day, and those rows meet before they are
    sketched, so there is one sketch per market and day and not one in every task that has posts of it.
    """
    rows = located(posts).where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
    about = [F.max(F.coalesce(F.col("candidate").isin(name, "both"), F.lit(False))).alias(name) for name in CONTENDERS]
    users = rows.groupBy("dma_name", "date", "user_id").agg(*about).repartition("dma_name", "date")
    return users.groupBy("dma_name", "date").agg(
        *[F.theta_sketch_agg(F.when(F.col(name), F.col("user_id")), SKETCH_SIZE).alias(name) for name in CONTENDERS])


def audience_overlap(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per market and day, about how many accounts posted about each contender and about both in
    the ``days`` that end with it.  Only ``account_summaries`` are read, never posts."""
    latest = summaries.agg(F.max("date")).scalar()
    spans = (summaries.withColumn("last_day", F.explode(F.sequence("date", F.date_add("date", days - 1))))
             .where(F.col("last_day") <= latest).groupBy("dma_name", "last_day")
             .agg(*[F.theta_union_agg(name, SKETCH_SIZE).alias(name) for name in CONTENDERS]))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return spans.select("dma_name", "last_day", *[count(F.col(name)).alias(f"{name}_accounts") for name in CONTENDERS],
                        count(F.theta_intersection(*CONTENDERS)).alias("shared_accounts"))


def posting_rhythm(staged: DataFrame, min_times: int = 20, min_days: int = 10, longest: int = 120) -> DataFrame:
    """How strictly each account posts to a fixed rhythm: ``(user_screen_name, times, period_minutes,
    strength)``.

    An account's distinct posting times are points on a circle that is run through once every
    p minutes.  The strength of p is the distance of their mean from the centre: 1 if all fall on
    one point, near 0 if they spread evenly.  The strongest p from 1 to ``longest`` counts, and of
    those as strong the largest.  Only sums are shuffled, so an account's times are never gathered.
    """
    times = (staged.where(F.col("user_screen_name").isNotNull() & F.col("date_time").isNotNull())
             .select("user_screen_name", F.col("date_time").cast("long").alias("at")).distinct())
    active = (times.groupBy("user_screen_name", F.floor(F.col("at") / 86_400).alias("day")).agg(F.count("*").alias("times"))
              .groupBy("user_screen_name").agg(F.sum("times").alias("times"), F.count("*").alias("days"))
              .where((F.col("times") >= min_times) & (F.col("days") >= min_days)).drop("days"))
    period = F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("period")
    angle = 2 * F.pi() * F.pmod(F.col("at"), F.col("period") * 60) / (F.col("period") * 60)
    sums = (times.join(active, "user_screen_name").select("user_screen_name", "times", "at", period)
            .groupBy("user_screen_name", "times", "period").agg(F.sum(F.cos(angle)).alias("x"), F.sum(F.sin(angle)).alias("y")))
    strength = F.least(F.hypot("x", "y") / F.col("times"), F.lit(1.0))
    found = sums.groupBy("user_screen_name", "times").agg(
        F.collect_list(F.struct("period", strength.alias("strength"))).alias("periods"))  # one for each period
    best = F.array_max("periods.strength")
    return (found.withColumn("strength", best)
            .select("user_screen_name", "times",
                    F.array_max(F.transform(F.filter("periods", lambda p: p["strength"] >= F.col("strength") - 1e-6), lambda p: p["period"])).alias("period_minutes"),
                    "strength"))


def telling_word_pairs(staged: DataFrame) -> DataFrame:
    """Pairs of successive words that set posts about one contender apart from those about the
    other: ``(pair, calloway_posts, trumbull_posts, contrast)``.

    ``contrast`` is the difference of the two log-odds of a pair in units of its standard error: far
    above 0 for pairs typical of calloway posts, far below for trumbull posts.  Pairs with a
    contender's name are left out.  Pairs are made inside each post, so only counts are shuffled.
    """
    posts = post_texts(staged).withColumn("label", mention_label(F.col("text"))).where(F.col("label").isin(*CONTENDERS))
    totals = posts.agg(*[F.count_if(F.col("label") == name) for name in CONTENDERS]).first()
    named = "|".join((*CALLOWAY_TERMS, *TRUMBULL_TERMS))
    tokens = lambda sentence: F.regexp_extract_all(F.lower(sentence), F.lit(TOKEN_PATTERN), 0)
    follow = lambda words: F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", F.get(words, i), w))
    pairs = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(SENTENCE_PATTERN), 0), lambda s: follow(tokens(s))))
    counts = (posts.select("label", F.explode(F.array_distinct(pairs)).alias("pair")).where(~F.col("pair").rlike(named))
              .groupBy("pair").agg(*[F.count_if(F.col("label") == name).alias(f"{name}_posts") for name in CONTENDERS]))
    has = [F.col(f"{name}_posts") + 0.5 for name in CONTENDERS]
    lacks = [F.lit(total) - F.col(f"{name}_posts") + 0.5 for name, total in zip(CONTENDERS, totals)]
    odds = [F.log(h / l) for h, l in zip(has, lacks)]
    return counts.withColumn("contrast", (odds[0] - odds[1]) / F.sqrt(sum((1 / x for x in [*has, *lacks]), F.lit(0.0))))
