"""Whether posts take up the subjects that ads raise, where those ads air and elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import strip_white_space

WORD = r"[\p{L}\p{Nd}]+"


def ad_subjects(airings: DataFrame) -> DataFrame:
    """``(location, ad_date, subject)``: each subject once per row of ``airings``.

    Subjects are the comma-separated parts of the ``subjects`` text, lower-cased and trimmed.
    """
    parts = F.transform(F.split("subjects", ","), lambda s: strip_white_space(F.lower(s)))
    return airings.select("location", "ad_date", F.explode(F.array_distinct(F.filter(parts, lambda s: s != ""))).alias("subject"))


def _whole_phrase(text: Column, phrase: Column) -> Column:
    """Whether ``text`` has ``phrase`` with no letter or digit directly before or after it."""
    literal = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.rlike(text, F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), literal, F.lit(r"(?![\p{L}\p{Nd}])")))


def phrase_mentions(posts: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., phrase, mentions)``: how many ``posts`` have each of the ``phrases`` in their ``text``.

    All phrases are looked up at once: a text that has a phrase has each of the phrase's words as
    a word of its own, so posts meet phrases by their longest word, and only those that
    meet are searched.  Phrases without a word are searched in every post.  The list of phrases
    is sent to every task: posts have a row per word here, which must neither be sent nor shuffled.
    """
    words = lambda text: F.regexp_extract_all(text, F.lit(f"({WORD})"))
    longest = F.reduce(words(F.col("phrase")), F.lit(""), lambda best, w: F.when(F.length(w) > F.length(best), w).otherwise(best))
    sought = phrases.select("phrase").distinct().withColumn("word", longest)
    texts = posts.where(F.col("text").isNotNull()).select(*keys, F.lower("text").alias("text"))
    entries = texts.withColumn("word", F.explode(F.array_distinct(F.concat(words(F.col("text")), F.array(F.lit(""))))))
    return (entries.join(F.broadcast(sought), "word").where(_whole_phrase(F.col("text"), F.col("phrase")))
            .groupBy(*keys, "phrase").agg(F.count("*").alias("mentions")))


def subject_echo(airings: DataFrame, posts: DataFrame) -> DataFrame:
    """Per ad subject: airings, and how many posts mention it where and when such ads air
    (``exposed``) and elsewhere (``other``).

    ``airings`` count with a market and day, ``posts`` with a market (``dma_name``) and ``date``.  A post
    is exposed to a subject if an airing with it ran in the post's market on its day,
    whatever the contender.  Posts are summed per market and day before they meet subjects, and
    airings and mentions are added up per subject, market and day rather than joined.
    """
    raised = ad_subjects(airings.where(F.col("location").isNotNull() & F.col("ad_date").isNotNull()))
    keys = ["dma_name", "date"]
    aired = (raised.groupBy("subject", F.col("location").alias("dma_name"), F.col("ad_date").alias("date"))
             .agg(F.count("*").alias("airings"), F.lit(0).cast("long").alias("mentions")))
    placed = posts.where((F.trim("dma_name") != "") & F.col("date").isNotNull()).select(*keys, "text")
    days = placed.groupBy(*keys).agg(F.count("*").alias("posts"))
    mentioned = (phrase_mentions(placed, raised.select(F.col("subject").alias("phrase")), keys)
                 .select(F.col("phrase").alias("subject"), *keys, F.lit(0).cast("long").alias("airings"), "mentions"))
    met = (aired.unionByName(mentioned).groupBy("subject", *keys)
           .agg(F.sum("airings").alias("airings"), F.sum("mentions").alias("mentions")).join(days, keys, "left"))
    exposed = lambda c: F.coalesce(F.sum(F.when(F.col("airings") > 0, F.col(c))), F.lit(0))
    total = days.agg(F.coalesce(F.sum("posts"), F.lit(0))).scalar()
    share = lambda kind: F.when(F.col(f"{kind}_posts") > 0, F.col(f"{kind}_mentions") / F.col(f"{kind}_posts")).alias(f"{kind}_share")
    return (met.groupBy("subject")
            .agg(F.sum("airings").alias("airings"), exposed("posts").alias("exposed_posts"),
                 exposed("mentions").alias("exposed_mentions"), F.sum("mentions").alias("mentions"))
            .select("*", (total - F.col("exposed_posts")).alias("other_posts"), (F.col("mentions") - F.col("exposed_mentions")).alias("other_mentions"))
            .select("subject", "airings", "exposed_posts", "exposed_mentions", share("exposed"), "other_posts", "other_mentions", share("other")))
