"""How long ads were on screen, and what followed their heaviest day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.reports import located
from adpulse.operators.ranking import top_k

CONTENDERS = ("calloway", "trumbull")
DAY_SECONDS = 86_400


def on_screen(airings: DataFrame) -> DataFrame:
    """Per market and UTC day: airings on screen, seconds with any ad and with ads of both
    contenders, and the most ads at once with the first second that had so many.

    An airing is on screen from ``start_time`` up to, not including, ``end_time``, and counts once per
    market.  It is cut at midnight.  Starts and ends are summed per second, so a market's day
    has at most one row for each second to run through, however many ads it has.
    """
    second = lambda c: F.col(c).cast("long")
    spots = (airings.where(F.col("location").isNotNull() & (F.col("start_time") < F.col("end_time")))
             .groupBy("id", F.col("location").alias("dma_name"))
             .agg(F.min(F.struct(second("start_time").alias("start"), second("end_time").alias("end"), "candidates")).alias("a"))
             .select("dma_name", "a.*"))
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY_SECONDS), F.floor((F.col("end") - 1) / DAY_SECONDS))).alias("day")
    cut = (spots.select("*", day)
           .withColumn("start", F.greatest("start", F.col("day") * DAY_SECONDS))
           .withColumn("end", F.least("end", (F.col("day") + 1) * DAY_SECONDS)))
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    labelled = lambda name: F.sum(F.when(F.col("candidates") == name, F.col("change")).otherwise(0)).alias(name)
    changes = (cut.select("dma_name", "day", "candidates", F.explode(F.array(event("start", 1), event("end", -1))).alias("e"))
               .select("dma_name", "day", "candidates", "e.*").groupBy("dma_name", "day", "at")
               .agg(F.sum("change").alias("ads"), F.count_if(F.col("change") == 1).alias("begun"), *map(labelled, CONTENDERS)))
    in_day = Window.partitionBy("dma_name", "day").orderBy("at")
    running = changes.select("dma_name", "day", "at", "begun", (F.lead("at").over(in_day) - F.col("at")).alias("seconds"),
                             *[F.sum(c).over(in_day).alias(c) for c in ("ads", *CONTENDERS)])
    lasting = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("seconds"))), F.lit(0)).alias
    both = (F.col("calloway") > 0) & (F.col("trumbull") > 0)
    return (running.groupBy("dma_name", "day").agg(
        F.sum("begun").alias("airings"), lasting(F.col("ads") > 0)("ad_seconds"), lasting(both)("contest_seconds"),
        F.max(F.struct("ads", -F.col("at"))).alias("peak"))
        .select("dma_name", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "airings", "ad_seconds", "contest_seconds",
                F.col("peak.ads").alias("peak_airings"), F.timestamp_seconds(-F.col("peak.col2")).alias("peak_start")))


def peak_effect(posts: DataFrame, airings: DataFrame, days: int = 14, peers: int = 5) -> DataFrame:
    """Change of post polarity after a market's heaviest day of ads for a contender, against the
    change in similar markets without such ads.

    The ``days`` before the peak are compared with as many from it on.  Peers have posts in both
    periods and no such ad in either; the closest ``peers`` in daily balance of good and bad
    posts before the peak are taken.  Posts and airings are summed per market and day first, so
    markets are compared by their daily sums.
    """
    labelled = F.col("candidate").isin(*CONTENDERS)
    good = F.when(F.col("polarity") > 1e-6, 1).when(F.col("polarity") < -1e-6, -1).otherwise(0)
    daily = (located(posts).where(labelled & F.col("date").isNotNull()).groupBy("dma_name", "candidate", "date")
             .agg(F.count("*").alias("posts"), F.sum("polarity").alias("total"), F.sum(good).alias("balance")))
    ads = (airings.where(F.col("location").isNotNull() & F.col("ad_date").isNotNull() & F.col("candidates").isin(*CONTENDERS))
           .groupBy(F.col("location").alias("dma_name"), F.col("candidates").alias("candidate"), F.col("ad_date").alias("date"))
           .agg(F.count("*").alias("ads")))
    peaks = (ads.groupBy("dma_name", "candidate").agg(F.max(F.struct("ads", -F.unix_date("date"))).alias("top"))
             .select("dma_name", "candidate", F.date_from_unix_date(-F.col("top.col2")).alias("peak_date")))
    offset = F.datediff("date", "peak_date")
    near = (offset >= -days) & (offset < days)

    # Every market's change around each peak day that some market has for the contender.
    moments = peaks.select("candidate", "peak_date").distinct()
    part = lambda c, after: F.sum(F.when((offset >= 0) == F.lit(after), F.col(c)))
    moved = (daily.join(moments, "candidate").where(near).groupBy("candidate", "peak_date", "dma_name")
             .agg(part("posts", False).alias("posts_before"), part("posts", True).alias("posts_after"),
                  (part("total", True) / part("posts", True) - part("total", False) / part("posts", False)).alias("change"),
                  F.map_from_entries(F.collect_list(F.when(offset < 0, F.struct(offset, "balance")))).alias("balance"))
             .where(F.col("posts_before").isNotNull() & F.col("posts_after").isNotNull()))
    advertised = ads.join(moments, "candidate").where(near).select("candidate", "peak_date", "dma_name").distinct()
    own = moved.join(peaks, ["candidate", "peak_date", "dma_name"], "left_semi")
    others = (moved.join(advertised, ["candidate", "peak_date", "dma_name"], "left_anti")
              .select("candidate", "peak_date", F.col("dma_name").alias("peer"), F.col("change").alias("peer_change"), F.col("balance").alias("peer_balance")))
    on_day = lambda column, day: F.coalesce(F.element_at(column, day), F.lit(0))
    distance = F.aggregate(F.sequence(F.lit(-days), F.lit(-1)), F.lit(0).cast("long"), lambda total, day: total + F.pow(
        on_day(F.col("balance"), day) - on_day(F.col("peer_balance"), day), F.lit(2)).cast("long"))
    pairs = own.join(others, ["candidate", "peak_date"]).where(F.col("peer") != F.col("dma_name")).withColumn("distance", distance)
    closest = top_k(pairs, ["dma_name", "candidate"], [F.col("distance"), F.col("peer")], peers, salt_by=["peer"])
    return (closest.groupBy("dma_name", "candidate", "peak_date", "posts_before", "posts_after", F.col("change").alias("polarity_change"))
            .agg(F.count("*").alias("peers"), F.avg("peer_change").alias("peer_change"))
            .withColumn("effect", F.col("polarity_change") - F.col("peer_change")))
