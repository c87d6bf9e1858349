"""Reports over the post and airing tables: trends, shares, top-k lists, coverage,
approximate summaries and the per-airing post response.

All are grouped aggregations with partial (map-side) aggregation; the top-k reports
aggregate first and rank only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.posts import RELEVANT_LABELS
from adpulse.operators.ranking import ranked as _ranked
from adpulse.operators.ranking import top_k


def _global_top(df: DataFrame, order: list, top: int) -> DataFrame:
    """The first ``top`` rows in ``order`` with their rank; a distributed top-k, then a
    rank over at most ``top`` rows."""
    head = df.orderBy(*order).limit(top)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def located(posts: DataFrame) -> DataFrame:
    return posts.where(F.trim(F.col("dma_name")) != "")


def hourly_trend(posts: DataFrame) -> DataFrame:
    """Nationwide hourly volume and tone per contender label."""
    p = F.col("polarity")
    return (posts.where(F.col("date_time").isNotNull())
            .groupBy("candidate", F.date_trunc("hour", "date_time").alias("hour"))
            .agg(F.count("*").alias("posts"), F.count_if(p > 0).alias("positive_posts"),
                 F.count_if(p < 0).alias("negative_posts"), F.avg(p).alias("avg_polarity"),
                 F.avg("subjectivity").alias("avg_subjectivity")))


def share_of_voice(posts: DataFrame) -> DataFrame:
    """Each contender's relevant post volume per market and day."""
    c = F.col("candidate")
    out = (located(posts).where(F.col("date").isNotNull() & c.isin(*RELEVANT_LABELS))
           .groupBy("dma_name", "date").agg(
               F.count_if(c == "calloway").alias("calloway_posts"),
               F.count_if(c == "trumbull").alias("trumbull_posts"),
               F.count_if(c == "both").alias("both_posts")))
    total = F.col("calloway_posts") + F.col("trumbull_posts") + F.col("both_posts")
    return out.select("dma_name", "date", total.alias("posts"), "calloway_posts", "trumbull_posts", "both_posts",
                      ((F.col("calloway_posts") + F.col("both_posts")) / total).alias("calloway_share"),
                      ((F.col("trumbull_posts") + F.col("both_posts")) / total).alias("trumbull_share"))


def top_accounts(posts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` accounts posting most in each market."""
    counts = (located(posts).where(F.col("user_screen_name").isNotNull())
              .groupBy("dma_name", "user_screen_name").agg(F.count("*").alias("posts")))
    order = [F.col("posts").desc(), F.col("user_screen_name").asc()]
    return (top_k(counts, ["dma_name"], order, top, salt_by=["user_screen_name"])
            .select("dma_name", "rank", "user_screen_name", "posts"))


def location_coverage(posts: DataFrame) -> DataFrame:
    """Daily share of posts that carry a place, resolve to a state and to a market."""
    return (posts.groupBy("date").agg(
        F.count("*").alias("posts"),
        F.count("place").alias("with_place"),
        F.count("state").alias("with_state"),
        F.count_if(F.trim(F.col("dma_name")) != "").alias("with_market"),
    ).withColumn("market_share", F.col("with_market") / F.col("posts")))


def unresolved_locations(posts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent profile locations of posts that found no market."""
    no_market = F.col("dma_name").isNull() | (F.trim(F.col("dma_name")) == "")
    counts = (posts.where(no_market & (F.trim(F.col("user_location")) != ""))
              .groupBy("user_location").agg(F.count("*").alias("posts")))
    return (_global_top(counts, [F.col("posts").desc(), F.col("user_location").asc()], top)
            .select("rank", "user_location", "posts"))


def approx_accounts(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Posts (exact) and an approximate distinct account count per market and day.

    HyperLogLog++ with relative standard deviation ``rsd``; its sketches merge map-side,
    so a hot market costs no more than a quiet one.
    """
    return (located(posts).where(F.col("date").isNotNull()).groupBy("dma_name", "date").agg(
        F.count("*").alias("posts"),
        F.approx_count_distinct("user_id", rsd).alias("accounts_estimate")))


def approx_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Posts and approximate 10th, 50th and 90th polarity percentiles per contender and day."""
    q = F.percentile_approx("polarity", [0.1, 0.5, 0.9], accuracy)
    return (posts.where(F.col("date").isNotNull()).groupBy("candidate", "date")
            .agg(F.count("*").alias("posts"), q.alias("q"))
            .select("candidate", "date", "posts", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def market_daily(airings: DataFrame, posts: DataFrame) -> DataFrame:
    """One line per market and day: airings by tone beside relevant located posts."""
    ads = (airings.where(F.col("location").isNotNull() & F.col("ad_date").isNotNull())
           .groupBy(F.col("location").alias("dma_name"), F.col("ad_date").alias("date"))
           .agg(F.count("*").alias("ad_count"),
                F.count_if(F.col("message") == "pro").alias("pro_ads_count"),
                F.count_if(F.col("message") == "con").alias("con_ads_count")))
    post_side = (located(posts).where(F.col("date").isNotNull()).groupBy("dma_name", "date")
                 .agg(F.count("*").alias("tweetcount"), F.countDistinct("user_id").alias("accounts"),
                      F.avg("polarity").alias("avg_polarity")))
    joined = ads.join(post_side, ["dma_name", "date"], "full")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
            for c in ("ad_count", "pro_ads_count", "con_ads_count", "tweetcount", "accounts")}
    return joined.withColumns(zero).select("dma_name", "date", "ad_count", "pro_ads_count", "con_ads_count",
                                           "tweetcount", "accounts", "avg_polarity")


def network_day_volume(airings: DataFrame) -> DataFrame:
    """Airings, distinct creatives and seconds of air time per market, station, contender and day."""
    seconds = F.col("end_time").cast("long") - F.col("start_time").cast("long")
    return (airings.groupBy(F.col("location").alias("dma_name"), "network",
                            F.col("candidates").alias("candidate"), "ad_date")
            .agg(F.count("*").alias("airings"), F.countDistinct("wp_identifier").alias("creatives"),
                 F.coalesce(F.sum(seconds), F.lit(0)).cast("long").alias("seconds")))


def sponsor_tones(airings: DataFrame) -> DataFrame:
    """Airings per sponsor list and contender, split by tone, with the markets reached."""
    return (airings.groupBy("sponsors", F.col("candidates").alias("candidate"))
            .agg(F.count("*").alias("airings"),
                 F.count_if(F.col("message") == "pro").alias("pro_airings"),
                 F.count_if(F.col("message") == "con").alias("con_airings"),
                 F.countDistinct("location").alias("markets")))


def creative_reach(airings: DataFrame) -> DataFrame:
    """Per ad creative: airings, markets, stations, first and last airing and its contender."""
    return (airings.where(F.col("wp_identifier").isNotNull()).groupBy("wp_identifier").agg(
        F.count("*").alias("airings"),
        F.countDistinct("location").alias("markets"),
        F.countDistinct("network").alias("networks"),
        F.min("start_time").alias("first_air"),
        F.max("start_time").alias("last_air"),
        F.min("candidates").alias("_lo"), F.max("candidates").alias("_hi"),
        F.count_if(F.col("candidates").isNull()).alias("_nulls"),
    ).select("wp_identifier", "airings", "markets", "networks", "first_air", "last_air",
             F.when((F.col("_lo") == F.col("_hi")) & (F.col("_nulls") == 0), F.col("_lo")).alias("candidate")))


def airing_response(airings: DataFrame, posts: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Per airing and market: posts about the same contender in the same market in the ``window``
    before and after it started, with their mean polarity.  An airing whose feed spelling
    maps to several master markets has a row for each.

    A range join done with running sums.  Posts are summed per (market, contender, second), and
    time is cut into blocks as long as the window.  Each range then ends in the block after the
    one it starts in, so it is the rest of one block and the beginning of the next.  A start
    time thus costs three rows, however many airings share it and however long the window is,
    and no block holds more rows than it has seconds.
    """
    w, keys, sums = window_minutes * 60, ["dma_name", "candidate"], ("n", "sum_p", "cnt_p")
    per_second = (posts.where(F.col("date_time").isNotNull() & F.col("dma_name").isNotNull())
                  .groupBy(*keys, F.col("date_time").cast("long").alias("t"))
                  .agg(F.count("*").alias("n"), F.sum("polarity").alias("sum_p"),
                       F.count("polarity").alias("cnt_p")))
    spots = (airings.where(F.col("location").isNotNull() & F.col("start_time").isNotNull()
                           & F.col("candidates").isNotNull())
             .groupBy("id", F.col("location").alias("dma_name")).agg(F.min(F.struct("candidates", "start_time")).alias("a"))
             .select("id", "dma_name", F.col("a.candidates").alias("candidate"), F.col("a.start_time").alias("start_time"),
                     F.col("a.start_time").cast("long").alias("start")))
    start, t = F.col("start"), F.col("t")
    bounds = spots.select(*keys, "start").distinct().select("*", F.explode(F.array(start - w, start, start + w)).alias("t"))
    line = per_second.unionByName(bounds, allowMissingColumns=True).withColumn("block", F.floor(t / w))
    # A second's posts come after a bound at that second.
    block = Window.partitionBy(*keys, "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until, since = block.orderBy(t, start.isNull()), block.orderBy(t.desc(), start.isNull().desc())
    summed = line.select(*keys, "start", "t", *[F.sum(c).over(until).alias(f"{c}_until") for c in sums],
                         *[F.sum(c).over(since).alias(f"{c}_since") for c in sums]).where(start.isNotNull())
    before = [F.sum(F.when(t < start, F.col(f"{c}_since")).when(t == start, F.col(f"{c}_until"))).alias(f"{c}_before") for c in sums]
    after = [F.sum(F.when(t == start, F.col(f"{c}_since")).when(t > start, F.col(f"{c}_until"))).alias(f"{c}_after") for c in sums]
    out = spots.join(summed.groupBy(*keys, "start").agg(*before, *after), [*keys, "start"], "left")
    count = lambda side: F.coalesce(f"n_{side}", F.lit(0)).cast("long").alias(f"posts_{side}")
    mean = lambda side: F.when(F.col(f"cnt_p_{side}") > 0, F.col(f"sum_p_{side}") / F.col(f"cnt_p_{side}")).alias(f"avg_polarity_{side}")
    return out.select("id", "dma_name", "candidate", "start_time", count("before"), count("after"), mean("before"), mean("after"))


def account_market_spread(posts: DataFrame, min_markets: int = 2) -> DataFrame:
    """Accounts posting from at least ``min_markets`` markets on one day, with the markets.

    One account in several markets on the same day points at location spoofing or
    automated accounts.  The market list per account and day is bounded by the number
    of markets.
    """
    rows = located(posts).where(F.col("user_screen_name").isNotNull() & F.col("date").isNotNull())
    return (rows.groupBy("user_screen_name", "date")
            .agg(F.count("*").alias("posts"), F.array_sort(F.collect_set("dma_name")).alias("market_list"))
            .withColumn("markets", F.size("market_list").cast("long"))
            .where(F.col("markets") >= min_markets)
            .select("user_screen_name", "date", "markets", "posts", "market_list"))


def prime_slots(airings: DataFrame, top: int = 3) -> DataFrame:
    """Per market and station, the ``top`` five-minute slots of the day with the most
    airings over the whole feed (ties to the earlier slot)."""
    counts = (airings.where(F.col("location").isNotNull() & F.col("network").isNotNull()
                            & F.col("five_minute_interval").isNotNull())
              .groupBy(F.col("location").alias("dma_name"), "network", "five_minute_interval")
              .agg(F.count("*").alias("airings")))
    return (_ranked(counts, ["dma_name", "network"], [F.col("airings").desc(), F.col("five_minute_interval").asc()],
                    top)
            .select("dma_name", "network", "rank", "five_minute_interval", "airings"))


def response_lift(response: DataFrame) -> DataFrame:
    """Per market and contender: airings, mean posts in the window before and after an
    airing, and the lift (posts after over posts before; null when none before)."""
    return (response.groupBy("dma_name", "candidate").agg(
        F.count("*").alias("airings"),
        F.avg("posts_before").alias("mean_posts_before"),
        F.avg("posts_after").alias("mean_posts_after"),
        F.sum("posts_before").alias("_before"), F.sum("posts_after").alias("_after"))
        .select("dma_name", "candidate", "airings", "mean_posts_before", "mean_posts_after",
                F.when(F.col("_before") > 0, F.col("_after") / F.col("_before")).alias("lift")))


def sentiment_shift(posts: DataFrame, debates: DataFrame) -> DataFrame:
    """Mean polarity per market and contender on the day before and the day after each debate.

    Posts are summed per day first, so only sums meet the debate dates.  A day between two
    debates counts for both.
    """
    daily = (posts.where((F.trim("dma_name") != "") & F.col("date").isNotNull())
             .groupBy("date", "dma_name", "candidate")
             .agg(F.count("*").alias("posts"), F.sum("polarity").alias("total"), F.count("polarity").alias("scored")))
    sides = F.array(F.struct(F.date_sub("debate_date", 1).alias("date"), F.lit("before").alias("side")),
                    F.struct(F.date_add("debate_date", 1).alias("date"), F.lit("after").alias("side")))
    days = debates.select("debate_date").distinct().select("debate_date", F.explode(sides).alias("day")).select("debate_date", "day.*")
    own = {side: {c: F.sum(F.when(F.col("side") == side, F.col(c))) for c in ("posts", "total", "scored")}
           for side in ("before", "after")}
    shift = daily.join(days, "date").groupBy("debate_date", "dma_name", "candidate").agg(
        *[F.coalesce(own[s]["posts"], F.lit(0)).alias(f"posts_{s}") for s in own],
        *[F.when(own[s]["scored"] > 0, own[s]["total"] / own[s]["scored"]).alias(f"avg_polarity_{s}") for s in own])
    return shift.withColumn("polarity_change", F.col("avg_polarity_after") - F.col("avg_polarity_before"))
