"""Home markets: where an account posts from, learnt from its posts that name a place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_market(market: str = "dma_name") -> Column:
    """Whether a market is named; null and blank names are none."""
    return F.coalesce(F.trim(F.col(market)) != "", F.lit(False))


def home_markets(located: DataFrame) -> DataFrame:
    """``(user_id, home_market)`` of every account with more than half of its posts in one market.

    ``located`` has ``user_id``, ``id`` and ``dma_name``.  Each ``(id, market)`` of an account
    counts once, so a repeated delivery changes nothing; rows without an account, an id or a
    market are left out.  Posts are counted per account and market before accounts are
    compared, so a very active account costs one row for each of its markets.
    """
    known = located.where(F.col("user_id").isNotNull() & F.col("id").isNotNull() & has_market())
    counts = (known.select("user_id", "id", "dma_name").distinct()
              .groupBy("user_id", "dma_name").agg(F.count("*").alias("n")))
    return (counts.groupBy("user_id")
            .agg(F.sum("n").alias("total"), F.max(F.struct("n", "dma_name")).alias("top"))
            .where(2 * F.col("top.n") > F.col("total"))
            .select("user_id", F.col("top.dma_name").alias("home_market")))


def with_home_markets(posts: DataFrame, homes: DataFrame) -> DataFrame:
    """``posts`` with the account's home market where the post has none, and ``market_source``.

    ``market_source`` is ``post`` for a post's own market, ``account`` for a home market and null
    without either.  Only posts that lack a market and have an account are joined.
    """
    open_posts = ~has_market() & F.col("user_id").isNotNull()
    own = F.when(has_market(), F.col("dma_name"))
    settled = (posts.where(~open_posts).withColumn("dma_name", own)
               .withColumn("market_source", F.when(F.col("dma_name").isNotNull(), F.lit("post"))))
    looked_up = (posts.where(open_posts).join(homes, "user_id", "left")
                 .withColumn("dma_name", F.col("home_market"))
                 .withColumn("market_source", F.when(F.col("home_market").isNotNull(), F.lit("account"))))
    columns = [*posts.columns, "market_source"]
    return settled.select(*columns).unionByName(looked_up.select(*columns))
