"""Properties of the dashboard tables: lookups keep row counts, rollups add up to their
input, bot and non-bot never exceed the total, and results do not depend on how the
input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import airings as air
from adpulse.operators import rollups as ru
from adpulse.plans import common


def test_lookups_keep_row_counts(spark, data_root):
    folder = str(data_root / "odd")
    t = common.inputs(spark, folder)
    feed = t.ad_airings
    cw = air.distinct_crosswalk(t.market_crosswalk)
    multi = cw.groupBy("addata_dma").count().where("count > 1").select("addata_dma")
    extra = feed.join(multi, feed["location"] == multi["addata_dma"]).count()
    assert air.annotate(feed, t.market_crosswalk).count() == feed.count() + extra
    staged = common.staged_messages(spark, folder)
    relevant = staged.where(F.col("candidate") != "none").count()
    assert common.posts(spark, folder).count() == relevant


def test_rollups_add_up(spark, data_root):
    folder = str(data_root / "sf0.01")
    t = common.inputs(spark, folder)
    airings = common.airings(spark, folder)
    rollup = ru.airing_rollup(airings)
    assert rollup.agg(F.sum("ad_count")).first()[0] == airings.count()
    posts = common.posts(spark, folder)
    post_rollup = ru.post_rollup(posts, ru.distinct_scores(t.bot_scores))
    joined = ru.score_joined_posts(posts, t.bot_scores).count()
    totals = post_rollup.agg(F.sum("tweetcount"), F.sum("bot_tweet_count"), F.sum("non_bot_tweet_count")).first()
    assert totals[0] == joined
    assert post_rollup.where("bot_tweet_count + non_bot_tweet_count > tweetcount").count() == 0
    assert totals[1] + totals[2] <= totals[0]


def test_alignment_does_not_depend_on_partitioning(spark, data_root):
    folder = str(data_root / "sf0.01")
    t = common.inputs(spark, folder)

    def aligned(partitions: int):
        posts = common.posts(spark, folder).repartition(partitions)
        airings = common.airings(spark, folder).repartition(partitions)
        result = ru.alignment(ru.post_rollup(posts, ru.distinct_scores(t.bot_scores)),
                              ru.airing_rollup(airings, buckets="floor"))
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in result.collect()),
                      key=str)

    assert aligned(1) == aligned(13)
