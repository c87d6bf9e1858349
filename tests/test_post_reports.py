"""Reports over the post table, against plain-Python aggregations of the same post rows."""

from __future__ import annotations

from collections import defaultdict
import pytest

from adpulse.plans import accounts, dashboard, geo
from adpulse.plans import posts as post_jobs
from tests import bruteforce
from tests.helpers import assert_same_rows

RELEVANT = ("calloway", "trumbull", "both")


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str(data_root / "odd")
    lines = [(r["file_name"], r["value"]) for r in _rows(spark, folder, "message_lines")]
    posts = bruteforce.enrich(lines, _rows(spark, folder, "gazetteer"), _rows(spark, folder, "sentiment_lexicon"))
    return folder, posts, _rows(spark, folder, "bot_scores")


def _blank(s):
    return s is None or s.strip(" ") == ""


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def test_post_rollup(spark, odd):
    folder, posts, scores = odd
    pairs = {(s["screen_name"], s["score"]) for s in scores}
    by_name = defaultdict(list)
    for name, score in pairs:
        by_name[name].append(score)
    groups = defaultdict(list)
    for p in posts:
        if p["candidate"] in RELEVANT and not _blank(p["dma_name"]):
            for score in by_name.get(p["user_screen_name"], [None]):
                key = (p["dma_name"], p["candidate"], p["date"], p["five_minute_interval"])
                groups[key].append((p["polarity"], p["subjectivity"], score))
    expected = []
    for (dma, cand, day, bucket), rows in groups.items():
        bot = [r for r in rows if r[2] is not None and r[2] > 0.4]
        human = [r for r in rows if r[2] is not None and r[2] < 0.4]
        expected.append({
            "dma_name": dma, "candidate": cand, "tweet_date": day, "five_minute_interval": bucket,
            "tweetcount": len(rows), "positive_tweet_count": sum(r[0] > 0 for r in rows),
            "negative_tweet_count": sum(r[0] < 0 for r in rows),
            "avg_polarity": _mean([r[0] for r in rows]), "avg_subjectivity": _mean([r[1] for r in rows]),
            "avg_bot_polarity": _mean([r[0] for r in bot]), "avg_non_bot_polarity": _mean([r[0] for r in human]),
            "bot_tweet_count": len(bot), "non_bot_tweet_count": len(human),
        })
    actual = dashboard.post_rollup(spark, folder).collect()
    assert_same_rows(actual, expected, list(expected[0]))


def test_bot_share_and_counts_add_up(spark, odd):
    folder, posts, scores = odd
    best = {}
    for s in scores:
        if s["score"] is not None:
            best[s["screen_name"]] = max(best.get(s["screen_name"], s["score"]), s["score"])
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for p in posts:
        if p["candidate"] in RELEVANT and not _blank(p["dma_name"]):
            g = groups[(p["dma_name"], p["candidate"])]
            sc = best.get(p["user_screen_name"])
            g[0] += 1
            g[1] += sc is not None and sc > 0.4
            g[2] += sc is not None and sc < 0.4
            g[3] += sc is None
    expected = [{"dma_name": k[0], "candidate": k[1], "posts": v[0], "bot_posts": v[1], "non_bot_posts": v[2],
                 "unscored_posts": v[3], "bot_share": v[1] / v[0]} for k, v in groups.items()]
    actual = accounts.bot_share_by_market(spark, folder).collect()
    assert_same_rows(actual, expected, list(expected[0]))
    for r in actual:
        assert r["bot_posts"] + r["non_bot_posts"] + r["unscored_posts"] <= r["posts"]


def test_share_of_voice_and_hourly_trend(spark, odd):
    folder, posts, _ = odd
    share = defaultdict(lambda: defaultdict(int))
    hourly = defaultdict(list)
    for p in posts:
        if not _blank(p["dma_name"]) and p["date"] is not None:
            share[(p["dma_name"], p["date"])][p["candidate"]] += 1
        if p["date_time"] is not None:
            hourly[(p["candidate"], p["date_time"].replace(minute=0, second=0))].append(p)
    exp_share = []
    for (dma, day), c in share.items():
        total = c["calloway"] + c["trumbull"] + c["both"]
        exp_share.append({"dma_name": dma, "date": day, "posts": total, "calloway_posts": c["calloway"],
                          "trumbull_posts": c["trumbull"], "both_posts": c["both"],
                          "calloway_share": (c["calloway"] + c["both"]) / total,
                          "trumbull_share": (c["trumbull"] + c["both"]) / total})
    assert_same_rows(dashboard.candidate_share_by_market_day(spark, folder).collect(), exp_share, list(exp_share[0]))
    exp_hourly = [{"candidate": k[0], "hour": k[1], "posts": len(v),
                   "positive_posts": sum(p["polarity"] > 0 for p in v),
                   "negative_posts": sum(p["polarity"] < 0 for p in v),
                   "avg_polarity": _mean([p["polarity"] for p in v]),
                   "avg_subjectivity": _mean([p["subjectivity"] for p in v])} for k, v in hourly.items()]
    assert_same_rows(dashboard.hourly_sentiment_trend(spark, folder).collect(), exp_hourly, list(exp_hourly[0]))


def test_location_reports(spark, odd):
    folder, posts, _ = odd
    cov = defaultdict(lambda: [0, 0, 0, 0])
    unresolved = defaultdict(int)
    for p in posts:
        g = cov[p["date"]]
        g[0] += 1
        g[1] += p["place"] is not None
        g[2] += p["state"] is not None
        g[3] += not _blank(p["dma_name"])
        if _blank(p["dma_name"]) and not _blank(p["user_location"]):
            unresolved[p["user_location"]] += 1
    exp_cov = [{"date": d, "posts": v[0], "with_place": v[1], "with_state": v[2], "with_market": v[3],
                "market_share": v[3] / v[0]} for d, v in cov.items()]
    assert_same_rows(geo.location_coverage_by_day(spark, folder).collect(), exp_cov, list(exp_cov[0]))
    ranked = sorted(unresolved.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    exp_top = [{"rank": i + 1, "user_location": k, "posts": v} for i, (k, v) in enumerate(ranked)]
    got = geo.unresolved_location_top(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [tuple(e.values()) for e in exp_top]


def test_top_accounts_and_heavy_accounts(spark, odd):
    folder, posts, scores = odd
    counts = defaultdict(int)
    per_account = defaultdict(int)
    for p in posts:
        if p["user_screen_name"] is not None:
            per_account[p["user_screen_name"]] += 1
            if not _blank(p["dma_name"]):
                counts[(p["dma_name"], p["user_screen_name"])] += 1
    by_market = defaultdict(list)
    for (dma, name), n in counts.items():
        by_market[dma].append((name, n))
    expected = []
    for dma, items in by_market.items():
        items.sort(key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        expected += [{"dma_name": dma, "rank": i + 1, "user_screen_name": k, "posts": v}
                     for i, (k, v) in enumerate(items[:5])]
    assert_same_rows(accounts.top_accounts_by_market(spark, folder).collect(), expected, list(expected[0]))
    for threshold in (5, 50):
        heavy = {k: v for k, v in per_account.items() if v > threshold}
        got = accounts.heavy_account_export(spark, folder, threshold).collect()
        assert {r["user_screen_name"]: r["post_count"] for r in got} == heavy


def test_alignment_keys_and_zero_fill(spark, odd):
    folder, _, _ = odd
    aligned = dashboard.ad_sentiment_alignment(spark, folder).collect()
    post_side = {(r["dma_name"], r["candidate"], r["tweet_date"], r["five_minute_interval"]): r
                 for r in dashboard.post_rollup(spark, folder).collect()}
    ad_side = {(r["dma_name"], r["candidate"], r["ad_date"], r["five_minute_interval"]): r
               for r in dashboard.airing_rollup_floor(spark, folder).collect()}
    keys = {k for k in list(post_side) + list(ad_side) if None not in k}
    assert {(r["dma_name"], r["candidate"], r["date"], r["five_minute_interval"]) for r in aligned} == keys
    for r in aligned:
        k = (r["dma_name"], r["candidate"], r["date"], r["five_minute_interval"])
        assert r["ad_count"] == (ad_side[k]["ad_count"] if k in ad_side else 0)
        assert r["tweetcount"] == (post_side[k]["tweetcount"] if k in post_side else 0)
        if k not in post_side:
            assert r["avg_polarity"] is None
    rebuilt = dashboard.dashboard_rebuild(spark, folder).collect()
    assert sorted(map(tuple, rebuilt), key=str) == sorted(map(tuple, aligned), key=str)
    again = dashboard.dashboard_rebuild(spark, folder).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, aligned), key=str)


def test_post_exports_round_trip(spark, odd):
    folder, posts, _ = odd
    table = post_jobs.post_enrich_batch(spark, folder)
    columns = table.columns
    exported = post_jobs.posts_csv_export(spark, folder).collect()
    expected = [{k: (None if v == "" else v) for k, v in r.asDict().items()} for r in table.collect()]
    got = [{k: (None if v == "" else v) for k, v in r.asDict().items()} for r in exported]
    assert_same_rows(got, expected, columns)
    trimmed = post_jobs.post_trim_strings(spark, folder)
    assert trimmed.count() == len(posts)
    assert trimmed.where("user_location <> trim(user_location)").count() == 0
