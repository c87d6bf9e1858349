"""More dashboard jobs against plain-Python versions built from the same post and airing rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from adpulse.operators import reports
from adpulse.operators.reports import airing_response
from adpulse.operators.rollups import post_rollup
from adpulse.plans import accounts, dashboard
from adpulse.plans import airings as airing_jobs
from adpulse.plans import posts as post_jobs
from tests import bruteforce
from tests.helpers import assert_same_rows

RELEVANT = ("calloway", "trumbull", "both")


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str(data_root / "odd")
    posts = [r.asDict() for r in post_jobs.post_enrich_batch(spark, folder).collect()]
    airings = [r.asDict() for r in airing_jobs.airing_snapshot_refresh(spark, folder).collect()]
    return folder, posts, airings, _rows(spark, folder, "bot_scores")


def _blank(s):
    return s is None or s.strip(" ") == ""


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def test_airing_post_response(spark, odd):
    folder, posts, airings, _ = odd
    spots = {}
    for a in airings:
        if a["location"] is not None and a["start_time"] is not None and a["candidates"] is not None:
            spots[a["id"], a["location"]] = (a["location"], a["candidates"], a["start_time"])
    by_group = defaultdict(list)
    for p in posts:
        if p["date_time"] is not None and p["dma_name"] is not None:
            by_group[(p["dma_name"], p["candidate"])].append(p)
    w = timedelta(minutes=30)
    expected = []
    for (i, _), (dma, cand, start) in spots.items():
        group = by_group.get((dma, cand), [])
        before = [p["polarity"] for p in group if start - w <= p["date_time"] < start]
        after = [p["polarity"] for p in group if start <= p["date_time"] < start + w]
        expected.append({"id": i, "dma_name": dma, "candidate": cand, "start_time": start,
                         "posts_before": len(before), "posts_after": len(after),
                         "avg_polarity_before": _mean(before), "avg_polarity_after": _mean(after)})
    actual = dashboard.airing_post_response(spark, folder).collect()
    assert_same_rows(actual, expected, list(expected[0]))


def test_market_daily_summary(spark, odd):
    folder, posts, airings, _ = odd
    ads = defaultdict(lambda: [0, 0, 0])
    for a in airings:
        if a["location"] is not None and a["ad_date"] is not None:
            g = ads[(a["location"], a["ad_date"])]
            g[0] += 1
            g[1] += a["message"] == "pro"
            g[2] += a["message"] == "con"
    side = defaultdict(list)
    for p in posts:
        if not _blank(p["dma_name"]) and p["date"] is not None:
            side[(p["dma_name"], p["date"])].append(p)
    expected = []
    for k in set(ads) | set(side):
        a = ads.get(k, [0, 0, 0])
        ps = side.get(k, [])
        expected.append({"dma_name": k[0], "date": k[1], "ad_count": a[0], "pro_ads_count": a[1],
                         "con_ads_count": a[2], "tweetcount": len(ps),
                         "accounts": len({p["user_id"] for p in ps if p["user_id"] is not None}),
                         "avg_polarity": _mean([p["polarity"] for p in ps])})
    assert_same_rows(dashboard.market_daily_summary(spark, folder).collect(), expected, list(expected[0]))


def test_wide_alignment_and_correlation(spark, odd):
    folder, posts, airings, scores = odd
    pairs = {(s["screen_name"], s["score"]) for s in scores}
    by_name = defaultdict(list)
    for name, score in pairs:
        by_name[name].append(score)
    ads = defaultdict(lambda: [0, 0, 0])
    for a in airings:
        st = a["start_time"]
        key = (a["location"], a["candidates"], a["ad_date"], None if st is None else (st.hour * 60 + st.minute) // 15)
        if None in key:
            continue
        g = ads[key]
        g[0] += 1
        g[1] += a["message"] == "pro"
        g[2] += a["message"] == "con"
    side = defaultdict(list)
    for p in posts:
        if p["candidate"] in RELEVANT and not _blank(p["dma_name"]):
            dt = p["date_time"]
            key = (p["dma_name"], p["candidate"], p["date"], None if dt is None else (dt.hour * 60 + dt.minute) // 15)
            if None in key:
                continue
            for _ in by_name.get(p["user_screen_name"], [None]):
                side[key].append(p)
    expected = []
    for k in set(ads) | set(side):
        a = ads.get(k, [0, 0, 0])
        ps = side.get(k, [])
        expected.append({"dma_name": k[0], "candidate": k[1], "date": k[2], "bucket": k[3], "ad_count": a[0],
                         "pro_ads_count": a[1], "con_ads_count": a[2], "tweetcount": len(ps),
                         "positive_tweet_count": sum(p["polarity"] > 0 for p in ps),
                         "negative_tweet_count": sum(p["polarity"] < 0 for p in ps),
                         "avg_polarity": _mean([p["polarity"] for p in ps]),
                         "avg_subjectivity": _mean([p["subjectivity"] for p in ps])})
    assert_same_rows(dashboard.ad_sentiment_alignment_wide(spark, folder).collect(), expected, list(expected[0]))

    aligned = [r for r in dashboard.ad_sentiment_alignment(spark, folder).collect() if r["tweetcount"] > 0]
    groups = defaultdict(list)
    for r in aligned:
        groups[(r["dma_name"], r["candidate"])].append(r)
    exp_corr = []
    for (dma, cand), rs in groups.items():
        xs = [float(r["ad_count"]) for r in rs]
        ys = [r["avg_polarity"] for r in rs]
        n = len(rs)
        corr = None
        if n >= 2:
            mx, my = sum(xs) / n, sum(ys) / n
            vx = sum((x - mx) ** 2 for x in xs) / n
            vy = sum((y - my) ** 2 for y in ys) / n
            if vx > 0 and vy > 0:
                corr = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / n / math.sqrt(vx * vy)
        exp_corr.append({"dma_name": dma, "candidate": cand, "n_buckets": n,
                         "buckets_with_ads": sum(r["ad_count"] > 0 for r in rs),
                         "mean_polarity_with_ads": _mean([r["avg_polarity"] for r in rs if r["ad_count"] > 0]),
                         "mean_polarity_without_ads": _mean([r["avg_polarity"] for r in rs if r["ad_count"] == 0]),
                         "corr_ads_polarity": corr})
    assert_same_rows(dashboard.ad_sentiment_correlation(spark, folder).collect(), exp_corr, list(exp_corr[0]),
                     tol=1e-7)


def test_account_market_scores_and_legacy_rollup(spark, odd):
    folder, posts, _, scores = odd
    pairs = {(p["user_screen_name"], p["dma_name"]) for p in posts if p["user_screen_name"] is not None}
    markets = defaultdict(list)
    for name, dma in pairs:
        markets[name].append(dma)
    expected = []
    for s in scores:
        for dma in markets.get(s["screen_name"], [None]):
            expected.append({"screen_name": s["screen_name"], "dma_name": dma, **{k: v for k, v in s.items()
                                                                                 if k != "screen_name"}})
    cols = ["screen_name", "dma_name", "score", "content_classification", "temporal_classification",
            "network_classification", "friend_classification", "sentiment_classification", "user_classification"]
    assert_same_rows(accounts.account_market_scores(spark, folder).collect(), expected, cols)

    per_name = defaultdict(list)
    for e in expected:
        per_name[e["screen_name"]].append(e["score"])
    groups = defaultdict(list)
    for p in posts:
        if p["candidate"] in RELEVANT and p["dma_name"] is not None:
            for score in per_name.get(p["user_screen_name"], [None]):
                groups[(p["dma_name"], p["candidate"], p["date"], p["five_minute_interval"])].append(
                    (p["polarity"], p["subjectivity"], score))
    legacy = []
    for (dma, cand, day, bucket), rows in groups.items():
        bot = [r for r in rows if r[2] is not None and r[2] > 0.4]
        human = [r for r in rows if r[2] is not None and r[2] < 0.4]
        legacy.append({"dma_name": dma, "candidate": cand, "tweet_date": day, "five_minute_interval": bucket,
                       "tweetcount": len(rows), "positive_tweet_count": sum(r[0] > 0 for r in rows),
                       "negative_tweet_count": sum(r[0] < 0 for r in rows),
                       "avg_polarity": _mean([r[0] for r in rows]), "avg_subjectivity": _mean([r[1] for r in rows]),
                       "avg_bot_polarity": _mean([r[0] for r in bot]),
                       "avg_non_bot_polarity": _mean([r[0] for r in human]),
                       "bot_tweet_count": len(bot), "non_bot_tweet_count": len(human)})
    assert_same_rows(dashboard.post_rollup_as_written(spark, folder).collect(), legacy, list(legacy[0]))


def test_approximate_summaries_within_bounds(spark, odd):
    folder, posts, _, _ = odd
    exact = defaultdict(set)
    counts = defaultdict(int)
    for p in posts:
        if not _blank(p["dma_name"]) and p["date"] is not None:
            counts[(p["dma_name"], p["date"])] += 1
            if p["user_id"] is not None:
                exact[(p["dma_name"], p["date"])].add(p["user_id"])
    rows = accounts.approx_distinct_accounts_by_market_day(spark, folder).collect()
    assert {(r["dma_name"], r["date"]) for r in rows} == set(counts)
    for r in rows:
        k = (r["dma_name"], r["date"])
        assert r["posts"] == counts[k]
        n = len(exact[k])
        assert abs(r["accounts_estimate"] - n) <= 0.05 * n
    values = defaultdict(list)
    for p in posts:
        if p["date"] is not None:
            values[(p["candidate"], p["date"])].append(p["polarity"])
    for r in dashboard.approx_polarity_quantiles(spark, folder).collect():
        vs = sorted(values[(r["candidate"], r["date"])])
        n = len(vs)
        assert r["posts"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_legacy_enrichment(spark, data_root):
    folder = str(data_root / "odd")
    lines = [(r["file_name"], r["value"]) for r in _rows(spark, folder, "message_lines")]
    gaz = _rows(spark, folder, "gazetteer")
    expected = []
    aliases, cities, _ = bruteforce.gazetteer_index(gaz)
    for row in bruteforce.enrich(lines, gaz, _rows(spark, folder, "sentiment_lexicon")):
        city, state, _ = bruteforce.resolve(None, row["user_location"], aliases, cities, prefer="profile")
        matches = [g["dma_name"] for g in gaz if g["name"] == city and g["state_abbrev"] == state] or [None]
        for dma in matches:
            expected.append({**row, "city": city or "0", "state": state or "0", "dma_name": dma})
    actual = post_jobs.post_enrich_as_written(spark, folder).collect()
    assert len(actual) == len(expected)
    got = {(r["id"], r["city"], r["state"], r["dma_name"]) for r in actual}
    assert got == {(e["id"], e["city"], e["state"], e["dma_name"]) for e in expected}
    assert all(r["place"] is not None for r in actual)


def test_added_reports(spark, odd):
    folder, posts, airings, _ = odd
    spread = defaultdict(list)
    for p in posts:
        if p["user_screen_name"] is not None and p["date"] is not None and not _blank(p["dma_name"]):
            spread[(p["user_screen_name"], p["date"])].append(p["dma_name"])
    exp_spread = [{"user_screen_name": k[0], "date": k[1], "markets": len(set(v)), "posts": len(v),
                   "market_list": sorted(set(v), key=lambda s: s.encode("utf-8"))}
                  for k, v in spread.items() if len(set(v)) >= 2]
    got = [{**r.asDict(), "market_list": list(r["market_list"])}
           for r in dashboard.account_market_spread(spark, folder).collect()]
    assert_same_rows(got, exp_spread, ["user_screen_name", "date", "markets", "posts", "market_list"])

    slots = defaultdict(int)
    for a in airings:
        if a["location"] is not None and a["network"] is not None and a["five_minute_interval"] is not None:
            slots[(a["location"], a["network"], a["five_minute_interval"])] += 1
    by_station = defaultdict(list)
    for (dma, net, b), n in slots.items():
        by_station[(dma, net)].append((b, n))
    exp_slots = []
    for (dma, net), items in by_station.items():
        items.sort(key=lambda kv: (-kv[1], kv[0]))
        exp_slots += [{"dma_name": dma, "network": net, "rank": i + 1, "five_minute_interval": b, "airings": n}
                      for i, (b, n) in enumerate(items[:3])]
    assert_same_rows(dashboard.airing_prime_slots(spark, folder).collect(), exp_slots, list(exp_slots[0]))

    response = dashboard.airing_post_response(spark, folder).collect()
    lift = defaultdict(list)
    for r in response:
        lift[(r["dma_name"], r["candidate"])].append(r)
    exp_lift = []
    for (dma, cand), rs in lift.items():
        before = sum(r["posts_before"] for r in rs)
        after = sum(r["posts_after"] for r in rs)
        exp_lift.append({"dma_name": dma, "candidate": cand, "airings": len(rs),
                         "mean_posts_before": before / len(rs), "mean_posts_after": after / len(rs),
                         "lift": after / before if before else None})
    assert_same_rows(dashboard.airing_response_lift(spark, folder).collect(), exp_lift, list(exp_lift[0]))


def test_post_response_window_bounds(spark):
    # Made-up airing and posts around the window edges.
    airings = spark.createDataFrame([("a1", "M", "trumbull", datetime(2016, 10, 1, 10, 0, 30))],
                                    "id string, location string, candidates string, start_time timestamp")
    times = [(9, 30, 29, 0.9), (9, 30, 30, 0.1), (9, 45, 0, 0.3), (10, 0, 29, 0.5), (10, 0, 30, -0.2),
             (10, 15, 0, -0.4), (10, 30, 29, 0.0), (10, 30, 30, 0.7)]
    posts = spark.createDataFrame(
        [("M", "trumbull", datetime(2016, 10, 1, h, m, s), p) for h, m, s, p in times]
        + [("M", "calloway", datetime(2016, 10, 1, 10, 0, 40), 1.0), ("N", "trumbull", datetime(2016, 10, 1, 10, 1), 1.0)],
        "dma_name string, candidate string, date_time timestamp, polarity double")
    r = airing_response(airings, posts).first()
    assert (r["posts_before"], r["posts_after"]) == (3, 3)
    assert r["avg_polarity_before"] == pytest.approx((0.1 + 0.3 + 0.5) / 3)
    assert r["avg_polarity_after"] == pytest.approx((-0.2 - 0.4 + 0.0) / 3)


def test_sentiment_shift_around_debates(spark):
    # Made-up posts around two debates that are two days apart.
    rows = [("A", "calloway", date(2016, 10, 3), 0.5), ("A", "calloway", date(2016, 10, 3), None),
            ("A", "calloway", date(2016, 10, 5), 0.1), ("A", "calloway", date(2016, 10, 4), 9.0),
            ("A", "both", date(2016, 10, 7), -0.5), (" ", "both", date(2016, 10, 7), 1.0), (None, "both", date(2016, 10, 7), 1.0)]
    posts = spark.createDataFrame(rows, "dma_name string, candidate string, date date, polarity double")
    debates = spark.createDataFrame([(date(2016, 10, 4), "x"), (date(2016, 10, 4), None), (date(2016, 10, 6), "y")], "debate_date date, title string")
    found = {(r["debate_date"].day, r["candidate"]): tuple(r)[3:] for r in reports.sentiment_shift(posts, debates).collect()}
    assert found == {(4, "calloway"): (2, 1, 0.5, 0.1, pytest.approx(-0.4)), (6, "calloway"): (1, 0, 0.1, None, None),
                     (6, "both"): (0, 1, None, -0.5, None)}


def test_published_tables_open_by_name(spark, data_root):
    folder = str(data_root / "sf0.001")
    first = sorted(tuple(r) for r in dashboard.dashboard_tables_publish(spark, folder).collect())
    assert sorted(tuple(r) for r in dashboard.dashboard_tables_publish(spark, folder).collect()) == first
    assert [r[0] for r in first] == sorted(dashboard.PUBLISHED_NAMES.values())
    for name, job in {"tweetdata": post_jobs.post_enrich_batch, "addata": airing_jobs.airing_snapshot_refresh,
                      "user_dma_bot_scores": accounts.account_market_scores, "addata_analysis": dashboard.airing_rollup,
                      "tweet_analysis": dashboard.post_rollup, "ad_sentiment_alignment": dashboard.ad_sentiment_alignment}.items():
        expected = job(spark, folder)
        table = spark.table(name)
        assert sorted(table.columns) == sorted(expected.columns)
        assert_same_rows(table.collect(), expected.collect(), expected.columns)


def test_rollup_of_an_account_with_very_many_scores(spark):
    posts = spark.range(20_000).selectExpr("'M' AS dma_name", "'both' AS candidate", "date_add(DATE'2016-10-01', int(id % 90)) AS date",
                                           "int(id / 90) AS five_minute_interval", "'a' AS user_screen_name", "0.5D AS polarity", "0.25D AS subjectivity")
    scores = spark.range(1_000_000).selectExpr("'a' AS screen_name", "CASE id % 4 WHEN 0 THEN 0.9D WHEN 1 THEN 0.1D WHEN 2 THEN 0.4D END AS score")
    rows = post_rollup(posts, scores).collect()
    assert len(rows) == 20_000
    assert {(r["tweetcount"], r["bot_tweet_count"], r["non_bot_tweet_count"], r["avg_polarity"], r["avg_bot_polarity"]) for r in rows} == {
        (1_000_000, 250_000, 250_000, 0.5, 0.5)}
